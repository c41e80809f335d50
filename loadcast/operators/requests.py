"""Forecast requests: parse bodies into history records, validate and default them.

A request body is ``{"data": [record, ...]}`` with one record per slot of
recent history. Each body is parsed once, as an array of JSON objects read
as text maps, so that both the typed values and which fields a record
carries are known. Per-request figures (parseable times, fields present)
are computed on the request row before its records are exploded, so
validation needs no shuffle; a request is bounded by its body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.config import (
    DEFAULT_WEATHER, KEY, MIN_FORECAST_ROWS, SECONDARY_SHARE, TS, UNKNOWN_CODE,
)
from loadcast.functions.numeric import clip_non_negative

BODY_SCHEMA = "struct<data: array<map<string, string>>>"
# ISO date and time with a space or a T between them, whole seconds.
ISO_TS = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"
MEASURES = ("total_active_power", "not_use_power", "temp", "humidity", "windSpeed")
# Optional fields in the order they are reported when a request lacks them.
OPTIONAL = ("not_use_power", "temp", "humidity", "windSpeed", "code")


def parse_ts(text: Column) -> Column:
    """ISO text as a wall-clock timestamp; any other text, or an impossible
    date or time, gives NULL."""
    parts = [F.regexp_extract(text, ISO_TS, i).cast("int") for i in range(1, 7)]
    return F.when(text.rlike(ISO_TS), F.try_make_timestamp_ntz(*parts))


def record_columns(rec: Column) -> dict[str, Column]:
    """Typed fields of one record map; numbers are read from their JSON text."""
    cols = {"ts": parse_ts(rec["ts"])}
    for m in MEASURES:
        cols[m] = rec[m].try_cast("double")
    cols["code"] = rec["code"].try_cast("double").try_cast("int")
    return cols


def carries(field: str):
    """Predicate on a record map: the record has ``field`` (possibly null)."""
    return lambda r: F.map_contains_key(r, field)


def parse_bodies(requests: DataFrame) -> DataFrame:
    """One row per request: its records and what they carry.

    A request delivered twice counts once. A body that cannot be read, or has
    no list, has no records.
    """
    reqs = requests.dropDuplicates(["request_id"]).select(
        "request_id", "received_at", F.col(KEY).alias("_req_station"),
        F.coalesce(F.from_json("body", BODY_SCHEMA)["data"], F.array().cast("array<map<string,string>>")).alias("_recs"))
    recs = F.col("_recs")
    return reqs.withColumns({
        "valid_records": F.size(F.filter(recs, lambda r: parse_ts(r["ts"]).isNotNull())),
        **{f"has_{f}": F.exists(recs, carries(f)) for f in OPTIONAL},
    })


def parse_requests(requests: DataFrame, min_records: int = MIN_FORECAST_ROWS) -> DataFrame:
    """One row per record: ``request_id, rec_no, station_ref_id, ts``, the
    measures, ``code``, ``usable``, ``valid_records`` and ``has_<field>``
    flags saying whether any record of the request carries the field.

    A request delivered twice counts once. ``usable`` needs a parseable
    ``ts`` and at least ``min_records`` parseable records in the request.
    """
    out = parse_bodies(requests).select("*", F.posexplode("_recs").alias("_pos", "_rec"))
    typed = record_columns(F.col("_rec"))
    return out.select(
        "request_id", (F.col("_pos") + 1).cast("int").alias("rec_no"),
        F.coalesce(F.col("_rec")[KEY], F.col("_req_station")).alias(KEY),
        *[c.alias(n) for n, c in typed.items()],
        (typed["ts"].isNotNull() & (F.col("valid_records") >= min_records)).alias("usable"),
        "valid_records", *[f"has_{f}" for f in OPTIONAL])


RECORD_COLUMNS = ["request_id", "rec_no", KEY, TS, *MEASURES, "code"]


def quarantine(parsed: DataFrame) -> DataFrame:
    """Records whose time could not be parsed."""
    return parsed.where(F.col(TS).isNull()).select(*RECORD_COLUMNS)


def rejected_requests(bodies: DataFrame, min_records: int = MIN_FORECAST_ROWS) -> DataFrame:
    """Requests with fewer than ``min_records`` parseable records, those without any included."""
    return bodies.where(F.col("valid_records") < min_records).select(
        "request_id", F.col("_req_station").alias(KEY), F.size("_recs").alias("records"), "valid_records")


def serving_history(parsed: DataFrame) -> DataFrame:
    """Usable records with request-level defaults and clipping.

    A field no record of the request carries is filled on every row
    (``not_use_power`` as a share of ``total_active_power``, weather from
    the defaults); a carried field keeps its gaps, except that a NULL code
    is the unknown code. Negative loads become 0 and NULL stays NULL.
    """
    df = parsed.where("usable")
    u = F.when(F.col("has_not_use_power"), F.col("not_use_power")) \
        .otherwise(F.lit(SECONDARY_SHARE) * F.col("total_active_power"))
    weather = {w: F.when(F.col(f"has_{w}"), F.col(w)).otherwise(F.lit(float(DEFAULT_WEATHER[w])))
               for w in ("temp", "humidity", "windSpeed")}
    code = F.coalesce(F.col("code"), F.lit(UNKNOWN_CODE)).cast("int")
    missing = F.filter(
        F.array(*[F.when(~F.col(f"has_{f}"), F.lit(f)) for f in OPTIONAL]),
        lambda x: x.isNotNull())
    return df.select(
        "request_id", "rec_no", KEY, TS,
        clip_non_negative("total_active_power").alias("total_active_power"),
        clip_non_negative(u).alias("not_use_power"),
        *[c.alias(n) for n, c in weather.items()], code.alias("code"),
        missing.alias("missing_filled"))
