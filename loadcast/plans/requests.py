"""Jobs over received forecast requests: ingest, validation and serving history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.config import KEY, MIN_FORECAST_ROWS, PAST_STEPS, TARGETS, TS
from loadcast.functions.numeric import finite_or_null
from loadcast.operators import requests as rq
from loadcast.plans.merged import MERGED_SERIES_CTE, merged_series
from loadcast.runtime import cut_lineage, new_table_path
from loadcast.sources import tables

INGEST_COLUMNS = [*rq.RECORD_COLUMNS, "usable"]


def ingest_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every request body into records and flag the usable ones.

    Records with an unparseable time are written to a quarantine table and
    requests with too few parseable records to a rejected table, both in a
    fresh folder under the work folder; the parsed records are returned.
    """
    requests = tables.forecast_requests(spark, folder)
    parsed = cut_lineage(rq.parse_requests(requests), "requests")
    base = new_table_path(spark, "request_ingest")
    rq.quarantine(parsed).write.parquet(f"{base}/quarantine")
    rq.rejected_requests(rq.parse_bodies(requests)).write.parquet(f"{base}/rejected")
    return parsed.select(*INGEST_COLUMNS)


def request_history(spark: SparkSession, folder: str) -> DataFrame:
    """Usable request records as serving history, defaulted and clipped."""
    return rq.serving_history(rq.parse_requests(tables.forecast_requests(spark, folder)))


def ingest_forecast_requests_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming ingest over the request feed into a fresh history table and return it."""
    from loadcast.streaming.request_stream import read_history, run_request_stream

    root = new_table_path(spark, "request_stream")
    run_request_stream(spark, tables.table_path(folder, "forecast_requests"), root)
    return read_history(spark, root)


def serving_context(spark: SparkSession, folder: str) -> DataFrame:
    """The last week of history in each station's newest usable logged request.

    Stations whose requests are all unusable are stored in a table of their
    own and give no rows.
    """
    log = tables.request_log(spark, folder)
    bodies = cut_lineage(rq.parse_bodies(log).select(
        "request_id", "received_at", F.col("_req_station").alias(KEY), "valid_records"), "logged_requests")
    usable = bodies.where(F.col("valid_records") >= MIN_FORECAST_ROWS)
    newest = cut_lineage(usable.groupBy(KEY).agg(
        F.max_by(F.struct("request_id", "received_at"), F.struct("received_at", "request_id")).alias("r"))
        .select(KEY, "r.*"), "newest_requests")
    bodies.select(KEY).distinct().join(newest, KEY, "left_anti").write.parquet(
        new_table_path(spark, "stations_without_request"))
    history = rq.serving_history(rq.parse_requests(log.join(newest.select("request_id"), "request_id", "left_semi")))
    # A request is bounded by its body, so its records are ordered in one place.
    latest = Window.partitionBy("request_id").orderBy(F.desc(TS), F.desc("rec_no"))
    rows = history.drop(KEY).withColumn("_back", F.row_number().over(latest)).where(F.col("_back") <= PAST_STEPS)
    return rows.join(newest, "request_id").select(
        KEY, (PAST_STEPS + 1 - F.col("_back")).cast("int").alias("pos"), "request_id", "received_at", TS,
        "total_active_power", "not_use_power", "temp", "humidity", "windSpeed", "code")


def request_history_skew(spark: SparkSession, folder: str) -> DataFrame:
    """How far the loads that clients sent depart from the stations' merged readings.

    One row per logged request and target: records sent, records with a merged
    reading, their mean absolute difference, and the ratio of the levels, which
    shows histories sent on another scale.
    """
    log = tables.request_log(spark, folder)
    station = log.select("request_id", F.col(KEY).alias("station")).dropDuplicates(["request_id"])
    records = rq.parse_requests(log).where(F.col(TS).isNotNull()).groupBy("request_id", TS).agg(
        *[F.min_by(F.struct(t), "rec_no")[t].alias(f"sent_{t}") for t in TARGETS])
    merged = merged_series(spark, folder).select(F.col(KEY).alias("station"), TS, *TARGETS)
    both = (records.join(station, "request_id").join(merged, ["station", TS], "left")
            .select("request_id", "station", F.explode(F.array(*[
                F.struct(F.lit("power" if t == TARGETS[0] else t).alias("target"),
                         finite_or_null(f"sent_{t}").alias("sent"), finite_or_null(t).alias("read")) for t in TARGETS])).alias("v"))
            .select("request_id", "station", "v.*"))
    pair = F.col("sent").isNotNull() & F.col("read").isNotNull()
    return both.groupBy("request_id", "target").agg(
        F.first("station").alias(KEY), F.count("*").alias("records"), F.count(F.when(pair, 1)).alias("compared"),
        F.avg(F.when(pair, F.abs(F.col("sent") - F.col("read")))).alias("mean_abs_diff"),
        F.try_divide(F.sum(F.when(pair, F.abs("sent"))), F.sum(F.when(pair, F.abs("read")))).alias("level_ratio"))


# ======================================================== oracle SQL (DuckDB)

REQUEST_CTE = r"""req AS (
  SELECT DISTINCT ON (request_id) request_id, station_ref_id AS req_station, body
  FROM forecast_requests
), recs AS (
  SELECT request_id, req_station,
    unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS rec,
    generate_subscripts(CAST(json_extract(body, '$.data') AS JSON[]), 1) AS rec_no
  FROM req
), typed AS (
  SELECT request_id, CAST(rec_no AS INT) AS rec_no,
    coalesce(json_extract_string(rec, '$.station_ref_id'), req_station) AS station_ref_id,
    CASE WHEN regexp_full_match(json_extract_string(rec, '$.ts'),
                                '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
      THEN TRY_CAST(replace(json_extract_string(rec, '$.ts'), 'T', ' ') AS TIMESTAMP) END AS ts,
    TRY_CAST(json_extract_string(rec, '$.total_active_power') AS DOUBLE) AS total_active_power,
    TRY_CAST(json_extract_string(rec, '$.not_use_power') AS DOUBLE) AS not_use_power,
    TRY_CAST(json_extract_string(rec, '$.temp') AS DOUBLE) AS temp,
    TRY_CAST(json_extract_string(rec, '$.humidity') AS DOUBLE) AS humidity,
    TRY_CAST(json_extract_string(rec, '$.windSpeed') AS DOUBLE) AS windSpeed,
    CAST(TRY_CAST(json_extract_string(rec, '$.code') AS DOUBLE) AS INT) AS code,
    json_type(rec, '$.not_use_power') IS NOT NULL AS c_nup,
    json_type(rec, '$.temp') IS NOT NULL AS c_temp,
    json_type(rec, '$.humidity') IS NOT NULL AS c_hum,
    json_type(rec, '$.windSpeed') IS NOT NULL AS c_wind,
    json_type(rec, '$.code') IS NOT NULL AS c_code
  FROM recs
), flagged AS (
  SELECT *, ts IS NOT NULL AND count(ts) OVER (PARTITION BY request_id) >= 672 AS usable,
    bool_or(c_nup) OVER (PARTITION BY request_id) AS h_nup,
    bool_or(c_temp) OVER (PARTITION BY request_id) AS h_temp,
    bool_or(c_hum) OVER (PARTITION BY request_id) AS h_hum,
    bool_or(c_wind) OVER (PARTITION BY request_id) AS h_wind,
    bool_or(c_code) OVER (PARTITION BY request_id) AS h_code
  FROM typed
)"""

INGEST_FORECAST_REQUESTS_SQL = f"""WITH {REQUEST_CTE}
SELECT request_id, rec_no, station_ref_id, ts, total_active_power, not_use_power, temp, humidity,
  windSpeed, code, usable FROM flagged"""

REQUEST_HISTORY_SQL = f"""WITH {REQUEST_CTE}, d AS (
  SELECT request_id, rec_no, station_ref_id, ts, total_active_power,
    CASE WHEN h_nup THEN not_use_power ELSE 0.7 * total_active_power END AS nup,
    CASE WHEN h_temp THEN temp ELSE 25.0 END AS temp,
    CASE WHEN h_hum THEN humidity ELSE 60.0 END AS humidity,
    CASE WHEN h_wind THEN windSpeed ELSE 5.0 END AS windSpeed,
    coalesce(code, 999) AS code,
    list_filter([CASE WHEN NOT h_nup THEN 'not_use_power' END,
                 CASE WHEN NOT h_temp THEN 'temp' END,
                 CASE WHEN NOT h_hum THEN 'humidity' END,
                 CASE WHEN NOT h_wind THEN 'windSpeed' END,
                 CASE WHEN NOT h_code THEN 'code' END], lambda x: x IS NOT NULL) AS missing_filled
  FROM flagged WHERE usable
)
SELECT request_id, rec_no, station_ref_id, ts,
  CASE WHEN total_active_power < 0 THEN 0.0 ELSE total_active_power END AS total_active_power,
  CASE WHEN nup < 0 THEN 0.0 ELSE nup END AS not_use_power,
  temp, humidity, windSpeed, CAST(code AS INT) AS code, missing_filled
FROM d"""

LOGGED_CTE = REQUEST_CTE.replace("FROM forecast_requests", "FROM request_log WHERE json_valid(body)")

SERVING_CONTEXT_SQL = REQUEST_HISTORY_SQL.replace(REQUEST_CTE, LOGGED_CTE).replace("WITH req AS", "WITH history AS (WITH req AS", 1) + """
), newest AS (
  SELECT DISTINCT ON (l.station_ref_id) l.station_ref_id, l.request_id, l.received_at
  FROM request_log l JOIN history h USING (request_id)
  ORDER BY l.station_ref_id, l.received_at DESC, l.request_id DESC
), placed AS (
  SELECT n.station_ref_id, n.received_at, h.* EXCLUDE (station_ref_id, missing_filled),
    row_number() OVER (PARTITION BY h.request_id ORDER BY h.ts DESC, h.rec_no DESC) AS back
  FROM newest n JOIN history h USING (request_id)
)
SELECT station_ref_id, CAST(673 - back AS INT) AS pos, request_id, received_at, ts, total_active_power,
  not_use_power, temp, humidity, windSpeed, code FROM placed WHERE back <= 672"""

REQUEST_HISTORY_SKEW_SQL = f"""WITH {LOGGED_CTE}, {MERGED_SERIES_CTE}, one AS (
  SELECT DISTINCT ON (f.request_id, f.ts) f.request_id, r.req_station AS station_ref_id, f.ts,
    f.total_active_power AS power, f.not_use_power
  FROM flagged f JOIN req r USING (request_id) WHERE f.ts IS NOT NULL ORDER BY f.request_id, f.ts, f.rec_no
), v AS (
  SELECT o.request_id, o.station_ref_id, 'power' AS target, o.power AS sent, m.total_active_power AS read
  FROM one o LEFT JOIN merged m USING (station_ref_id, ts)
  UNION ALL
  SELECT o.request_id, o.station_ref_id, 'not_use_power', o.not_use_power, m.not_use_power
  FROM one o LEFT JOIN merged m USING (station_ref_id, ts)
), ok AS (SELECT *, coalesce(isfinite(sent) AND isfinite(read), false) AS pair FROM v)
SELECT request_id, target, station_ref_id, count(*) AS records, count(*) FILTER (pair) AS compared,
  avg(abs(sent - read)) FILTER (pair) AS mean_abs_diff,
  sum(abs(sent)) FILTER (pair) / nullif(sum(abs(read)) FILTER (pair), 0) AS level_ratio
FROM ok GROUP BY ALL"""
