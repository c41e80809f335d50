"""The exported day-ahead load series: text coercion, usable rows, windows.

This series (``energy_date``, ``station_ref_id``, ``load_discharge_delta``
and weather) feeds one model shared by all stations. Its load arrives as
text and is read as a number first; every later step works per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.config import (
    KEY, MIN_POOLED_ROWS, POOLED_FEATURES, POOLED_FUTURE, POOLED_LAGS, POOLED_PAST,
    POOLED_ROLLING, POOLED_TS, WEATHER_MEASURES,
)
from loadcast.functions.calendar import cyclical_time
from loadcast.functions.numeric import parse_decimal_text
from loadcast.functions.weather import temp_squared
from loadcast.operators.calendar import with_holiday_flag
from loadcast.operators.cleaning import sigma_clip
from loadcast.operators import series
from loadcast.operators import windows as win
from loadcast.runtime import cut_lineage

LOAD = "load"


def with_load(records: DataFrame) -> DataFrame:
    """Add ``load``: the exported text read as a plain decimal, else NULL."""
    return records.withColumn(LOAD, parse_decimal_text("load_discharge_delta"))


def distinct_records(records: DataFrame) -> DataFrame:
    """Exact repeated rows counted once."""
    return records.dropDuplicates()


def complete_rows(records: DataFrame) -> DataFrame:
    """Distinct rows with a readable load and all three weather measures."""
    df = with_load(distinct_records(records))
    return df.na.drop(subset=[LOAD, *WEATHER_MEASURES]).select(
        KEY, POOLED_TS, LOAD, *WEATHER_MEASURES)


def load_windows(df: DataFrame, lags=POOLED_LAGS, sizes=POOLED_ROLLING) -> DataFrame:
    """Forward-fill ``load`` within each station, then add ``load_lag{n}``,
    ``load_ma{n}`` and ``load_std{n}`` over row offsets and trailing frames.

    ``df`` must be unique on (station, energy_date).
    """
    rows = series.number_rows(df, KEY, POOLED_TS).rows
    filled = series.forward_fill(rows, [LOAD])
    wc = win.lag_columns([LOAD], lags) + win.rolling_columns([LOAD], sizes)
    return win.apply_windows(filled, wc).drop(series.RN)


def window_index(df: DataFrame, past: int, future: int, train_share: float,
                 order: str, names=("past_start", "past_end", "target_start", "target_end")
                 ) -> DataFrame:
    """Index of the stride-1 windows of ``past`` then ``future`` rows per station.

    Window ``i`` starts at row ``i``; the four timestamps are those of rows
    ``i``, ``i+past-1``, ``i+past`` and ``i+past+future-1``, read with
    row-offset leads. The first ``floor(train_share * N)`` windows of a
    station train, the rest validate.
    """
    num = series.number_rows(df.select(KEY, order), KEY, order)
    span = past + future
    counts = num.counts.withColumn("_N", F.col("n_rows") - span + 1).where("_N > 0")
    rows = num.rows.join(cut_lineage(counts.select(KEY, "_N")), KEY)
    w = series.block_window(KEY)
    cols = {
        names[0]: F.col(order),
        names[1]: F.lead(order, past - 1).over(w),
        names[2]: F.lead(order, past).over(w),
        names[3]: F.lead(order, span - 1).over(w),
    }
    out = series.windowed(rows, cols, KEY, halo_after=span - 1).where(F.col(series.RN) < F.col("_N"))
    split = F.when(F.col(series.RN) < F.floor(F.col("_N") * F.lit(train_share)), "train") \
        .otherwise("validation")
    return out.select(KEY, F.col(series.RN).cast("int").alias("sample"), *names,
                      split.alias("split"))


def tail_rows(df: DataFrame, n: int, order: str) -> DataFrame:
    """The last ``n`` rows of every station with at least ``n`` rows, with
    ``pos`` 1..n in time order; other stations give none."""
    num = series.number_rows(df, KEY, order)
    counts = num.counts.where(F.col("n_rows") >= n)
    out = num.rows.join(cut_lineage(counts), KEY).where(F.col(series.RN) >= F.col("n_rows") - n)
    return out.withColumn("pos", (F.col(series.RN) - F.col("n_rows") + n + 1).cast("int")) \
        .drop(series.RN, "n_rows")


def holdout_tail(df: DataFrame, past: int = POOLED_PAST, future: int = POOLED_FUTURE) -> DataFrame:
    """Each station's last ``past + future`` rows: context then truth."""
    out = tail_rows(df, past + future, POOLED_TS)
    return out.withColumn("role", F.when(F.col("pos") <= past, "context").otherwise("truth"))


def previous_day_points(tail: DataFrame, past: int = POOLED_PAST,
                        future: int = POOLED_FUTURE) -> DataFrame:
    """Truth rows of a holdout tail with the load one day (``future`` rows)
    earlier as a stand-in prediction ``p``; ``a`` is the actual load."""
    truth = tail.where(F.col("pos") > past).select(KEY, "pos", F.col(LOAD).alias("a"))
    prev = tail.where(F.col("pos") > past - future).select(
        KEY, (F.col("pos") + future).alias("pos"), F.col(LOAD).alias("p"))
    return truth.join(prev, [KEY, "pos"], "left")


MACHINE_EPS = 2.220446049250313e-16
ZERO_GUARD = 1e-6


def station_errors(points: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per station, or other ``group``: percent MAPE with zero actuals replaced by 1e-6 and RMSE."""
    a = F.when(F.col("a") == 0, F.lit(ZERO_GUARD)).otherwise(F.col("a"))
    ape = F.abs(a - F.col("p")) / F.greatest(F.abs(a), F.lit(MACHINE_EPS))
    return points.groupBy(*(group or [KEY])).agg(
        (F.avg(ape) * 100).alias("mape_pct"),
        F.sqrt(F.avg(F.pow(F.col("a") - F.col("p"), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("points"))


def fleet_errors(points: DataFrame) -> DataFrame:
    """Pooled percent MAPE (no zero guard) and RMSE over every station's points."""
    ape = F.abs(F.col("a") - F.col("p")) / F.greatest(F.abs(F.col("a")), F.lit(MACHINE_EPS))
    return points.agg(
        (F.avg(ape) * 100).alias("mape_pct"),
        F.sqrt(F.avg(F.pow(F.col("a") - F.col("p"), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("points"),
        F.count_distinct(KEY).alias("stations"))


def usable_stations(df: DataFrame, min_rows: int = MIN_POOLED_ROWS) -> DataFrame:
    return df.groupBy(KEY).count().where(F.col("count") >= min_rows).select(KEY)


def pooled_features(records: DataFrame, holidays: DataFrame) -> DataFrame:
    """The 20-feature table of the pooled day-ahead model, per station and slot.

    Order matters and follows the model's recipe: read the load, fill it
    forward within the station, take lags and trailing statistics of the
    filled load, add holiday, cyclical hour (no minutes) and weekday and
    squared temperature; then clip the load to three sample standard
    deviations per station, fill every column forward within the station,
    drop rows still missing a value (each station's warm-up rows) and number
    the remaining stations. Nothing is carried across stations.
    """
    base = with_load(distinct_records(records)).select(KEY, POOLED_TS, LOAD, *WEATHER_MEASURES)
    rows = series.forward_fill(series.number_rows(base, KEY, POOLED_TS).rows, [LOAD])
    wc = win.lag_columns([LOAD], POOLED_LAGS) + win.rolling_columns([LOAD], POOLED_ROLLING)
    feats = win.apply_windows(rows, wc)
    feats = with_holiday_flag(feats, holidays, POOLED_TS).withColumns({
        **cyclical_time(POOLED_TS, with_minutes=False),
        "temp_squared": temp_squared("temp"),
    })
    feats = cut_lineage(sigma_clip(feats, LOAD))
    numeric = [c for c in POOLED_FEATURES if c != "station_enc"]
    feats = series.forward_fill(feats, [LOAD, *numeric]).drop(series.RN)
    feats = cut_lineage(feats.na.drop(subset=[LOAD, *numeric]))
    codes = series.text_rank(feats, KEY, "station_enc")
    return feats.join(cut_lineage(codes), KEY).select(
        KEY, POOLED_TS, LOAD, *POOLED_FEATURES)
