"""Data-quality reports of the raw meter feed and per-station history sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.config import (
    KEY, MIN_FORECAST_ROWS, MIN_POOLED_ROWS, MIN_STL_ROWS, MIN_TRAIN_ROWS, PAST_STEPS,
    FUTURE_STEPS, TS,
)
from loadcast.operators import series


def reading_conflicts(meter: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Per station: rows, distinct slots, exact copies, slots re-sent with
    another value, and rows that arrived over an hour late.

    The feed is shuffled once on (station, ts); the three finer groupings
    run inside those tasks and only the per-slot summary reaches the final
    per-station aggregate.
    """
    cols = ["ts", KEY, "total_active_power", "meter_sn", "ingested_at"]
    late = (F.col("ingested_at") > F.timestamp_add("MINUTE", F.lit(late_after_minutes), F.col(TS))).cast("long")
    distinct_rows = (meter.select(*cols).repartition(KEY, TS)
                     .groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
                     .withColumn("late", late * F.col("c")))
    per_value = distinct_rows.groupBy(KEY, TS, "total_active_power").agg(
        F.sum("c").alias("c"), F.count(F.lit(1)).alias("d"), F.sum("late").alias("late"))
    per_slot = per_value.groupBy(KEY, TS).agg(
        F.sum("c").alias("c"), F.sum("d").alias("d"), F.sum("late").alias("late"),
        F.count(F.lit(1)).alias("values"))
    return per_slot.groupBy(KEY).agg(
        F.sum("c").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("slots"),
        (F.sum("c") - F.sum("d")).cast("long").alias("exact_copies"),
        F.sum((F.col("values") >= 2).cast("long")).cast("long").alias("conflicting_slots"),
        F.sum("late").cast("long").alias("late_rows"),
    )


def spacing_report(meter: DataFrame) -> DataFrame:
    """Per station and gap in whole seconds between consecutive distinct
    reading times: how many consecutive pairs have that gap."""
    slots = meter.select(KEY, TS).distinct()
    numbered = series.number_rows(slots).rows
    gaps = series.windowed(numbered, {"_prev": F.lag(TS, 1).over(series.block_window())},
                           halo_before=1)
    return (gaps.where("_prev IS NOT NULL")
            .withColumn("gap_seconds", F.timestamp_diff("SECOND", F.col("_prev"), F.col(TS)).cast("long"))
            .groupBy(KEY, "gap_seconds").agg(F.count(F.lit(1)).alias("pairs")))


def first_station(meter: DataFrame) -> DataFrame:
    """The smallest station id in text order and its number of readings."""
    counts = meter.groupBy(KEY).agg(F.count(F.lit(1)).alias("readings"))
    return counts.agg(F.min(KEY).alias(KEY), F.min_by("readings", KEY).alias("readings"))


def station_row_counts(df: DataFrame, name: str = "rows") -> DataFrame:
    return df.groupBy(KEY).agg(F.count(F.lit(1)).alias(name))


def history_eligibility(merged: DataFrame, pooled: DataFrame) -> DataFrame:
    """Per station: merged and pooled row counts and what each history allows."""
    a = station_row_counts(merged, "rows")
    b = station_row_counts(pooled, "pooled_rows")
    out = a.join(b, KEY, "full_outer").select(
        KEY, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("pooled_rows", F.lit(0)).cast("long").alias("pooled_rows"))
    return out.withColumns({
        "can_forecast": F.col("rows") >= MIN_FORECAST_ROWS,
        "stl_ready": F.col("rows") >= MIN_STL_ROWS,
        "can_train": F.col("rows") >= MIN_TRAIN_ROWS,
        "can_pool": F.col("pooled_rows") >= MIN_POOLED_ROWS,
    })


def station_info(merged: DataFrame, past: int = PAST_STEPS, future: int = FUTURE_STEPS) -> DataFrame:
    """Per station: merged rows and the number of past+future windows."""
    span = past + future - 1
    return station_row_counts(merged, "data_points").select(
        KEY, F.col("data_points").cast("long").alias("data_points"),
        F.greatest(F.col("data_points") - span, F.lit(0)).cast("long").alias("training_samples"))
