"""The forecast horizon: future slots, decoder input, published layout and documents.

A forecast covers ``FUTURE_STEPS`` quarter-hours after a station's last
reading. Timestamps are the last reading plus 15 minutes per step, not
snapped to a grid; ``day`` numbers the 96-step horizon days from 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.config import (
    FUTURE_STEPS, KEY, MIN_FORECAST_ROWS, PAST_STEPS, STEP_MINUTES, STEPS_PER_DAY, TARGETS, TS,
)
from loadcast.functions.numeric import clip_non_negative
from loadcast.operators.dayahead import tail_rows
from loadcast.runtime import cut_lineage

MODEL_TYPE = "EncDec_7d_Power"
FILLED_WEATHER = ["temp", "humidity", "windSpeed", "code"]
DOC_TIME = "yyyy-MM-dd'T'HH:mm:ss"


def step_columns(last_ts: str = "last_ts", step: str = "step") -> dict[str, Column]:
    """``timestamp``, ``day``, ``hour_of_day`` and ``minute_of_hour`` of a step."""
    t = F.timestamp_add("MINUTE", F.col(step) * STEP_MINUTES, F.col(last_ts))
    return {
        "timestamp": t,
        "day": ((F.col(step) - 1) / STEPS_PER_DAY).cast("int") + 1,
        "hour_of_day": F.hour(t),
        "minute_of_hour": F.minute(t),
    }


def last_readings(series: DataFrame, min_rows: int = MIN_FORECAST_ROWS) -> DataFrame:
    """Per station with at least ``min_rows`` rows: row count, last ``ts`` and
    the values of both targets at that time. One partial aggregate."""
    return (series.groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max(TS).alias("last_ts"),
                 F.max_by(F.struct(*TARGETS), TS).alias("_last"))
            .where(F.col("n_rows") >= min_rows))


def horizon(last: DataFrame, steps: int = FUTURE_STEPS) -> DataFrame:
    """One row per station and step 1..steps with the step's clock fields."""
    out = last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    return out.withColumns(step_columns())


def decoder_frame(last: DataFrame, steps: int = FUTURE_STEPS) -> DataFrame:
    """Repeat-last decoder input: the last reading's targets at every step."""
    out = horizon(last, steps)
    return out.select(KEY, "step", "timestamp", *[F.col(f"_last.{c}").alias(c) for c in TARGETS])


def seasonal_stand_in(series: DataFrame, past: int = PAST_STEPS) -> DataFrame:
    """Stand-in forecast that repeats the last ``past`` rows: step ``s`` takes
    the values of the station's ``s``-th row of its latest ``past`` rows.

    Only the tail of each station (bounded by ``past`` rows) is grouped.
    """
    tail = tail_rows(series.select(KEY, TS, *TARGETS), past, TS)
    tail = tail.withColumn("last_ts", F.max(TS).over(Window.partitionBy(KEY)))
    return tail.select(KEY, F.col("pos").alias("step"), "last_ts", *TARGETS)


def format_forecast(forecast: DataFrame) -> DataFrame:
    """Published layout: floored targets, step, horizon day and clock fields.

    ``forecast`` has ``station_ref_id, step, last_ts`` and both targets.
    """
    out = forecast.withColumns(step_columns())
    return out.select(KEY, "timestamp", *[clip_non_negative(c).alias(c) for c in TARGETS],
                      F.col("step").cast("int").alias("step"), "day", "hour_of_day",
                      "minute_of_hour")


def forecast_summary(formatted: DataFrame) -> DataFrame:
    """Mean, min and max of both targets per station and horizon day, plus
    an overall row per station with ``day`` NULL."""
    aggs = []
    for c, p in zip(TARGETS, ("power", "not_use_power")):
        aggs += [F.avg(c).alias(f"{p}_mean"), F.min(c).alias(f"{p}_min"), F.max(c).alias(f"{p}_max")]
    out = formatted.rollup(KEY, "day").agg(*aggs, F.grouping(KEY).alias("_gk"))
    return out.where("_gk = 0").drop("_gk")


def forecast_documents(formatted: DataFrame, stations: DataFrame) -> DataFrame:
    """One JSON document per station from formatted forecast rows.

    ``stations`` has per station ``input_data_points`` and ``has_weather``.
    Points are ordered by step; the per-station group is bounded by the
    horizon length.
    """
    point = F.struct(
        F.date_format("timestamp", DOC_TIME).alias("timestamp"),
        *TARGETS, "step", "day", "hour_of_day", "minute_of_hour")
    per = formatted.groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.struct("step", point.alias("p")))).alias("_pts"),
        F.min_by("timestamp", "step").alias("_start"),
        F.max_by("timestamp", "step").alias("_end"),
        F.count(F.lit(1)).alias("_n"))
    per = per.join(cut_lineage(stations), KEY, "left")
    missing = F.when(F.coalesce(F.col("has_weather"), F.lit(False)), F.array().cast("array<string>")) \
        .otherwise(F.array(*[F.lit(c) for c in FILLED_WEATHER]))
    doc = F.struct(
        F.lit("success").alias("status"),
        F.col(KEY).alias("station_id"),
        F.date_format("_start", DOC_TIME).alias("prediction_start"),
        F.date_format("_end", DOC_TIME).alias("prediction_end"),
        F.col("_n").cast("int").alias("total_points"),
        F.transform("_pts", lambda x: x["p"]).alias("predictions"),
        F.struct(
            F.lit(MODEL_TYPE).alias("model_type"),
            F.lit(FUTURE_STEPS // STEPS_PER_DAY).alias("prediction_horizon_days"),
            F.lit(STEP_MINUTES).alias("interval_minutes"),
            F.coalesce(F.col("input_data_points"), F.lit(0)).cast("long").alias("input_data_points"),
            missing.alias("missing_columns_filled"),
        ).alias("metadata"),
    )
    return per.select(KEY, F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write one JSON text file per station under ``path/station_ref_id=<id>/``."""
    docs.repartition(KEY).write.mode("errorifexists").partitionBy(KEY).text(path)
