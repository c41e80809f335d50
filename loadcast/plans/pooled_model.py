"""Jobs of the day-ahead model that all stations of the exported load series share.

The model sees the last 480 quarter-hours of a station, in units of the station's
own mean and spread, and forecasts the next 96. Its fit adds up over all stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.config import KEY, POOLED_FUTURE, POOLED_PAST, POOLED_TS, STEPS_PER_DAY, TRAIN_SHARE, TS
from loadcast.operators import dayahead, series
from loadcast.operators import window_model as wm
from loadcast.plans.dayahead import pooled_complete_rows
from loadcast.plans.models import SCALERS, bundles, row_counts
from loadcast.runtime import cut_lineage, new_table_path
from loadcast.sources import registry, tables

DAY = wm.Shape(POOLED_PAST, POOLED_FUTURE, lowest=float("-inf"))
LOAD = (dayahead.LOAD,)
SPAN = DAY.past + DAY.future


def pooled_rows(spark: SparkSession, folder: str, loads: DataFrame) -> DataFrame:
    return wm.model_rows(loads, tables.holiday_dates(spark, folder), LOAD, POOLED_TS, clip=False)


def train_pooled(rows: DataFrame, known: DataFrame) -> DataFrame:
    """One model from all windows within the first ``known`` rows of each station, on a row per station with its scalers."""
    n = F.col("known") - SPAN + 1
    bounds = known.where(n > 0).withColumn("fit_to", F.ceil(n * F.lit(TRAIN_SHARE)).cast("long")).select(
        KEY, F.col("known").alias("n_rows"), F.lit(0).cast("long").alias("fit_from"), "fit_to",
        F.col("fit_to").alias("held_from"), n.cast("long").alias("held_to"))
    scalers = wm.fit_scalers(rows, known.select(KEY, F.col("known").alias("upto")), LOAD).drop("upto")
    return wm.train(rows, scalers.join(bounds, KEY), DAY, keys=("target",))


def without_last_day(rows: DataFrame) -> DataFrame:
    """``known`` rows of each station that has enough of them to hold its last day back."""
    return cut_lineage(row_counts(rows).where(F.col("n_rows") >= SPAN).select(KEY, (F.col("n_rows") - DAY.future).alias("known")), "known_rows")


def train_pooled_day_ahead(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Train one day-ahead model on all stations but for their last days, store it, and describe it in one row.

    The registry has a row per station: the shared weights and the station's own scalers.
    """
    rows = pooled_rows(spark, folder, pooled_complete_rows(spark, folder))
    models = train_pooled(rows, without_last_day(rows))
    version = registry.save_models(bundles(models, shape=DAY), root or new_table_path(spark, "pooled_registry"))
    return models.where("weights is not null").groupBy("weights", "best_epoch", "history").agg(
        F.count("*").alias("stations"), F.sum(F.col("fit_to") - F.col("fit_from")).alias("training_samples")).select(
        F.lit(version).alias("version"), "stations", "training_samples", F.array(*map(F.lit, DAY.inputs)).alias("columns"),
        "weights", "best_epoch", "history")


def backtest_pooled_day_ahead(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the pooled model and of the previous day on each station's last day, and on all of them (station null)."""
    complete = cut_lineage(pooled_complete_rows(spark, folder), "complete_rows")
    rows = pooled_rows(spark, folder, complete)
    known = without_last_day(rows)
    last = known.select(KEY, (F.col("known") - DAY.past).alias("held_from"), (F.col("known") - DAY.past + 1).alias("held_to"))
    jobs = train_pooled(rows, known).select(KEY, "target", *SCALERS, "weights").join(last, KEY)
    said = wm.forecast(rows, jobs, DAY).select(
        KEY, (F.col("step") + DAY.past).alias("pos"), F.col("forecast").alias("m"))
    points = dayahead.previous_day_points(dayahead.holdout_tail(complete)).join(said, [KEY, "pos"])
    return with_both_errors(cut_lineage(points, "backtest"), [KEY]).unionByName(
        dayahead.fleet_errors(points.withColumn("p", F.col("m"))).select(
            F.lit(None).cast("string").alias(KEY), F.col("mape_pct").alias("model_mape_pct"), F.col("rmse").alias("model_rmse"), "points")
        .join(dayahead.fleet_errors(points).select(F.col("mape_pct").alias("naive_mape_pct"), F.col("rmse").alias("naive_rmse"))))


def with_both_errors(points: DataFrame, group: list[str]) -> DataFrame:
    """MAPE and RMSE per group of the model's forecast ``m`` and of the naive one ``p`` for the actual ``a``."""
    errors = lambda name, said: dayahead.station_errors(points.withColumn("p", F.col(said)), group).select(
        *group, F.col("mape_pct").alias(f"{name}_mape_pct"), F.col("rmse").alias(f"{name}_rmse"), "points")
    return errors("model", "m").join(errors("naive", "p").drop("points"), group)


def quarter_hours(loads: DataFrame) -> DataFrame:
    """``loads`` on the gapless quarter-hours from each station's first day to the end of its last one."""
    span = loads.groupBy(KEY).agg(F.to_date(F.min(POOLED_TS)).alias("first"), F.to_date(F.max(POOLED_TS)).alias("last"))
    days = span.select(KEY, F.explode(F.sequence("first", "last")).alias("date"))
    slots = days.select(KEY, F.explode(F.sequence(F.lit(0), F.lit(STEPS_PER_DAY - 1))).alias("slot"), "date").select(
        KEY, F.timestamp_add("MINUTE", F.col("slot") * (24 * 60 // STEPS_PER_DAY), F.col("date").cast("timestamp_ntz")).alias(POOLED_TS))
    return slots.join(loads.select(KEY, POOLED_TS, *LOAD), [KEY, POOLED_TS], "left")


def day_ahead_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the pooled model and of the previous day for every station and date of the latest fifth of all days.

    The model is fitted on the days before; a station that starts later is scaled
    by its own rows before the date. The forecasts are stored before they are scored.
    """
    loads = cut_lineage(pooled_complete_rows(spark, folder), "complete_rows")
    rows = pooled_rows(spark, folder, quarter_hours(loads))
    dates = cut_lineage(loads.select(F.to_date(POOLED_TS).alias("date")).distinct(), "dates")
    first = dates.orderBy("date").offset(int(dates.count() * TRAIN_SHARE)).limit(1)
    start = cut_lineage(rows.groupBy(KEY).agg(F.to_date(F.min(TS)).alias("start")).join(F.broadcast(first)), "starts")
    position = lambda date: F.datediff(date, F.col("start")).cast("long") * STEPS_PER_DAY
    known = cut_lineage(start.select(KEY, position(F.col("date")).alias("known")), "known_rows")
    models = train_pooled(rows, known)
    weights = models.where("weights is not null").select("target", "weights").limit(1)

    per_day = loads.groupBy(KEY, F.to_date(POOLED_TS).alias("date")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(series.Window.partitionBy(KEY).orderBy("date").rowsBetween(series.Window.unboundedPreceding, -1))
    replayed = (per_day.withColumn("before", before).where(F.col("before") >= DAY.past).join(start.withColumnRenamed("date", "from"), KEY)
                .where(F.col("date") >= F.col("from")).select(KEY, "date", position(F.col("date")).alias("upto")))
    replayed = cut_lineage(replayed, "replayed_days")
    scalers = models.select(KEY, *SCALERS)
    late = replayed.join(scalers, KEY, "left_anti")
    scaled = replayed.join(scalers, KEY).unionByName(
        late.join(wm.fit_scalers(rows, late.select(KEY, "upto"), LOAD).drop("target"), [KEY, "upto"]).select(KEY, "date", "upto", *SCALERS))
    jobs = scaled.join(F.broadcast(weights)).select(KEY, "target", *SCALERS, "weights", (F.col("upto") - DAY.past).alias("held_from"),
                                                   (F.col("upto") - DAY.past + 1).alias("held_to"))
    said = wm.forecast(rows, jobs, DAY)
    placed = said.select(KEY, (F.col("number") + DAY.past + F.col("step") - 1).alias(series.RN), F.col("forecast").alias("m"))
    stored = cut_lineage(placed.join(rows.select(KEY, series.RN, TS), [KEY, series.RN]).select(KEY, TS, "m"), "replayed_forecasts")

    yesterday = loads.select(KEY, F.timestamp_add("DAY", F.lit(1), F.col(POOLED_TS)).alias(TS), F.col("load").alias("p"))
    points = stored.join(loads.select(KEY, F.col(POOLED_TS).alias(TS), F.col("load").alias("a")), [KEY, TS]).join(yesterday, [KEY, TS])
    return with_both_errors(cut_lineage(points.withColumn("date", F.to_date(TS)), "replay"), [KEY, "date"]).select(
        KEY, "date", "model_mape_pct", "naive_mape_pct", "model_rmse", "naive_rmse", "points")
