"""Jobs that train, store, score and use the seven-day station models.

One model per station forecasts the next 672 quarter-hours of both loads from the
last 672 and the calendar. Models are rows of a registry. Jobs that need stored
models take the registry's folder, and without one train into a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.config import FUTURE_STEPS, KEY, MAPE_FLOOR, PAST_STEPS, PREFIX, STEP_MINUTES, TARGETS, TRAIN_SHARE, TS
from loadcast.operators import horizon, metrics, series
from loadcast.operators import window_model as wm
from loadcast.plans.horizon import seasonal_naive_mape
from loadcast.plans.merged import merged_series
from loadcast.plans.pipelines import SEPARATOR, usable_request_history
from loadcast.runtime import cut_lineage, new_table_path
from loadcast.sources import registry, tables

WEEK = wm.Shape(PAST_STEPS, FUTURE_STEPS)
# What a forecast knows of the week ahead: the calendar, and no readings.
MODE = "recursive"
SCALERS = ["mean", "scale", "low", "high"]


def merged_rows(spark: SparkSession, folder: str) -> DataFrame:
    return wm.model_rows(merged_series(spark, folder), tables.holiday_dates(spark, folder))


def row_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(KEY).agg((F.max(series.RN) + 1).alias("n_rows"))


def window_jobs(rows: DataFrame, first: Column, stop: Column, counts: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """A job per station and target over the windows within the rows ``first`` up to ``stop`` of its series.

    The earlier windows train and the later ones validate, as in the sample index.
    The scalers are fitted on the rows that the training windows cover.
    """
    span = WEEK.past + WEEK.future
    n = F.col("_stop") - F.col("_first") - span + 1
    split = F.col("_first") + F.floor(F.col("_n") * F.lit(train_share)).cast("long")
    bounds = cut_lineage(
        counts.select(KEY, "n_rows", first.cast("long").alias("_first"), stop.cast("long").alias("_stop")).withColumn("_n", n).where("_n > 1")
        .select(KEY, "n_rows", F.col("_first").alias("fit_from"), split.alias("fit_to"), split.alias("held_from"),
                (F.col("_first") + F.col("_n")).alias("held_to")), "window_bounds")
    scalers = wm.fit_scalers(rows, bounds.select(KEY, (F.col("fit_to") + span - 1).alias("upto")))
    return scalers.drop("upto").join(bounds, KEY)


def bundles(models: DataFrame, parent: Column | None = None, settings: dict[str, str] | None = None, shape: wm.Shape = WEEK) -> DataFrame:
    """One registry row per station from trained jobs, which are one row per target."""
    head = F.struct("target", *SCALERS, "weights", "state", "best_epoch", "history")
    pairs = [F.lit(x) for pair in (settings or {"drop_rate": str(wm.DROP_RATE)}).items() for x in pair]
    return models.where("weights is not null").groupBy(KEY).agg(
        F.first(parent if parent is not None else F.lit(None).cast("string")).alias("parent_version"),
        F.first("n_rows").alias("data_points"), F.first(F.col("fit_to") - F.col("fit_from")).alias("training_samples"),
        F.sort_array(F.collect_list(head)).alias("heads")).withColumns({
            "mode": F.lit(MODE), "settings": F.create_map(*pairs), "columns": F.array(*map(F.lit, shape.inputs))})


def heads(models: DataFrame) -> DataFrame:
    """Registry rows as one row per station and target."""
    return models.select(KEY, "version", F.explode("heads").alias("h")).select(KEY, "version", "h.*")


def trained_on(rows: DataFrame) -> DataFrame:
    """The fitted jobs of all stations with at least two windows in ``rows``."""
    return wm.train(rows, window_jobs(rows, F.lit(0), F.col("n_rows"), row_counts(rows)), WEEK)


def trained(spark: SparkSession, folder: str) -> DataFrame:
    return trained_on(merged_rows(spark, folder))


def store_station_models(spark: SparkSession, folder: str, root: str | None = None) -> str:
    """Train a model per station into the registry at ``root``, a fresh one by default, and return its folder."""
    root = root or new_table_path(spark, "model_registry")
    registry.save_models(bundles(trained(spark, folder)), root)
    return root


def day_errors(errors: Column) -> Column:
    """``(day, ape, points)`` of each horizon day, and of all of them with ``day`` null."""
    total = lambda name: F.aggregate(errors, F.lit(0.0), lambda a, x: a + x[name])
    each = F.transform(errors, lambda e: F.struct(e["day"].cast("int").alias("day"), e["ape"].alias("ape"), e["ape_points"].alias("points")))
    whole = F.struct(F.lit(None).cast("int").alias("day"), total("ape").alias("ape"), total("ape_points").alias("points"))
    return F.concat(each, F.array(whole))


def target_name(target: str = "target") -> Column:
    """The short name that reports use for a target."""
    return F.create_map(*[F.lit(x) for pair in PREFIX.items() for x in pair])[F.col(target)]


def train_station_models(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Train and store one model per station; the stored rows without their weights, with the last losses."""
    stored = registry.load_models(spark, store_station_models(spark, folder, root))
    return stored.select(KEY, "version", "mode", "data_points", "training_samples", "columns", F.transform("heads", lambda h: F.struct(
        h["target"].alias("target"), h["mean"].alias("mean"), h["scale"].alias("scale"), h["best_epoch"].alias("best_epoch"),
        F.filter(h["history"], lambda e: e["epoch"] == h["best_epoch"])[0]["held_loss"].alias("held_loss"))).alias("targets"))


def validation_mape(rows: DataFrame) -> DataFrame:
    """MAPE of every validation window of the models trained on ``rows``, per station, target and horizon day, and over all days (``day`` null)."""
    found = trained_on(rows).where("weights is not null").select(KEY, target_name().alias("target"), F.explode(day_errors(F.col("errors"))).alias("e"))
    return found.select(KEY, "target", "e.day", F.try_divide("e.ape", "e.points").alias("mape"), F.col("e.points").cast("long").alias("points"),
                        F.lit(MODE).alias("mode"))


def evaluate_station_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model per station and score every validation window."""
    return validation_mape(merged_rows(spark, folder))


def station_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's validation MAPE beside that of repeating the week before; stations without a model have none."""
    merged = cut_lineage(merged_series(spark, folder), "merged")
    own = validation_mape(wm.model_rows(merged, tables.holiday_dates(spark, folder))).where("day is null").select(KEY, "target", F.col("mape").alias("model_mape"))
    naive = seasonal_naive_mape(merged).where("day is null").select(KEY, "target", F.col("mape").alias("naive_mape"), "points")
    return naive.join(own, [KEY, "target"], "left").select(
        KEY, "target", F.lit(MODE).alias("mode"), F.when(F.col("points") > 0, F.col("model_mape")).alias("model_mape"), "naive_mape", "points")


def list_station_models(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The stored versions of all stations, newest first."""
    return registry.list_models(spark, root or store_station_models(spark, folder))


def save_load_models(spark: SparkSession, folder: str) -> DataFrame:
    """Store the models twice and load the newest version of each station whole."""
    root = store_station_models(spark, folder)
    registry.save_models(registry.load_models(spark, root).withColumn("parent_version", F.col("version")), root)
    return registry.load_models(spark, root)


def training_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Training and validation loss of each station's model by epoch, and which epoch was kept."""
    stored = heads(registry.load_models(spark, root or store_station_models(spark, folder)))
    return stored.select(KEY, target_name().alias("target"), "best_epoch", F.explode("history").alias("e")).select(
        KEY, "target", "e.epoch", "e.fit_loss", "e.held_loss", (F.col("e.epoch") == F.col("best_epoch")).alias("best"))


def with_horizon(history: DataFrame) -> DataFrame:
    """A series with the ``FUTURE_STEPS`` slots after its last row, their loads null."""
    last = history.groupBy(KEY).agg(F.max(TS).alias("last_ts"))
    slots = last.select(KEY, F.explode(F.sequence(F.lit(1), F.lit(FUTURE_STEPS))).alias("step"), "last_ts").select(
        KEY, F.timestamp_add("MINUTE", F.col("step") * STEP_MINUTES, F.col("last_ts")).alias(TS))
    return history.select(KEY, TS, *TARGETS).unionByName(slots, allowMissingColumns=True)


def forecast_histories(spark: SparkSession, folder: str, histories: DataFrame, models: DataFrame) -> DataFrame:
    """``(station, step, last_ts)`` and both loads for the week after each series in ``histories``.

    A series' key is its request and station, and the station's model in ``models`` forecasts it.
    """
    rows = wm.model_rows(with_horizon(histories), tables.holiday_dates(spark, folder))
    # The only window wanted is the one whose forecast starts behind the last reading.
    asked = row_counts(rows).select(KEY, F.split(KEY, SEPARATOR, 2)[1].alias("station"), (F.col("n_rows") - WEEK.past - WEEK.future).alias("held_from"))
    own = heads(models).withColumnRenamed(KEY, "station").select("station", "target", *SCALERS, "weights")
    jobs = asked.join(own, "station").drop("station").withColumn("held_to", F.col("held_from") + 1)
    said = wm.forecast(rows, jobs, WEEK)
    wide = said.groupBy(KEY, "step").agg(*[F.max(F.when(F.col("target") == c, F.col("forecast"))).alias(c) for c in TARGETS])
    return wide.join(histories.groupBy(KEY).agg(F.max(TS).alias("last_ts"), F.count("*").alias("input_data_points")), KEY)


def forecast_stations(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One forecast document per station for the week after its newest usable request, written and read back."""
    models = registry.load_models(spark, root or store_station_models(spark, folder))
    history = cut_lineage(usable_request_history(spark, folder), "request_series")
    received = tables.forecast_requests(spark, folder).select("request_id", "received_at").distinct()
    ids = F.split(KEY, SEPARATOR, 2)
    newest = (history.select(KEY, "request_id").distinct().join(received, "request_id").groupBy(ids[1].alias("station"))
              .agg(F.max_by(KEY, F.struct("received_at", "request_id")).alias(KEY)))
    history = cut_lineage(history.join(newest.select(KEY), KEY, "left_semi"), "newest_series")
    found = forecast_histories(spark, folder, history, models).withColumn(KEY, ids[1])
    found = cut_lineage(found, "forecasts")
    sent = history.withColumn(KEY, ids[1]).groupBy(KEY).agg(
        (~F.exists(F.first("missing_filled"), lambda m: m.isin("temp", "humidity", "windSpeed"))).alias("has_weather"))
    stations = found.select(KEY, "input_data_points").distinct().join(sent, KEY, "left")
    docs = horizon.forecast_documents(horizon.format_forecast(found), stations)
    path = new_table_path(spark, "forecast_documents")
    horizon.write_documents(docs, path)
    return spark.read.schema(f"value string, {KEY} string").text(path).select(KEY, F.col("value").alias("document"))


# ---------------------------------------------------------------- fine-tuning and its gain

def scored(rows: DataFrame, forecasts: DataFrame, names: dict[str, str], targets=TARGETS) -> DataFrame:
    """MAPE of the forecast columns ``names`` per station, target and horizon day, and over all days.

    ``names`` leads from a column of ``forecasts`` to that of its MAPE. Only finite
    actuals above the floor count; every day has a row.
    """
    actual = rows.select(KEY, F.col(series.RN), F.explode(F.array(*[
        F.struct(F.lit(c).alias("target"), F.col(f"a_{c}").alias("a")) for c in targets])).alias("r")).select(KEY, series.RN, "r.*")
    points = (forecasts.withColumn(series.RN, F.col("number") + WEEK.past + F.col("step") - 1).join(actual, [KEY, "target", series.RN])
              .withColumn("day", metrics.horizon_day(F.col("step"))))
    counts = F.col("a") > MAPE_FLOOR
    out = points.rollup(KEY, "target", "day").agg(
        *[F.avg(F.when(counts, F.abs(F.col("a") - F.col(c)) / F.col("a"))).alias(name) for c, name in names.items()],
        F.count(F.when(counts, 1)).alias("points"), F.grouping("target").alias("_all"))
    return out.where("_all = 0").withColumn("target", target_name()).drop("_all")


def tune_models(rows: DataFrame, parents: DataFrame, jobs: DataFrame, focus_days: tuple[int, ...] = ()) -> DataFrame:
    """Go on training stored models on the windows of ``jobs``; errors of ``focus_days`` weigh double.

    Scalers and inputs stay the parent's, and the parent's weights compete with the new ones.
    """
    frozen = heads(parents).select(KEY, "target", *SCALERS, "weights", F.col("state").alias("prior"), F.col("version").alias("parent_version"))
    return wm.train(rows, jobs.drop(*SCALERS).join(frozen, [KEY, "target"]), WEEK,
                    day_weights=[2.0 if day + 1 in focus_days else 1.0 for day in range(WEEK.days)])


def finetune(spark: SparkSession, folder: str, focus_days: tuple[int, ...], root: str) -> tuple[DataFrame, str, str]:
    """Train parents on the earlier half of all rows but the last week, and tune them on the later one.

    Returns the numbered rows, and the parents' and the tuned models' versions in the registry at ``root``.
    """
    rows = merged_rows(spark, folder)
    span = WEEK.past + WEEK.future
    known = F.col("n_rows") - WEEK.future
    half = F.floor(known / 2)
    counts = cut_lineage(row_counts(rows).where(F.col("n_rows") >= 2 * (span + 1) + WEEK.future), "row_counts")
    parent = registry.save_models(bundles(wm.train(rows, window_jobs(rows, F.lit(0), half, counts), WEEK)), root)
    stored = registry.load_models(spark, root, version=parent)
    tuned = tune_models(rows, stored, window_jobs(rows, half, known, counts), focus_days)
    settings = {"focus_days": ",".join(map(str, focus_days)), "drop_rate": str(wm.DROP_RATE)}
    return rows, parent, registry.save_models(bundles(tuned, F.col("parent_version"), settings), root)


def finetune_station_models(spark: SparkSession, folder: str, focus_days: tuple[int, ...] = ()) -> DataFrame:
    """Fine-tune stored models on newer readings; the registry with parents and tuned versions, without weights."""
    root = new_table_path(spark, "model_registry")
    finetune(spark, folder, focus_days, root)
    return registry.list_models(spark, root)


def finetune_gain(spark: SparkSession, folder: str, focus_days: tuple[int, ...] = ()) -> DataFrame:
    """Whether fine-tuning improves the forecast of the last week, which neither model has seen."""
    root = new_table_path(spark, "model_registry")
    rows, *versions = finetune(spark, folder, focus_days, root)
    last = row_counts(rows).select(KEY, (F.col("n_rows") - WEEK.past - WEEK.future).alias("held_from")).withColumn("held_to", F.col("held_from") + 1)
    said = []
    for name, version in zip(("parent", "tuned"), versions):
        jobs = heads(registry.load_models(spark, root, version=version)).join(last, KEY)
        said.append(cut_lineage(wm.forecast(rows, jobs.drop("state", "history"), WEEK), "forecasts")
                    .withColumnRenamed("forecast", name))
    both = said[0].join(said[1], [KEY, "target", "number", "step"])
    return scored(rows, both, {"parent": "parent_mape", "tuned": "tuned_mape"}).select(
        KEY, "target", "day", "parent_mape", "tuned_mape", "points")
