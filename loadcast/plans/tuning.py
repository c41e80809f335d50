"""Jobs that search each station's model settings and use the winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.config import DEFAULT_SETTINGS, KEY, SEARCH_SPACE, SELECTION_SEED, TARGETS
from loadcast.operators import trials as tr
from loadcast.operators import window_model as wm
from loadcast.plans.models import MODE, SCALERS, WEEK, merged_rows, row_counts, scored, window_jobs
from loadcast.runtime import cut_lineage, new_table_path
from loadcast.sources import registry

# The search minimises the error of the total load.
SEARCHED = TARGETS[0]


def try_settings(rows: DataFrame, trials: int = 10, seed: int = SELECTION_SEED) -> DataFrame:
    """The MAPE or error of every station in ``rows`` under every trial's settings."""
    jobs = window_jobs(rows, F.lit(0), F.col("n_rows"), row_counts(rows)).where(F.col("target") == SEARCHED)
    return tr.run_trials(rows, jobs, tr.grid_trials(rows.sparkSession, SEARCH_SPACE, trials, seed), WEEK)


def tune(rows: DataFrame, trials: int = 10, seed: int = SELECTION_SEED) -> DataFrame:
    """Store all trials and each station's winner, and return the winners."""
    return cut_lineage(tr.best_trials(cut_lineage(try_settings(rows, trials, seed), "trial_results")), "best_settings")


def run_trials(spark: SparkSession, folder: str, trials: int = 10, seed: int = SELECTION_SEED) -> DataFrame:
    """Every station's MAPE or error under every trial's settings."""
    return try_settings(merged_rows(spark, folder), trials, seed)


def best_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's winning trial and its settings."""
    return tr.best_trials(run_trials(spark, folder))


def tune_station_models(spark: SparkSession, folder: str, trials: int = 10, seed: int = SELECTION_SEED) -> DataFrame:
    """Search every station's settings; store all trials and the winners, and return the winners."""
    return tune(merged_rows(spark, folder), trials, seed)


def resolve_station_params(spark: SparkSession, folder: str) -> DataFrame:
    """The settings that each station's next model is trained with."""
    rows = merged_rows(spark, folder)
    return tr.resolve_settings(rows.select(KEY).distinct(), tune(rows))


def refit(rows: DataFrame, jobs: DataFrame, settings: DataFrame) -> DataFrame:
    """``jobs`` with the ``state`` and ``weights`` of a fit to all their windows under each station's ``settings``."""
    whole = cut_lineage(jobs.withColumns({"fit_to": F.col("held_to"), "held_from": F.col("held_to"),
                                          "weights": F.lit(None).cast("array<double>")}), "refit_jobs")
    sums = wm.window_sums(rows, whole, WEEK, [KEY, "target"]).join(settings, KEY)
    fitted = cut_lineage(sums.withColumn("s", tr.solved_with_settings(WEEK)).select(KEY, "target", "state", "s.weights", *DEFAULT_SETTINGS), "refitted")
    return whole.drop("weights").join(fitted, [KEY, "target"])


def refit_best_params(spark: SparkSession, folder: str) -> DataFrame:
    """Train each station's final model on all its windows with its best settings, store it, and list what is stored."""
    rows = merged_rows(spark, folder)
    jobs = window_jobs(rows, F.lit(0), F.col("n_rows"), row_counts(rows))
    settings = tr.resolve_settings(rows.select(KEY).distinct(), tune(rows))
    head = F.struct("target", *SCALERS, "weights", "state", F.lit(None).alias("best_epoch"), F.lit(None).alias("history"))
    final = refit(rows, jobs, settings).where("weights is not null").groupBy(KEY, *DEFAULT_SETTINGS).agg(
        F.first("n_rows").alias("data_points"), F.first("fit_to").alias("training_samples"), F.sort_array(F.collect_list(head.cast(registry.HEAD))).alias("heads"))
    pairs = [x for name in DEFAULT_SETTINGS for x in (F.lit(name), F.col(name).cast("string"))]
    root = new_table_path(spark, "model_registry")
    registry.save_models(final.select("*", F.lit(None).alias("parent_version"), F.lit(MODE).alias("mode"), F.create_map(*pairs).alias("settings"),
                                      F.array(*map(F.lit, WEEK.inputs)).alias("columns")), root)
    return registry.list_models(spark, root)


def search_payoff(spark: SparkSession, folder: str, trials: int = 10, seed: int = SELECTION_SEED) -> DataFrame:
    """Whether the settings found by a search beat the default ones on a last week that the search never saw."""
    rows = merged_rows(spark, folder)
    counts = cut_lineage(row_counts(rows).where(F.col("n_rows") > WEEK.past + 2 * WEEK.future), "row_counts")
    jobs = cut_lineage(window_jobs(rows, F.lit(0), F.col("n_rows") - WEEK.future, counts).where(F.col("target") == SEARCHED), "search_jobs")
    drawn = tr.grid_trials(spark, SEARCH_SPACE, trials, seed)
    results = cut_lineage(tr.run_trials(rows, jobs, drawn, WEEK), "trial_results")
    best = cut_lineage(tr.best_trials(results), "best_settings")
    last = counts.select(KEY, (F.col("n_rows") - WEEK.past - WEEK.future).alias("held_from"), (F.col("n_rows") - WEEK.past - WEEK.future + 1).alias("held_to"))
    default = counts.select(KEY, *[F.lit(v).alias(name) for name, v in DEFAULT_SETTINGS.items()])
    said = []
    for name, settings in (("default", default), ("tuned", best.select(KEY, *DEFAULT_SETTINGS))):
        models = refit(rows, jobs, settings).select(KEY, "target", *SCALERS, "weights").join(last, KEY)
        said.append(cut_lineage(wm.forecast(rows, models, WEEK), "forecasts").withColumnRenamed("forecast", name))
    both = said[0].join(said[1], [KEY, "target", "number", "step"], "left")
    week = scored(rows, both, {"tuned": "tuned_mape", "default": "default_mape"}, (SEARCHED,)).where("day is null")
    failed = results.groupBy(KEY).agg(F.count("*").cast("int").alias("trials"), F.count("error").cast("int").alias("failed"))
    return (counts.select(KEY).join(failed, KEY, "left").join(best.select(KEY, F.col("trial").alias("best_trial")), KEY, "left")
            .join(week.drop("target", "day"), KEY, "left").select(
                KEY, F.coalesce("trials", F.lit(trials)).alias("trials"), F.coalesce("failed", F.lit(trials)).alias("failed"), "best_trial",
                "tuned_mape", "default_mape", F.coalesce("points", F.lit(0)).cast("long").alias("points")))
