"""Trials of model settings: which ones to try, what each scores, and which wins.

A trial is a number that stands for one setting of every parameter, so trials are
drawn from a search space of any size without building it. All trials of a station
share one pass over its training windows, whose sums each of them solves in its own
way; a trial that cannot be solved becomes a row with its error.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.config import DEFAULT_SETTINGS, KEY, MAX_RANDOM_TRIALS
from loadcast.operators import window_model as wm
from loadcast.runtime import cut_lineage

SETTINGS = "drop_rate double, past_days int, levels boolean, calendar boolean"


def grid_trials(spark: SparkSession, space: dict[str, list], n: int, seed: int) -> DataFrame:
    """``(trial, <setting>...)``: ``n`` different combinations of ``space``, or all of them if there are fewer."""
    total = math.prod(map(len, space.values()))
    draw = random.Random(seed)
    # A step without a common divisor visits every number once before any comes again.
    step = next(s for s in iter(lambda: draw.randint(1, total), None) if math.gcd(s, total) == 1)
    trials = spark.range(1, min(n, total) + 1).select(F.col("id").cast("int").alias("trial"),
                                                      ((F.col("id") * step + draw.randrange(total)) % total).alias("number"))
    out, rest = {}, F.col("number")
    for name, values in space.items():
        out[name] = F.get(F.array(*map(F.lit, values)), (rest % len(values)).cast("int"))
        rest = F.floor(rest / len(values))
    return trials.select("trial", *[c.alias(name) for name, c in out.items()])


def random_trials(spark: SparkSession, space: dict[str, list], n: int, seed: int) -> DataFrame:
    """``(trial, <setting>...)``: independent draws, at most ``MAX_RANDOM_TRIALS``, of which some may be equal."""
    pick = lambda name, size: F.pmod(F.xxhash64(F.lit(seed), F.lit(name), "id"), F.lit(size)).cast("int")
    return spark.range(1, min(n, MAX_RANDOM_TRIALS) + 1).select(F.col("id").cast("int").alias("trial"), *[
        F.get(F.array(*map(F.lit, values)), pick(name, len(values))).alias(name) for name, values in space.items()])


def used_inputs(shape: wm.Shape, past_days: int, levels: bool, calendar: bool) -> np.ndarray:
    """Numbers of the inputs that the settings leave."""
    names = shape.inputs
    lags = [f"same_time_{d}d" for d in range(1, past_days + 1)]
    if unknown := set(lags) - set(names):
        raise ValueError(f"the context has no {min(unknown)}")
    kept = {"bias", *lags, *(wm.LEVEL_INPUTS if levels else ()), *(wm.CALENDAR_INPUTS if calendar else ())}
    return np.array([i for i, name in enumerate(names) if name in kept])


def solved_with_settings(shape: wm.Shape) -> Column:
    """``struct<weights, error>`` of the sums in ``state`` under the settings beside them."""
    @F.pandas_udf("weights array<double>, error string")
    def tried(state: pd.Series, drop_rate: pd.Series, past_days: pd.Series, levels: pd.Series, calendar: pd.Series) -> pd.DataFrame:
        rows = []
        for sums, rate, *settings in zip(state, drop_rate, past_days, levels, calendar):
            try:
                weights = wm.solve(sums, shape, rate, used_inputs(shape, *settings))
                rows.append((weights, None if weights is not None else "no training points"))
            except (ArithmeticError, ValueError, np.linalg.LinAlgError) as failure:
                rows.append((None, f"{type(failure).__name__}: {failure}"))
        return pd.DataFrame(rows, columns=["weights", "error"])

    return tried("state", *DEFAULT_SETTINGS)


def run_trials(rows: DataFrame, jobs: DataFrame, trials: DataFrame, shape: wm.Shape) -> DataFrame:
    """``(station, target, trial, <setting>..., mape, error)`` for every job under every trial.

    Trials fit the training windows of ``jobs`` and are scored on the validation ones.
    """
    fit = jobs.withColumn("weights", F.lit(None).cast("array<double>"))
    sums = cut_lineage(wm.window_sums(rows, cut_lineage(fit, "trial_jobs"), shape, [KEY, "target"]), "trial_sums")
    # Trials are a short list by their definition.
    tried = cut_lineage(sums.join(F.broadcast(trials)).withColumn("s", solved_with_settings(shape)).select(
        KEY, "target", "trial", *DEFAULT_SETTINGS, "s.*"), "trials")
    asked = jobs.withColumn("fit_to", F.col("fit_from")).join(tried.where("weights is not null").select(KEY, "target", "trial", "weights"), [KEY, "target"])
    scores = wm.window_sums(rows, cut_lineage(asked, "trial_jobs"), shape, [KEY, "target", "trial"])
    total = lambda name: F.aggregate("e", F.lit(0.0), lambda a, x: a + x[name])
    mape = scores.select(KEY, "target", "trial", wm.errors(F.col("state"), shape).alias("e")).select(
        KEY, "target", "trial", F.try_divide(total("ape"), total("ape_points")).alias("mape"))
    return tried.drop("weights").join(mape, [KEY, "target", "trial"], "left").select(KEY, "target", "trial", *DEFAULT_SETTINGS, "mape", "error")


def best_trials(results: DataFrame) -> DataFrame:
    """Each station's trial of the lowest MAPE, the earliest on ties; failed trials and those without a MAPE never win."""
    sound = results.where("error is null and mape is not null and not isnan(mape)")
    return sound.groupBy(KEY).agg(F.min_by(F.struct("trial", *DEFAULT_SETTINGS, "mape"), F.struct("mape", "trial")).alias("b")).select(KEY, "b.*")


def resolve_settings(stations: DataFrame, best: DataFrame) -> DataFrame:
    """``(station, tuned, <setting>...)``: the winner's settings, or the default ones where no trial won."""
    return stations.join(best, KEY, "left").select(KEY, F.col("trial").isNotNull().alias("tuned"), *[
        F.when(F.col("trial").isNull(), F.lit(v)).otherwise(F.col(name)).alias(name) for name, v in DEFAULT_SETTINGS.items()])
