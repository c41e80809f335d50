"""The window model against plain loops, and the registry, on series made up here."""

import json
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadcast.operators import window_model as wm
from loadcast.plans import merged, models, pooled_model
from loadcast.sources import registry

KEY = "station_ref_id"
SMALL = wm.Shape(192, 96)


@pytest.fixture(scope="module")
def rows(spark):
    """Two made-up stations of eight days with a daily rhythm, gaps and a spike."""
    random = np.random.default_rng(1)
    data = []
    for station, level in (("a", 50.0), ("b", 5.0)):
        for i in range(768):
            load = level * (2 + math.sin(2 * math.pi * i / 96)) + random.normal()
            data.append((station, i, None if i % 50 == 7 else level * 40 if i == 300 else load))
    frame = spark.createDataFrame(data, f"{KEY} string, i int, load double").withColumn(
        "ts", F.timestamp_add("MINUTE", F.col("i") * 15, F.lit("2025-03-03").cast("timestamp_ntz")))
    holidays = spark.createDataFrame([], "holiday_date date, name string")
    return wm.model_rows(frame, holidays, ("load",))


def jobs_of(rows, first=0, split=80, stop=120):
    upto = rows.groupBy(KEY).agg(F.lit(split + 287).alias("upto"))
    return wm.fit_scalers(rows, upto, ("load",)).drop("upto").withColumns({
        "fit_from": F.lit(first), "fit_to": F.lit(split), "held_from": F.lit(split), "held_to": F.lit(stop)})


def plain_inputs(x, known, end, step):
    """Inputs of one forecast point, each looked up by itself."""
    slot = (step - 1) % 96
    lags = [x[end - 192 + 96 * d + slot + 1] for d in range(2)]
    return [1.0, *lags, np.mean(x[end - 95:end + 1]), np.mean(x[end - 191:end + 1]), x[end], *known[end + step]]


def test_fit_and_scores_equal_a_plain_loop(spark, rows, monkeypatch):
    jobs = jobs_of(rows)
    whole = {(r[KEY]): r for r in wm.train(rows, jobs, SMALL, epochs=1).collect()}
    monkeypatch.setattr(wm, "BLOCK_ROWS", 250)
    for r in wm.train(rows, jobs, SMALL, epochs=1).collect():
        # Dealing the rows into small blocks changes nothing.
        assert r.weights == pytest.approx(whole[r[KEY]].weights, rel=1e-6, abs=1e-9)
        own = rows.where(F.col(KEY) == r[KEY]).toPandas().sort_values("rn")
        scaled = lambda c: (own[c].clip(r.low, r.high).to_numpy() - r["mean"]) / r.scale
        x, a, known = scaled("x_load"), own.a_load.to_numpy(), own[wm.CALENDAR_INPUTS].to_numpy(float)
        inputs, wanted = [], []
        for number in range(80):
            for step in range(1, 97):
                if not np.isnan(a[number + 191 + step]):
                    inputs.append(plain_inputs(x, known, number + 191, step))
                    wanted.append(scaled("a_load")[number + 191 + step])
        inputs, wanted = np.array(inputs), np.array(wanted)
        square = inputs.T @ inputs
        penalty = np.diag(square) * wm.DROP_RATE / (1 - wm.DROP_RATE) + 1e-6 * len(wanted)
        penalty[0] = 0
        weights = np.linalg.solve(square + np.diag(penalty), inputs.T @ wanted)
        assert r.weights == pytest.approx(weights, rel=1e-4, abs=1e-6)
        ape = []
        for number in range(80, 120):
            for step in range(1, 97):
                j = number + 191 + step
                if a[j] > 1 and not np.isnan(a[j - 192]):
                    ape.append(abs(a[j] - max(0, plain_inputs(x, known, number + 191, step) @ weights * r.scale + r["mean"])) / a[j])
        assert (r.errors[0].ape_points, r.errors[0].ape) == (len(ape), pytest.approx(sum(ape), rel=1e-4))


def test_a_row_is_read_once_for_all_windows_that_reach_it(monkeypatch):
    random, n = np.random.default_rng(3), 1000
    load = 50 + random.normal(size=n)
    block = pd.DataFrame({"a_load": load, "x_load": load, "rn": np.arange(n), "_halo": False, **{c: random.random(n) for c in wm.CALENDAR_INPUTS}})
    job = pd.Series({"target": "load", "mean": 50.0, "scale": 1.0, "low": 0.0, "high": 99.0, "fit_from": 0, "fit_to": 600, "held_from": 600,
                     "held_to": 600, "weights": None}, dtype=object)
    read, made = [], wm.row_inputs
    monkeypatch.setattr(wm, "row_inputs", lambda x, known, rows, *rest: read.append(len(rows)) or made(x, known, rows, *rest))
    products = wm.block_sums(block, job, SMALL)
    # 600 windows of 96 points each lie on 695 rows.
    assert sum(read) == 695 and products[0] == 600 * 96


def test_first_fit_visits_no_single_point():
    random = np.random.default_rng(4)
    there, levels = (random.random(300 + 95) < 0.9).astype(float), random.normal(size=(300, 3))

    def alike(part, out):
        out[:] = wm.by_slot(there)[part]

    for plain, visited in zip(wm.plain_sums(there, levels), wm.weighted_sums(alike, levels)):
        assert plain == pytest.approx(visited)


def test_weights_follow_errors_and_skip_missing_readings():
    random, windows = np.random.default_rng(5), 300
    there, levels = (random.random(windows + 95) < 0.9).astype(float), random.normal(size=(windows, 3))
    missed, shared = random.normal(size=windows + 95) * there, random.normal(size=windows)
    by_row, by_window, total = np.zeros((windows + 95, 4)), np.zeros(windows), 0.0
    for w in range(windows):
        for row in range(w, w + 96):
            if there[row]:
                error = abs(missed[row] + shared[w])
                by_row[row] += np.append(1, levels[w]) / max(error, wm.NEAREST)
                by_window[w] += 1 / max(error, wm.NEAREST)
                total += error
    for found, wanted in zip(wm.inverse_error_sums(missed, there, shared, levels), (by_row, by_window, total)):
        assert found == pytest.approx(wanted)


def test_small_blocks_spread_over_tasks(rows, monkeypatch):
    monkeypatch.setattr(wm, "BLOCK_ROWS", 250)
    monkeypatch.setattr(wm, "TASK_BLOCKS", 1)
    jobs = wm.cut_lineage(jobs_of(rows))
    found = wm.over_blocks(rows, jobs, SMALL, [KEY], {"n": ("long", pa.int64())}, lambda block, own: own[[KEY]].assign(n=len(block)))
    # Two stations have four blocks each, which by their size would be one task's.
    assert found.count() == 8 and found.select(F.spark_partition_id()).distinct().count() > 2


def test_forecasts_ignore_the_rows_they_forecast(rows):
    jobs = wm.train(rows, jobs_of(rows), SMALL, epochs=1).drop("held_from", "held_to").withColumns({"held_from": F.lit(480), "held_to": F.lit(481)})
    changed = rows.withColumns({c: F.when(F.col("rn") >= 672, 1e6).otherwise(F.col(c)) for c in ("a_load", "x_load")})
    said = [{(r[KEY], r.step): r.forecast for r in wm.forecast(t, jobs, SMALL).collect()} for t in (rows, changed)]
    assert said[0] == said[1] and len(said[0]) == 192
    actual = {(r[KEY], r.rn - 671): r.a_load for r in rows.where("rn > 671 and a_load is not null").collect()}
    assert np.median([abs(said[0][k] - a) / a for k, a in actual.items()]) < 0.1


def test_registry_keeps_versions_and_knows_its_stations(spark, rows, tmp_path):
    root = f"{tmp_path}/registry"
    trained = wm.train(rows, jobs_of(rows), SMALL, epochs=1).withColumn("n_rows", F.lit(768))
    first = registry.save_models(models.bundles(trained, shape=SMALL), root)
    second = registry.save_models(models.bundles(trained.where(F.col(KEY) == "a"), F.lit(first), shape=SMALL), root)
    newest = {r[KEY]: r for r in registry.load_models(spark, root).collect()}
    assert {k: r.version for k, r in newest.items()} == {"a": second, "b": first} and newest["a"].parent_version == first
    assert newest["b"].columns == SMALL.inputs and len(newest["b"].heads[0].weights) == len(SMALL.inputs)
    assert registry.load_models(spark, root, ["a"], first).first().version == first
    with pytest.raises(LookupError, match="no model for station c"):
        registry.load_models(spark, root, ["a", "c"])
    listed = registry.list_models(spark, root)
    assert [r.version for r in listed.collect()] == [second, first, first]
    assert "weights" not in listed._jdf.queryExecution().executedPlan().toString()


def test_station_models_beat_the_mean_and_the_week_before(spark, sf001):
    scores = models.station_model_scores(spark, sf001).toPandas()
    assert (scores.model_mape[scores.points > 0] < scores.naive_mape[scores.points > 0]).mean() > 0.5
    assert set(scores["mode"]) == {"recursive"}


def test_fine_tuning_names_its_parent(spark, sf001):
    listed = models.finetune_station_models(spark, sf001, focus_days=(6, 7)).collect()
    parents = {r.version for r in listed if r.parent_version is None}
    tuned = [r for r in listed if r.parent_version is not None]
    assert tuned and all(r.parent_version in parents and r.settings["focus_days"] == "6,7" for r in tuned)


def test_pooled_model_never_sees_the_last_day(spark, odd, sf001, tmp_path):
    complete = pooled_model.pooled_complete_rows(spark, sf001)
    rows = pooled_model.pooled_rows(spark, sf001, complete)
    known = pooled_model.without_last_day(rows)
    later = rows.join(known, KEY).withColumns({c: F.when(F.col("rn") >= F.col("known"), -7.0).otherwise(F.col(c)) for c in ("a_load", "x_load")}).drop("known")
    weights = [pooled_model.train_pooled(t, known).first().weights for t in (rows, later)]
    assert weights[0] == pytest.approx(weights[1]) and weights[0] is not None


def test_replay_covers_the_latest_fifth_of_days(spark, sf001):
    found = pooled_model.day_ahead_replay(spark, sf001).toPandas()
    dates = sorted(r[0] for r in pooled_model.pooled_complete_rows(spark, sf001).select(F.to_date("energy_date")).distinct().collect())
    assert set(found.date) <= set(dates[int(0.8 * len(dates)):]) and len(found) > 0
    assert found.model_mape_pct.median() < 60 and found.points.max() <= 96
