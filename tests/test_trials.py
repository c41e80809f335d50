import math

from pyspark.sql import functions as F

from loadcast.config import DEFAULT_SETTINGS, SEARCH_SPACE
from loadcast.operators import trials as tr
from loadcast.plans import models, tuning

KEY = "station_ref_id"


def test_large_spaces_are_drawn_from_by_number(spark):
    space = {f"p{i}": list(range(n)) for i, n in enumerate((4, 3, 5, 3, 5, 5, 2, 4, 5))}
    assert math.prod(map(len, space.values())) == 180_000
    drawn = [tuple(r)[1:] for r in tr.grid_trials(spark, space, 500, seed=1).collect()]
    assert len(set(drawn)) == 500 and drawn == [tuple(r)[1:] for r in tr.grid_trials(spark, space, 500, seed=1).collect()]
    assert all({d[i] for d in drawn} == set(values) for i, values in enumerate(space.values()))
    small = {"a": [1, 2, 3], "b": [True, False]}
    assert {tuple(r)[1:] for r in tr.grid_trials(spark, small, 50, seed=3).collect()} == {(a, b) for a in (1, 2, 3) for b in (True, False)}
    assert tr.random_trials(spark, small, 1_000, seed=1).count() == 100


def test_a_failing_trial_changes_no_other(spark, sf001):
    rows = models.merged_rows(spark, sf001)
    jobs = models.window_jobs(rows, F.lit(0), F.col("n_rows"), models.row_counts(rows)).where("target = 'total_active_power'")
    trials = [(1, 1.0, 7, True, True), (2, 0.05, 7, True, True), (3, 0.05, 99, True, True), (4, 0.05, 7, True, True)]
    schema = f"trial int, {tr.SETTINGS}"
    results = tr.run_trials(rows, jobs, spark.createDataFrame(trials, schema), models.WEEK).toPandas()
    for _, own in results.groupby(KEY):
        own = own.set_index("trial")
        assert own.error.notna().to_dict() == {1: True, 2: False, 3: True, 4: False}
        assert own.mape[2] == own.mape[4] and own.mape[[1, 3]].isna().all()
    best = tr.best_trials(spark.createDataFrame(results[results.trial < 4], f"{KEY} string, target string, {schema}, mape double, error string"))
    assert {r.trial for r in best.collect()} == {2}


def test_stations_without_a_winner_get_the_default_settings(spark):
    results = spark.createDataFrame([("a", 1, 0.1, 3, True, False, float("nan"), None), ("a", 2, 0.2, 2, True, False, 0.5, None),
                                     ("b", 1, 0.1, 3, True, False, None, "failed")], f"{KEY} string, trial int, {tr.SETTINGS}, mape double, error string")
    stations = spark.createDataFrame([("a",), ("b",)], f"{KEY} string")
    found = {r[KEY]: r.asDict() for r in tr.resolve_settings(stations, tr.best_trials(results)).collect()}
    assert (found["a"]["tuned"], found["a"]["drop_rate"], found["a"]["past_days"]) == (True, 0.2, 2)
    assert found["b"] == {KEY: "b", "tuned": False, **DEFAULT_SETTINGS}


def test_settings_are_searched_and_resolved_on_one_merge(spark, sf001, monkeypatch):
    merges, merge = [], models.merged_series
    monkeypatch.setattr(models, "merged_series", lambda *of: merges.append(of) or merge(*of))
    found = tuning.resolve_station_params(spark, sf001)
    assert len(merges) == 1 and found.count() == merge(spark, sf001).select(KEY).distinct().count()


def test_search_payoff_reports_every_station(spark, sf001):
    found = tuning.search_payoff(spark, sf001, trials=4).toPandas()
    n = models.row_counts(models.merged_rows(spark, sf001)).where("n_rows >= 2017").count()
    assert len(found) == n and (found.trials == 4).all() and found.best_trial.between(1, 4).all()
    assert found.tuned_mape.median() < 0.5 and set(SEARCH_SPACE) == set(DEFAULT_SETTINGS)
