import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.config import TARGETS
from loadcast.operators import series
from loadcast.operators import windows as win
from loadcast.plans import station_features as sf
from tests.oracle import assert_matches

KEY_TS = ["station_ref_id", "ts"]

CASES = [
    ("holiday_flags", sf.holiday_flags, sf.HOLIDAY_FLAGS_SQL, KEY_TS),
    ("calendar_features", sf.calendar_features, sf.CALENDAR_FEATURES_SQL, KEY_TS),
    ("cyclical_time", sf.cyclical_time, sf.CYCLICAL_TIME_SQL, KEY_TS),
    ("holiday_proximity", sf.holiday_proximity, sf.HOLIDAY_PROXIMITY_SQL, KEY_TS),
    ("weather_series", sf.weather_series, sf.WEATHER_SERIES_SQL, KEY_TS),
    ("weather_derived", sf.weather_derived, sf.WEATHER_DERIVED_SQL, KEY_TS),
    ("one_hot_code", sf.one_hot_code, sf.ONE_HOT_CODE_SQL, KEY_TS),
    ("power_ratio", sf.power_ratio, sf.POWER_RATIO_SQL, KEY_TS),
    ("lag_features", sf.lag_features, sf.LAG_FEATURES_SQL, KEY_TS),
    ("weekly_lags", sf.weekly_lags, sf.WEEKLY_LAGS_SQL, KEY_TS),
    ("rolling_mean_std", sf.rolling_mean_std, sf.ROLLING_MEAN_STD_SQL, KEY_TS),
    ("rolling_quantiles", sf.rolling_quantiles, sf.ROLLING_QUANTILES_SQL, KEY_TS),
    ("load_vs_yesterday", sf.load_vs_yesterday, sf.LOAD_VS_YESTERDAY_SQL, KEY_TS),
    ("forward_backward_fill", sf.forward_backward_fill, sf.FORWARD_BACKWARD_FILL_SQL, KEY_TS),
    ("impute_median", sf.impute_median, sf.IMPUTE_MEDIAN_SQL, KEY_TS),
    ("winsorize_series", sf.winsorize_series, sf.WINSORIZE_SERIES_SQL, KEY_TS),
    ("replace_infinite", sf.replace_infinite, sf.REPLACE_INFINITE_SQL, KEY_TS),
    ("fit_scaler", sf.fit_scaler, sf.FIT_SCALER_SQL, ["station_ref_id", "feature"]),
    ("scaler_round_trip", sf.scaler_round_trip, sf.SCALER_ROUND_TRIP_SQL, KEY_TS),
    ("reading_conflicts", sf.reading_conflicts, sf.READING_CONFLICTS_SQL, ["station_ref_id"]),
    ("spacing_report", sf.spacing_report, sf.SPACING_REPORT_SQL, ["station_ref_id", "gap_seconds"]),
    ("first_station", sf.first_station, sf.FIRST_STATION_SQL, ["station_ref_id"]),
    ("station_info", sf.station_info, sf.STATION_INFO_SQL, ["station_ref_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql, key):
    assert_matches(job(spark, odd), odd, sql, key=key)


@pytest.mark.parametrize("name,job,sql,key", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_matches_sql_small_scale(spark, sf001, name, job, sql, key):
    assert_matches(job(spark, sf001), sf001, sql, key=key)


def test_blocks_do_not_change_window_results(spark, odd):
    """Splitting each station into small blocks with halo rows gives the same
    lags, frames and fills as one block per station."""
    rows = sf.numbered_clean(spark, odd).rows.cache()
    wc = (win.lag_columns(TARGETS) + win.rolling_columns(TARGETS, [4, 96])
          + win.weekly_lag_columns(TARGETS) + win.quantile_columns(TARGETS))
    cols = ["station_ref_id", "ts", *wc.columns]
    big = win.apply_windows(rows, wc).select(cols)
    small = win.apply_windows(rows, wc, block_rows=1500).select(cols)
    assert big.exceptAll(small).count() == 0 and small.exceptAll(big).count() == 0
    f_big = series.forward_fill(rows, list(TARGETS), backfill=True)
    f_small = series.forward_fill(rows, list(TARGETS), backfill=True, block_rows=50)
    sel = ["station_ref_id", "ts", *TARGETS]
    assert f_big.select(sel).exceptAll(f_small.select(sel)).count() == 0


def test_row_numbers_are_dense(spark, odd):
    ns = sf.numbered_clean(spark, odd)
    stats = ns.rows.groupBy("station_ref_id").agg(
        F.min("rn").alias("lo"), F.max("rn").alias("hi"), F.count("*").alias("n"),
        F.countDistinct("rn").alias("d"))
    assert stats.where("lo != 0 OR hi != n - 1 OR d != n").count() == 0


def test_rolling_with_gap(spark):
    df = spark.createDataFrame(
        [("s", i, v) for i, v in enumerate([1.0, None, 4.0, 8.0, 2.0, 10.0])],
        "station_ref_id string, rn long, v double")
    wc = win.rolling_columns(["v"], [4]) + win.quantile_columns(["v"], 4)
    out = win.apply_windows(df, wc).orderBy("rn").collect()
    std = [r.v_std4 for r in out]
    q90 = [r.v_q90_4 for r in out]
    assert std[:2] == [None, None]
    assert [round(x, 5) for x in std[2:]] == [2.12132, 3.51188, 3.05505, 3.65148]
    assert [round(x, 6) for x in q90] == [1, 1, 3.7, 7.2, 7.2, 9.4]


def test_fill_edge_cases(spark):
    df = spark.createDataFrame(
        [("a", 0, None), ("a", 1, 2.0), ("a", 2, None), ("a", 3, 5.0), ("a", 4, None),
         ("b", 0, None), ("b", 1, None)], "station_ref_id string, rn long, v double")
    out = {(r.station_ref_id, r.rn): r.v for r in series.forward_fill(df, ["v"], backfill=True).collect()}
    assert [out[("a", i)] for i in range(5)] == [2.0, 2.0, 2.0, 5.0, 5.0]
    assert out[("b", 0)] is None and out[("b", 1)] is None


def test_statistics_of_trailing_frames_equal_the_window_functions(spark):
    # Made-up loads with gaps, one longer than any frame, in blocks smaller than the series.
    random = np.random.default_rng(6)
    data = [("a", i, None if i % 7 == 3 or 100 < i < 130 else float(random.normal())) for i in range(300)]
    rows = spark.createDataFrame(data, "station_ref_id string, rn long, v double")
    expected = win.apply_windows(rows, win.rolling_columns(["v"], [4, 12]) + win.quantile_columns(["v"], 12), block_rows=64)
    frames = {("v", 4): {"v_ma4": "mean", "v_std4": "std"}, ("v", 12): {"v_ma12": "mean", "v_std12": "std", "v_q10_12": 0.1, "v_q90_12": 0.9}}
    found = series.without_halo(win.trailing_statistics(series.with_blocks(rows, 11, 0, 64), frames))
    a, b = (t.orderBy("rn").select(*[c for f in frames.values() for c in f]).toPandas() for t in (expected, found))
    assert (a.isna() == b.isna()).all(axis=None) and np.allclose(a, b, atol=1e-12, equal_nan=True)
