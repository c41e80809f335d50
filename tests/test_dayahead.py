import pytest
from pyspark.sql import functions as F

from loadcast.config import POOLED_FEATURES
from loadcast.operators import dayahead as da
from loadcast.operators import series
from loadcast.plans import dayahead as jobs
from tests.oracle import assert_matches

KEY_TS = ["station_ref_id", "energy_date"]

CASES = [
    ("coerce_load_text", jobs.coerce_load_text, jobs.COERCE_LOAD_TEXT_SQL, None),
    ("pooled_complete_rows", jobs.pooled_complete_rows, jobs.POOLED_COMPLETE_ROWS_SQL, KEY_TS),
    ("sigma_clip_load", jobs.sigma_clip_load, jobs.SIGMA_CLIP_LOAD_SQL, KEY_TS),
    ("pooled_load_windows", jobs.pooled_load_windows, jobs.POOLED_LOAD_WINDOWS_SQL, KEY_TS),
    ("encode_stations", jobs.encode_stations, jobs.ENCODE_STATIONS_SQL, ["station_ref_id"]),
    ("direct_samples", jobs.direct_samples, jobs.DIRECT_SAMPLES_SQL, ["station_ref_id", "sample"]),
    ("holdout_tail", jobs.holdout_tail, jobs.HOLDOUT_TAIL_SQL, KEY_TS),
    ("station_errors", jobs.station_errors, jobs.STATION_ERRORS_SQL, ["station_ref_id"]),
    ("fleet_errors", jobs.fleet_errors, jobs.FLEET_ERRORS_SQL, None),
    ("history_eligibility", jobs.history_eligibility, jobs.HISTORY_ELIGIBILITY_SQL,
     ["station_ref_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql, key):
    assert_matches(job(spark, odd), odd, sql, key=key)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small_scale(spark, sf001, name, job, sql, key):
    assert_matches(job(spark, sf001), sf001, sql, key=key)


def test_load_text_forms(spark):
    texts = ["12.5", " 7 ", "-3e2", "+.5", "1.", "1E-1", "\t4\n", None, "", "n/a", "--", "NaN",
             "Infinity", "1,234.5", "12kW", "1.2.3", ".", "e5", "+", "1e"]
    df = spark.createDataFrame([(t,) for t in texts], "load_discharge_delta string")
    got = [r.load for r in da.with_load(df).collect()]
    assert got[:7] == [12.5, 7.0, -300.0, 0.5, 1.0, 0.1, 4.0]
    assert all(v is None for v in got[7:])


def test_text_rank_is_dense_and_ordered(spark):
    ids = ["10", "9", "100", "02", "2", "9"]
    df = spark.createDataFrame([(i,) for i in ids], "station_ref_id string").repartition(5)
    got = {r.station_ref_id: r.station_enc
           for r in series.text_rank(df, "station_ref_id", "station_enc").collect()}
    assert got == {k: i for i, k in enumerate(sorted(set(ids)))}


def test_pooled_features_shape(spark, odd):
    out = jobs.pooled_features(spark, odd).cache()
    assert out.columns == ["station_ref_id", "energy_date", "load", *POOLED_FEATURES]
    nulls = out.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in out.columns]).first()
    assert all(v == 0 for v in nulls)
    # Each station loses at least its 96 warm-up rows to the lag of 96.
    per = out.groupBy("station_ref_id").agg(F.min("load_lag96").alias("m"), F.count("*").alias("n"))
    base = jobs.distinct_loads(spark, odd).groupBy("station_ref_id").count()
    joined = per.join(base, "station_ref_id")
    assert joined.where("n > count - 96").count() == 0
    assert out.select("station_enc").distinct().count() == out.select("station_ref_id").distinct().count()


def test_pooled_features_clip_within_three_sigma(spark, odd):
    out = jobs.pooled_features(spark, odd)
    clipped = jobs.sigma_clip_load(spark, odd).withColumnRenamed("load", "clip")
    raw = jobs.distinct_loads(spark, odd)
    stats = raw.groupBy("station_ref_id").agg(F.avg("load").alias("m"), F.stddev_samp("load").alias("s"))
    bad = out.join(stats, "station_ref_id").where("s > 0 AND abs(load - m) > 3 * s + 1e-9")
    assert bad.count() == 0
    assert clipped.count() == raw.count()
