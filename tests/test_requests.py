import pytest
from pyspark.sql import functions as F

from loadcast.operators import requests as rq
from loadcast.plans import requests as jobs
from loadcast.streaming import request_stream
from tests.oracle import assert_matches

KEY = ["request_id", "rec_no"]
CASES = [
    ("ingest_forecast_requests", jobs.ingest_forecast_requests, jobs.INGEST_FORECAST_REQUESTS_SQL),
    ("request_history", jobs.request_history, jobs.REQUEST_HISTORY_SQL),
    ("ingest_forecast_requests_stream", jobs.ingest_forecast_requests_stream, jobs.INGEST_FORECAST_REQUESTS_SQL),
]
LOGGED = [
    ("serving_context", jobs.serving_context, jobs.SERVING_CONTEXT_SQL, ["station_ref_id", "pos"]),
    ("request_history_skew", jobs.request_history_skew, jobs.REQUEST_HISTORY_SKEW_SQL, ["request_id", "target"]),
]


@pytest.mark.parametrize("name,job,sql,key", LOGGED, ids=[c[0] for c in LOGGED])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_logged_requests_match_sql(spark, data_root, scale, name, job, sql, key):
    assert_matches(job(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", sql, key=key)


def test_requests_without_records_are_rejected(spark):
    # Made-up bodies: an empty list, no list and no JSON.
    df = spark.createDataFrame([(1, "a", None, '{"data":[]}'), (2, "a", None, "{}"), (3, "a", None, '{"data":[{"ts'), (4, "b", None, None)],
                               "request_id bigint, station_ref_id string, received_at timestamp_ntz, body string")
    found = rq.rejected_requests(rq.parse_bodies(df)).collect()
    assert sorted((r.request_id, r.records, r.valid_records) for r in found) == [(i, 0, 0) for i in (1, 2, 3, 4)]


def test_stream_takes_each_request_once_across_a_restart(spark, tmp_path, sf01):
    requests = spark.read.parquet(f"{sf01}/forecast_requests.parquet")
    source, root = f"{tmp_path}/in", f"{tmp_path}/out"
    requests.coalesce(1).write.parquet(source)
    request_stream.run_request_stream(spark, source, root, max_files_per_trigger=1)
    # The same requests arrive again, with a new one among them.
    more = requests.limit(1).withColumn("request_id", F.lit(-1).cast("bigint"))
    requests.union(more).coalesce(1).write.mode("append").parquet(source)
    request_stream.run_request_stream(spark, source, root, max_files_per_trigger=1)
    got, want = request_stream.read_history(spark, root), rq.parse_requests(requests.union(more))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(got.columns)).count() == 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.1"])
def test_matches_sql(spark, data_root, scale, name, job, sql):
    folder = f"{data_root}/{scale}"
    assert_matches(job(spark, folder), folder, sql, key=KEY)


def test_small_requests(spark):
    # Made-up request bodies: one complete, one too short, with odd time texts.
    good = ",".join('{"ts":"2025-01-01T%02d:%02d:00","total_active_power":%s}'
                    % (i // 60 % 24, i % 60, "-1" if i == 0 else "null" if i == 1 else "2")
                    for i in range(700))
    short = '{"data":[{"ts":"01/02/2025 10:00","total_active_power":1},' \
            '{"ts":"2025-02-30 10:00:00","total_active_power":1,"code":3}]}'
    df = spark.createDataFrame(
        [(1, "s1", None, '{"data":[' + good + "]}"), (1, "s1", None, '{"data":[' + good + "]}"),
         (2, "s2", None, short)],
        "request_id bigint, station_ref_id string, received_at timestamp_ntz, body string")
    parsed = rq.parse_requests(df).cache()
    assert parsed.where("request_id = 1").count() == 700
    assert parsed.where("request_id = 1 AND usable").count() == 700
    assert parsed.where("request_id = 2 AND ts IS NOT NULL").count() == 0
    assert [r.request_id for r in rq.rejected_requests(rq.parse_bodies(df)).collect()] == [2]
    hist = {r.rec_no: r for r in rq.serving_history(parsed).collect()}
    assert hist[1].total_active_power == 0.0 and hist[1].not_use_power == 0.0
    assert hist[2].total_active_power is None and hist[2].not_use_power is None
    assert hist[3].not_use_power == pytest.approx(1.4) and hist[3].temp == 25.0
    assert hist[3].code == 999
    assert hist[3].missing_filled == ["not_use_power", "temp", "humidity", "windSpeed", "code"]
