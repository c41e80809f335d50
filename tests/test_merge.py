import csv
import glob

import pytest
from pyspark.sql import functions as F

from loadcast.plans import merged
from loadcast.operators import merge
from loadcast.sources import station_csv, tables
from tests.oracle import assert_matches


def test_merge_matches_sql(spark, sf001):
    df = merged.merged_series(spark, sf001)
    assert_matches(df, sf001, merged.MERGED_SERIES_SQL, key=["station_ref_id", "ts"])


def test_merge_matches_sql_on_odd_rows(spark, odd):
    assert_matches(merged.merged_series(spark, odd), odd, merged.MERGED_SERIES_SQL,
                   key=["station_ref_id", "ts"])


def test_device_sums_match_sql(spark, odd):
    assert_matches(merged.device_power_sums(spark, odd), odd, merged.DEVICE_POWER_SUMS_SQL,
                   key=["station_ref_id", "ts"])


def test_written_series_is_partitioned_by_station(spark, sf001):
    df = merged.merge_station_power(spark, sf001)
    assert df.columns == ["ts", "station_ref_id", "total_active_power", "not_use_power"]
    assert dict(df.dtypes)["station_ref_id"] == "string"
    assert_matches(df, sf001, merged.MERGED_SERIES_SQL, key=["station_ref_id", "ts"])


def test_only_listed_stations_are_merged(spark, sf001):
    one = merged.merged_series(spark, sf001).agg(F.max("station_ref_id")).first()[0]
    got = merged.merge_station_power(spark, sf001, [one])
    assert [r[0] for r in got.select("station_ref_id").distinct().collect()] == [one]


def test_small_cases(spark):
    meter = spark.createDataFrame(
        [("2025-03-03 00:00:00", "1716387625733984256", 10.0, "m", "2025-03-03 00:01:00"),
         ("2025-03-03 00:00:00", "1716387625733984256", 12.0, "m", "2025-03-03 03:00:00"),
         ("2025-03-03 00:00:00", "1716387625733984257", None, "m", "2025-03-03 00:01:00"),
         ("2025-03-03 00:15:00", "1716387625733984257", 5.0, "m", "2025-03-03 00:16:00")],
        "ts string, station_ref_id string, total_active_power double, meter_sn string, ingested_at string",
    ).select(F.to_timestamp_ntz("ts").alias("ts"), "station_ref_id", "total_active_power",
             "meter_sn", F.to_timestamp_ntz("ingested_at").alias("ingested_at"))
    dev = spark.createDataFrame(
        [("2025-03-03 00:00:00", "1716387625733984256", 1, None, None, "2025-03-03 00:01:00"),
         ("2025-03-03 00:00:00", "1716387625733984256", 2, 3.0, None, "2025-03-03 00:01:00"),
         ("2025-03-03 00:00:00", "1716387625733984256", 2, 3.0, None, "2025-03-03 00:01:00"),
         ("2025-03-03 00:00:00", "1716387625733984257", 3, None, 1.0, "2025-03-03 00:01:00")],
        "ts string, station_ref_id string, instance_id long, power_send double, power_use double, ingested_at string",
    ).select(F.to_timestamp_ntz("ts").alias("ts"), "station_ref_id", "instance_id", "power_send",
             "power_use", F.to_timestamp_ntz("ingested_at").alias("ingested_at"))
    rows = {r.station_ref_id: r for r in merge.merge_station_power(meter, dev).collect()}
    # Two long ids stay two stations; the re-sent reading wins; the slot
    # without a device row is dropped; a NULL reading gives a NULL load.
    assert set(rows) == {"1716387625733984256", "1716387625733984257"}
    assert rows["1716387625733984256"].total_active_power == 12.0
    assert rows["1716387625733984256"].not_use_power == 15.0
    assert rows["1716387625733984257"].not_use_power is None
    sums = merge.device_power_sums(dev).collect()
    by = {r.station_ref_id: r for r in sums}
    assert by["1716387625733984256"].devices == 2 and by["1716387625733984256"].send_sum == 3.0
    assert by["1716387625733984256"].use_sum == 0.0


def test_a_report_sent_again_for_another_station_counts_there_alone(spark):
    rows = [("s1", 1, 5.0, "2025-03-03 00:01:00"), ("s2", 1, 7.0, "2025-03-03 02:00:00"), ("s1", 2, 1.0, "2025-03-03 00:01:00")]
    devices = spark.createDataFrame(rows, "station_ref_id string, instance_id long, power_send double, at string").select(
        "station_ref_id", "instance_id", "power_send", F.lit(None).cast("double").alias("power_use"),
        F.lit("2025-03-03").cast("timestamp_ntz").alias("ts"), F.to_timestamp_ntz("at").alias("ingested_at"))
    assert {r.station_ref_id: (r.send_sum, r.devices) for r in merge.device_power_sums(devices).collect()} == {"s1": (1.0, 1), "s2": (7.0, 1)}


STATION_FILES_SQL = merged.MERGED_SERIES_SQL.replace("SELECT * FROM merged", """SELECT station_ref_id,
  'merged_station_' || station_ref_id || '.csv' AS file, count(*) AS data_lines, min(ts) AS first_ts, max(ts) AS last_ts,
  count(*) FILTER (total_active_power IS NULL OR isnan(total_active_power)) AS empty_power FROM merged GROUP BY 1""")


def test_station_files_hold_the_merged_series(spark, odd, tmp_path):
    assert_matches(merged.station_csv_files(spark, odd, f"{tmp_path}/files"), odd, STATION_FILES_SQL, key=["station_ref_id"])
    for path in glob.glob(f"{tmp_path}/files/*.csv"):
        with open(path, newline="") as file:
            lines = list(csv.reader(file))
        assert lines[0] == ["ts", "station_ref_id", "total_active_power", "not_use_power"]
        assert [line[0] for line in lines[1:]] == sorted(line[0] for line in lines[1:]) and {f"merged_station_{line[1]}.csv" for line in lines[1:]} == {path.rsplit("/", 1)[1]}
    with pytest.raises(ValueError, match="has no column power"):
        station_csv.read_series(spark, f"{tmp_path}/files", {"total_active_power": "power"})
    with pytest.raises(FileExistsError):
        merged.station_csv_files(spark, odd, f"{tmp_path}/files")


def test_a_feed_without_a_needed_column_is_rejected(spark, tmp_path, odd):
    readings = spark.read.parquet(f"{odd}/meter_readings.parquet")
    readings.drop("total_active_power").write.parquet(f"{tmp_path}/a/meter_readings.parquet")
    with pytest.raises(ValueError, match="no column total_active_power"):
        tables.meter_readings(spark, f"{tmp_path}/a")
    readings.drop("meter_sn").write.parquet(f"{tmp_path}/b/meter_readings.parquet")
    assert tables.meter_readings(spark, f"{tmp_path}/b").where("meter_sn IS NULL").count() == readings.count()


def test_device_reports_are_summed_without_sorting_them(spark, sf001):
    plan = merged.device_power_sums(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
