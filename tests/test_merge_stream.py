import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from loadcast.plans import merged
from loadcast.streaming import merge_stream as ms


def in_arrival_order(df, parts):
    """Tag rows with one of ``parts`` arrival batches, in order of arrival."""
    return df.withColumn("_b", F.ntile(parts).over(Window.orderBy("ingested_at", "ts"))).cache()


def land(tagged, folder, b):
    tagged.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/part{b}")


def test_tables_stored_as_folders_are_streamed(spark, odd, tmp_path):
    for name in ("meter_readings", "device_power"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    got = merged.merge_station_power_stream(spark, str(tmp_path))
    assert got.count() == merged.merge_station_power_stream(spark, odd).count() > 0


def test_late_rows_are_left_out(spark):
    rows = [("2025-03-01 00:00:00", "2025-03-06 00:00:00"), ("2025-03-01 00:00:00", "2025-03-08 00:00:00")]
    df = spark.createDataFrame(rows, "ts string, ingested_at string").select(
        F.to_timestamp_ntz("ts").alias("ts"), F.to_timestamp_ntz("ingested_at").alias("ingested_at"))
    assert ms.counted(df).count() == 1


def test_a_report_that_moves_leaves_its_old_slot(spark, tmp_path):
    def land(name, rows, part):
        (spark.createDataFrame(rows, "station_ref_id string, instance_id long, power double, at string").select(
            F.lit("2025-03-03").cast("timestamp_ntz").alias("ts"), "station_ref_id", "instance_id", F.col("power").alias("total_active_power"),
            F.col("power").alias("power_send"), F.lit(None).cast("double").alias("power_use"), F.to_timestamp_ntz("at").alias("ingested_at"))
         .coalesce(1).write.parquet(f"{tmp_path}/{name}/{part}"))

    def run():
        ms.run_merge_stream(spark, f"{tmp_path}/meter/*", f"{tmp_path}/device/*", f"{tmp_path}/out")
        return {r.station_ref_id: r.not_use_power for r in ms.current_series(spark, f"{tmp_path}/out").collect()}

    land("meter", [("s1", 0, 10.0, "2025-03-03 00:01:00"), ("s2", 0, 20.0, "2025-03-03 00:01:00")], 1)
    land("device", [("s1", 7, 3.0, "2025-03-03 00:01:00")], 1)
    assert run() == {"s1": 13.0}
    land("device", [("s2", 7, 4.0, "2025-03-03 05:00:00")], 2)
    assert run() == {"s2": 24.0}
