"""Keep the merged station series current while meter and device rows stream in.

One streaming query reads both feeds. Each micro-batch

1. leaves out rows that arrived later than the allowed lateness after
   their slot (``ingested_at > ts + lateness``);
2. writes the batch's latest meter reading per (station, ts) and latest
   device report per (device, ts) to append-only logs, partitioned by day
   under a folder named after the batch id, so a replayed batch overwrites
   its own output and nothing else;
3. recomputes the merged rows of just the (station, ts) slots the batch
   touched from the logs (reading only the touched days) and writes them
   as that batch's version of those slots.

The target table holds, for each slot, the version written by the latest
batch that touched it. Progress is checkpointed by Structured Streaming,
so a restart resumes at the first unfinished batch with no slot lost or
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.config import KEY, TS
from loadcast.operators import merge
from loadcast.runtime import path_exists
from loadcast.sources.schemas import DEVICE_POWER, METER_READINGS
from loadcast.sources.tables import stream_path

LATENESS_DAYS = 6
DAY = "day"
BATCH = "batch"
SERIES = f"{KEY} string, {TS} timestamp_ntz"
LOGS = {
    "meter_log": f"{SERIES}, total_active_power double, ingested_at timestamp_ntz",
    "device_log": f"{SERIES}, instance_id bigint, power_send double, power_use double, ingested_at timestamp_ntz",
}
# A slot that lost its last device report is written again without being ``present``.
MERGED = f"{SERIES}, total_active_power double, not_use_power double, present boolean"


def counted(df: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Rows that arrived within the allowed lateness after their slot."""
    limit = F.timestamp_add("DAY", F.lit(lateness_days), F.col(TS))
    return df.where(F.col("ingested_at") <= limit)


def _latest_meter(df: DataFrame) -> DataFrame:
    return df.groupBy(KEY, TS).agg(
        F.max_by("total_active_power", "ingested_at").alias("total_active_power"),
        F.max("ingested_at").alias("ingested_at"))


def _latest_device(df: DataFrame) -> DataFrame:
    return df.groupBy(TS, "instance_id").agg(
        F.max_by(F.struct(KEY, "power_send", "power_use"), "ingested_at").alias("r"),
        F.max("ingested_at").alias("ingested_at")).select(
        f"r.{KEY}", TS, "instance_id", "r.power_send", "r.power_use", "ingested_at")


def read_versions(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """What all batches have written under ``path``; no rows before the first batch."""
    schema = f"{columns}, {DAY} date, {BATCH} bigint"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


class MergeSink:
    """``foreachBatch`` handler that upserts merged slots under ``root``."""

    def __init__(self, root: str, lateness_days: int = LATENESS_DAYS):
        self.root = root.rstrip("/")
        self.lateness_days = lateness_days

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        (df.withColumn(DAY, F.to_date(TS)).write.mode("overwrite").partitionBy(DAY)
         .parquet(f"{self.path(name)}/{BATCH}={batch_id}"))

    def _log(self, spark: SparkSession, name: str, days: list) -> DataFrame:
        return read_versions(spark, self.path(name), LOGS[name]).where(F.col(DAY).isin(days))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = counted(batch, self.lateness_days).persist()
        meter = rows.where(F.col("kind") == "meter")
        device = rows.where(F.col("kind") == "device")
        self._write(_latest_meter(meter), "meter_log", batch_id)
        self._write(_latest_device(device), "device_log", batch_id)
        days = [r[0] for r in rows.select(F.to_date(TS)).distinct().collect()]
        if days:
            meter_log = self._log(spark, "meter_log", days)
            device_log = self._log(spark, "device_log", days)
            reports = device_log.groupBy("instance_id", TS)
            # A report that names another station than before changes the slot it leaves as well.
            named = reports.agg(F.collect_set(KEY).alias("stations"), F.max(BATCH).alias(BATCH)).where(F.col(BATCH) == batch_id)
            touched = meter.select(KEY, TS).union(named.select(F.explode("stations"), TS)).distinct()
            m = meter_log.join(touched, [KEY, TS], "left_semi")
            merged = merge.merge_station_power(
                m.select(TS, KEY, "total_active_power", "ingested_at"),
                device_log.select(TS, KEY, "instance_id", "power_send", "power_use", "ingested_at")).withColumn("present", F.lit(True))
            whole = touched.join(merged, [KEY, TS], "left").withColumn("present", F.col("present").isNotNull())
            self._write(whole, "merged", batch_id)
        rows.unpersist()


def feed_stream(spark: SparkSession, meter_path: str, device_path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds as one stream of rows tagged ``kind`` meter or device.

    A path is a Parquet table, stored as one file or as a folder, or a glob.
    """
    def read(path, schema):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(stream_path(path))

    meter = read(meter_path, METER_READINGS).select(
        TS, KEY, "total_active_power", "ingested_at", F.lit("meter").alias("kind"))
    device = read(device_path, DEVICE_POWER).select(
        TS, KEY, "instance_id", "power_send", "power_use", "ingested_at",
        F.lit("device").alias("kind"))
    return meter.unionByName(device, allowMissingColumns=True)


def run_merge_stream(spark: SparkSession, meter_path: str, device_path: str, root: str,
                     lateness_days: int = LATENESS_DAYS,
                     max_files_per_trigger: int | None = None) -> None:
    """Process every row available now, resuming from the checkpoint under ``root``."""
    query = (feed_stream(spark, meter_path, device_path, max_files_per_trigger)
             .writeStream.foreachBatch(MergeSink(root, lateness_days))
             .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_series(spark: SparkSession, root: str) -> DataFrame:
    """The target table: each slot's version from the latest batch that touched it."""
    df = read_versions(spark, f"{root.rstrip('/')}/merged", MERGED)
    latest = df.groupBy(KEY, TS).agg(F.max_by(
        F.struct("total_active_power", "not_use_power", "present"), BATCH).alias("v"))
    return latest.where("v.present").select(TS, KEY, "v.total_active_power", "v.not_use_power")
