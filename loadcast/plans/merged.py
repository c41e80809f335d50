"""Jobs that build and write the merged station series."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.config import KEY, TARGETS, TS
from loadcast.operators import merge
from loadcast.runtime import cut_lineage, new_table_path
from loadcast.sources import station_csv, tables

SERIES_SCHEMA = f"{TS} timestamp_ntz, {KEY} string, total_active_power double, not_use_power double"


def merged_series(spark: SparkSession, folder: str,
                  stations: Iterable[str] | None = None) -> DataFrame:
    """Merged series (ts, station_ref_id, total_active_power, not_use_power)."""
    return merge.merge_station_power(
        tables.meter_readings(spark, folder), tables.device_power(spark, folder), stations)


def write_series(df: DataFrame, path: str) -> None:
    """Write a station series as Parquet partitioned by station, time-sorted per file.

    A station has a file per quarter, so that a long history is not one task's.
    """
    (df.repartition(KEY, F.date_trunc("quarter", TS)).sortWithinPartitions(KEY, TS)
     .write.mode("errorifexists").partitionBy(KEY).parquet(path))


def merge_station_power(spark: SparkSession, folder: str,
                        stations: Iterable[str] | None = None) -> DataFrame:
    """Merge meter and device feeds, store the series partitioned by station,
    and return the stored table."""
    path = new_table_path(spark, "merged_series")
    write_series(merged_series(spark, folder, stations), path)
    # Without a schema, Spark would read ids in folder names as numbers.
    return spark.read.schema(SERIES_SCHEMA).parquet(path).select(
        TS, KEY, "total_active_power", "not_use_power")


def device_power_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered and drawn device power and device count per station and slot."""
    return merge.device_power_sums(tables.device_power(spark, folder)).select(
        KEY, TS, "send_sum", "use_sum", "devices")


def merge_station_power_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming merge over the meter and device feeds of ``folder``
    into a fresh target folder and return the resulting table."""
    from loadcast.streaming.merge_stream import current_series, run_merge_stream

    root = new_table_path(spark, "merge_stream")
    run_merge_stream(spark, tables.table_path(folder, "meter_readings"), tables.table_path(folder, "device_power"), root)
    return current_series(spark, root)


def station_csv_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write a CSV file per station to ``target``, a fresh folder by default, and list what the files hold.

    The files are read back; one that differs from the merged series is an error.
    """
    target = target or new_table_path(spark, "station_files")
    series = cut_lineage(merged_series(spark, folder), "merged")
    station_csv.write_station_files(series, target)
    stored = station_csv.read_series(spark, target).withColumn("line", F.monotonically_increasing_id())
    numbers = [F.when(~F.isnan(c), F.col(c)) for c in TARGETS]
    digest = F.sum(F.xxhash64(TS, *numbers).cast("decimal(38, 0)"))
    place = F.struct("block", "line")
    files = cut_lineage(stored.groupBy(KEY, "file").agg(
        F.count("*").alias("data_lines"), F.min_by(TS, place).alias("first_ts"), F.max_by(TS, place).alias("last_ts"),
        F.count(F.when(F.col("total_active_power").isNull(), 1)).alias("empty_power"), digest.alias("digest")), "station_files_read")
    written = series.groupBy(KEY).agg(F.count("*").alias("n"), digest.alias("wanted"))
    wrong = written.join(files, KEY, "full").where(~(F.col("n").eqNullSafe(F.col("data_lines")) & F.col("wanted").eqNullSafe(F.col("digest"))))
    if row := wrong.select(KEY).first():
        raise ValueError(f"the file of station {row[0]} differs from its series")
    return files.select(KEY, "file", "data_lines", "first_ts", "last_ts", "empty_power")


# Latest meter reading per slot, latest device report per device and slot,
# summed per slot and joined on station and exact time.
MERGED_SERIES_CTE = """
latest_meter AS (
  SELECT station_ref_id, ts, total_active_power FROM meter_readings
  QUALIFY row_number() OVER (PARTITION BY station_ref_id, ts ORDER BY ingested_at DESC) = 1
), latest_device AS (
  SELECT * FROM device_power
  QUALIFY row_number() OVER (PARTITION BY instance_id, ts ORDER BY ingested_at DESC) = 1
), device_sums AS (
  SELECT station_ref_id, ts,
         coalesce(sum(power_send), 0.0) AS send_sum,
         coalesce(sum(power_use), 0.0) AS use_sum,
         count(DISTINCT instance_id) AS devices
  FROM latest_device GROUP BY station_ref_id, ts
), merged AS (
  SELECT m.ts, m.station_ref_id, m.total_active_power,
         m.total_active_power + d.send_sum - d.use_sum AS not_use_power
  FROM latest_meter m JOIN device_sums d USING (station_ref_id, ts)
)"""

MERGED_SERIES_SQL = f"WITH {MERGED_SERIES_CTE} SELECT * FROM merged"

DEVICE_POWER_SUMS_SQL = f"WITH {MERGED_SERIES_CTE} SELECT * FROM device_sums"

# The streaming merge over every row that arrived within six days of its slot.
MERGED_SERIES_STREAM_SQL = MERGED_SERIES_SQL.replace(
    "FROM meter_readings", "FROM meter_readings WHERE ingested_at <= ts + INTERVAL 6 DAY").replace(
    "SELECT * FROM device_power", "SELECT * FROM device_power WHERE ingested_at <= ts + INTERVAL 6 DAY")
