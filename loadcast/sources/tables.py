"""Read the raw feeds of a folder of Parquet tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.sources.schemas import OPTIONAL, SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A glob for the table at ``path``: streams read a folder by its name, but a single file only by a glob."""
    return path if any(c in path for c in "*?[{") else f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with the feed's schema.

    Columns the schema does not name are never read; projections and filters
    applied later reach the Parquet scan. A feed without a column that its jobs
    rely on is an error; an optional one that is missing reads as null.
    """
    path = table_path(folder, name)
    found = {column.lower() for column in spark.read.parquet(path).columns}
    missing = [c for c in SCHEMAS[name].fieldNames() if c.lower() not in found and c not in OPTIONAL]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def meter_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "meter_readings")


def device_power(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_power")


def station_weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_weather")


def load_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_records")


def forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_requests")


def request_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_log")


def holiday_dates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holiday_dates")
