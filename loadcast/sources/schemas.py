"""Explicit schemas of the raw feeds. Station ids are text, times are wall clock."""

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

METER_READINGS = StructType([
    StructField("ts", TimestampNTZType()),
    StructField("station_ref_id", StringType()),
    StructField("total_active_power", DoubleType()),
    StructField("meter_sn", StringType()),
    StructField("ingested_at", TimestampNTZType()),
])

DEVICE_POWER = StructType([
    StructField("ts", TimestampNTZType()),
    StructField("station_ref_id", StringType()),
    StructField("instance_id", LongType()),
    StructField("power_send", DoubleType()),
    StructField("power_use", DoubleType()),
    StructField("ingested_at", TimestampNTZType()),
])

STATION_WEATHER = StructType([
    StructField("ts", TimestampNTZType()),
    StructField("station_ref_id", StringType()),
    StructField("temp", DoubleType()),
    StructField("humidity", DoubleType()),
    StructField("windSpeed", DoubleType()),
    StructField("code", IntegerType()),
])

LOAD_RECORDS = StructType([
    StructField("energy_date", TimestampNTZType()),
    StructField("station_ref_id", StringType()),
    StructField("load_discharge_delta", StringType()),
    StructField("temp", DoubleType()),
    StructField("humidity", DoubleType()),
    StructField("windSpeed", DoubleType()),
])

FORECAST_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("station_ref_id", StringType()),
    StructField("received_at", TimestampNTZType()),
    StructField("body", StringType()),
])

HOLIDAY_DATES = StructType([
    StructField("holiday_date", DateType()),
    StructField("name", StringType()),
])

SCHEMAS = {
    "meter_readings": METER_READINGS,
    "device_power": DEVICE_POWER,
    "station_weather": STATION_WEATHER,
    "load_records": LOAD_RECORDS,
    "forecast_requests": FORECAST_REQUESTS,
    "request_log": FORECAST_REQUESTS,
    "holiday_dates": HOLIDAY_DATES,
}

# Columns a feed may lack: weather has defaults, the others are not computed with.
OPTIONAL = frozenset({"temp", "humidity", "windSpeed", "code", "meter_sn", "name"})
