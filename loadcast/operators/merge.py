"""Merge station meter readings with summed device power.

The non-controllable load of a station is its net meter reading plus the
power its controllable devices deliver minus the power they draw.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.config import KEY, TS
from loadcast.runtime import cut_lineage


def filter_stations(df: DataFrame, stations: Iterable[str] | None) -> DataFrame:
    """Keep the listed stations, matching ids exactly as text."""
    if stations is None:
        return df
    ids = [str(s) for s in stations]
    return df.filter(F.col(KEY).isin(ids))


def latest_meter_readings(meter: DataFrame) -> DataFrame:
    """One reading per (station, ts): the one ingested last.

    Re-sent readings replace earlier ones; exact copies collapse. NULL, NaN
    and infinite values are kept as read.
    """
    return meter.groupBy(KEY, TS).agg(
        F.max_by("total_active_power", "ingested_at").alias("total_active_power"))


def superseded_reports(devices: DataFrame) -> DataFrame:
    """``(instance, time, station)`` of the reports that were sent again later under another station.

    Only the slots of devices that name several stations are looked at, and mostly there are none.
    """
    moved = cut_lineage(devices.select("instance_id", KEY).distinct().groupBy(F.col("instance_id").alias("moved_id"))
                        .agg(F.count(F.lit(1)).alias("stations")).where("stations > 1").select("moved_id"), "moved_devices")
    named = devices.join(moved, F.col("instance_id").eqNullSafe(F.col("moved_id")), "left_semi").groupBy("instance_id", TS).agg(
        F.max_by(KEY, "ingested_at").alias("last"), F.collect_set(KEY).alias("named"))
    return cut_lineage(named.select(F.col("instance_id").alias("old_id"), F.col(TS).alias("old_ts"), F.explode(
        F.array_except("named", F.array("last"))).alias("old_station")), "superseded_reports")


def device_power_sums(devices: DataFrame) -> DataFrame:
    """Delivered and drawn device power per (station, ts).

    Each device's latest-ingested report per slot counts once, at the station it
    names, so a report sent again under a corrected station leaves the first one.
    Sums skip NULL and are 0 when every value is NULL. Reports are shuffled once,
    by station and slot, which spreads a station with very many devices.
    """
    old = superseded_reports(devices)
    current = devices.join(old, F.col("instance_id").eqNullSafe(F.col("old_id")) & F.col(TS).eqNullSafe(F.col("old_ts"))
                           & (F.col(KEY) == F.col("old_station")), "left_anti")
    # Each value is picked by itself: unlike structs and texts, numbers are aggregated without sorting the reports.
    per_device = current.repartition(KEY, TS).groupBy(KEY, TS, "instance_id").agg(
        *[F.max_by(c, "ingested_at").alias(c) for c in ("power_send", "power_use")])
    return per_device.groupBy(KEY, TS).agg(
        F.coalesce(F.sum("power_send"), F.lit(0.0)).alias("send_sum"),
        F.coalesce(F.sum("power_use"), F.lit(0.0)).alias("use_sum"),
        F.count(F.lit(1)).alias("devices"),
    )


def merge_station_power(meter: DataFrame, devices: DataFrame,
                        stations: Iterable[str] | None = None) -> DataFrame:
    """Non-controllable load per (station, ts) from meter and device feeds.

    Inner join on station and exact time: slots that lack either side are
    dropped. ``not_use_power = total_active_power + send_sum - use_sum``.
    """
    meter = latest_meter_readings(filter_stations(meter, stations))
    # Stations are chosen after the newest report has told to which one a device belongs.
    sums = filter_stations(device_power_sums(devices), stations)
    return meter.join(sums, [KEY, TS], "inner").select(
        TS, KEY, "total_active_power",
        (F.col("total_active_power") + F.col("send_sum") - F.col("use_sum")).alias("not_use_power"),
    )
