"""The model registry: an append-only table with one row per station and version.

Every save writes a folder of its own, named after its version, so savers never
wait for or overwrite each other. Versions are texts that sort by time; the newest
one that has a station is that station's model.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.config import KEY

HEAD = ("struct<target: string, mean: double, scale: double, low: double, high: double, weights: array<double>, state: array<double>, "
        "best_epoch: int, history: array<struct<epoch: int, fit_loss: double, held_loss: double>>>")
SCHEMA = (f"{KEY} string, parent_version string, mode string, settings map<string, string>, columns array<string>, "
          f"data_points bigint, training_samples bigint, heads array<{HEAD}>")


def new_version() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def save_models(models: DataFrame, root: str) -> str:
    """Append ``models``, which has the columns of ``SCHEMA``, as a new version and return its name."""
    version = new_version()
    wanted = models.sparkSession.createDataFrame([], SCHEMA).schema
    models.select(*[F.col(f.name).cast(f.dataType) for f in wanted]).write.mode("errorifexists").parquet(f"{root}/version={version}")
    return version


def all_models(spark: SparkSession, root: str) -> DataFrame:
    """Every stored version of every model."""
    return spark.read.schema(f"{SCHEMA}, version string").option("basePath", root).parquet(root)


def load_models(spark: SparkSession, root: str, stations: Iterable[str] | None = None, version: str | None = None) -> DataFrame:
    """The newest model of each station, or that of a ``version``; a station without one is an error.

    Versions are compared without reading any weights.
    """
    stored = all_models(spark, root)
    if version is not None:
        stored = stored.where(F.col("version") == version)
    if stations is not None:
        wanted = sorted(set(map(str, stations)))
        stored = stored.where(F.col(KEY).isin(wanted))
        known = {r[0] for r in stored.select(KEY).distinct().collect()}
        if unknown := [s for s in wanted if s not in known]:
            raise LookupError(f"no model for station {', '.join(unknown[:10])}" + " and others" * (len(unknown) > 10))
    newest = stored.groupBy(KEY).agg(F.max("version").alias("version"))
    return stored.join(newest, [KEY, "version"], "left_semi")


def list_models(spark: SparkSession, root: str) -> DataFrame:
    """Every stored version, newest first, with its size and origin but without its weights."""
    return all_models(spark, root).select(
        KEY, "version", "parent_version", "mode", "data_points", "training_samples", F.size("columns").alias("features"), "settings",
    ).orderBy(F.desc("version"), KEY)
