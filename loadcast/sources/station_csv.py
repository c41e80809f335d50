"""Station series as headed CSV files, one per station, for tools that read a single file."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.config import KEY, TARGETS, TS
from loadcast.runtime import new_table_path

COLUMNS = {TS: "timestamp_ntz", KEY: "string", **{c: "double" for c in TARGETS}}
FILE_NAME = "merged_station_{}.csv"
FOLDER = "_station"


def write_station_files(series: DataFrame, folder: str) -> None:
    """Write each station's rows in order of time to ``merged_station_<id>.csv`` in the new ``folder``.

    Null and NaN become empty fields. A station's rows are sorted on disk and
    written as they come, so its length is no matter of memory. Spark names its own
    files; they are moved to their names when all are complete.
    """
    spark = series.sparkSession
    staging = new_table_path(spark, "station_csv")
    numbers = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in TARGETS]
    (series.repartition(KEY).sortWithinPartitions(KEY, TS)
     .select(F.col(TS).cast("string").alias(TS), KEY, *numbers, F.col(KEY).alias(FOLDER))
     .write.partitionBy(FOLDER).csv(staging, header=True))
    path = spark._jvm.org.apache.hadoop.fs.Path
    target = path(folder)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target) and len(files.listStatus(target)):
        raise FileExistsError(f"{folder} is not empty")
    files.mkdirs(target)
    for status in files.globStatus(path(f"{staging}/{FOLDER}=*/part-*")) or []:
        station = unquote(status.getPath().getParent().getName().split("=", 1)[1])
        if not files.rename(status.getPath(), path(folder, FILE_NAME.format(station))):
            raise OSError(f"cannot name the file of station {station}")


def read_series(spark: SparkSession, path: str, renamed: dict[str, str] | None = None) -> DataFrame:
    """Read headed CSV files as a station series; station ids stay text.

    Columns are found by name, wherever they stand; ``renamed`` leads from a
    column's name to the one it has in the files. A missing column is an error,
    others are ignored, and unreadable numbers and times are null.
    """
    found = spark.read.csv(path, header=True)
    names = {c: (renamed or {}).get(c, c) for c in COLUMNS}
    if missing := [name for name in names.values() if name not in found.columns]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return found.select(*[F.col(f"`{names[c]}`").try_cast(kind).alias(c) for c, kind in COLUMNS.items()],
                        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"))
