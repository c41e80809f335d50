"""Session-level helpers: the shared work folder and the tables stored in it."""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only
    a local session without the setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="loadcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for a table written by this run."""
    return f"{work_dir(spark)}/loadcast/{name}/{uuid.uuid4().hex}"


# Spark's setting to delete the shuffle files of a query when it ends, and not when its plan is collected as garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths of the tables that ``cut_lineage`` wrote for frames still in use.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Later stages and retries start from the stored rows, and the optimizer
    sees a plain scan of known size, by which it picks the kind of a join.
    Once the rows are stored, nothing needs the files shuffled for them: they go at
    once, so a job of many stages holds those of one at a time.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    stored = spark.read.schema(df.schema).parquet(path)
    _written[stored] = path
    return stored


def release(df: DataFrame) -> None:
    """Delete the table that ``cut_lineage`` wrote for ``df``; nothing may read it any more."""
    path = _written.pop(df, None)
    if path:
        spark = df.sparkSession
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
