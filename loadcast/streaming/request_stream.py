"""Ingest forecast requests as they arrive, each request once.

Request ids seen so far are streaming state, so a request delivered again in any
later batch adds nothing. Each batch writes its records to a folder of its own;
a replayed batch overwrites that folder, so a restart from the checkpoint
neither loses nor repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.config import KEY, TS
from loadcast.operators import requests as rq
from loadcast.sources.schemas import FORECAST_REQUESTS
from loadcast.sources.tables import stream_path

HISTORY = (f"request_id bigint, rec_no int, {KEY} string, {TS} timestamp_ntz, "
           + ", ".join(f"{m} double" for m in rq.MEASURES) + ", code int, usable boolean")


def run_request_stream(spark: SparkSession, path: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Ingest every request available now into ``root``, going on from its checkpoint."""
    stream = spark.readStream.schema(FORECAST_REQUESTS)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        bodies = batch.persist()
        target = f"{root}/{{}}/batch={batch_id}".format
        parsed = rq.parse_requests(bodies)
        parsed.select(*rq.RECORD_COLUMNS, "usable").write.mode("overwrite").parquet(target("history"))
        rq.quarantine(parsed).write.mode("overwrite").parquet(target("quarantine"))
        rq.rejected_requests(rq.parse_bodies(bodies)).write.mode("overwrite").parquet(target("rejected"))
        bodies.unpersist()

    (stream.parquet(stream_path(path)).dropDuplicates(["request_id"]).writeStream.foreachBatch(append)
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every record ingested so far."""
    columns = [*rq.RECORD_COLUMNS, "usable"]
    return spark.read.schema(f"{HISTORY}, batch bigint").parquet(f"{root}/history").select(*columns)
