import json
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F
from loadcast.runtime import cut_lineage


def request(number, station, received, values, start="2025-03-03"):
    """A made-up request with one record per quarter-hour."""
    times = pd.date_range(start, periods=len(values), freq="15min")
    data = [{"ts": str(t), "total_active_power": v} for t, v in zip(times, values)]
    return number, station, received, json.dumps({"data": data})


def test_a_stored_table_leaves_no_shuffled_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffled()
    stored = cut_lineage(spark.range(10_000).groupBy((F.col("id") % 5_003).alias("k")).count())
    # Executors delete their files soon after they are told to.
    until = time.time() + 5
    while (left := shuffled() - before) and time.time() < until:
        time.sleep(0.1)
    assert not left and stored.count() == 5_003
