"""Line de-duplication across documents with levelled sorted runs of line hashes.

``LineRuns`` remembers every line seen so far as sorted runs of hashes. A batch
of documents keeps the lines that no run holds, each in the batch's first
document that has it, and adds those hashes as a new run. When a level is full
its runs are merged into one run of the next level, so a batch reads few runs
and each hash is rewritten only a few times. Everything is built from DataFrame
functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.runtime import cut_lineage, release

# Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without blanks at both ends and with A-Z in lower case."""
    trimmed = F.trim(line, F.lit(BLANKS))
    # ``lower`` is much faster and the same for lines of ASCII characters.
    return F.when(F.length(trimmed) == F.octet_length(trimmed), F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))


class LineRuns:
    """The hashes of all lines seen so far, in sorted runs on levels."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark = spark
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(cut_lineage(run.repartitionByRange(*HASH).sortWithinPartitions(*HASH), "line-runs"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            merged = full[0]
            for other in full[1:]:
                merged = merged.union(other)
            self._store(merged, level + 1)
            for old in full:
                release(old)

    def add(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` to drop: known before, or first held by a smaller document.

        ``lines`` has ``h1``, ``h2`` and ``doc_id``. Its documents must come
        after those of earlier batches.
        """
        fresh = lines.groupBy(*HASH).agg(F.min("doc_id").alias("doc_id"))
        for run in (run for level in self.levels for run in level):
            fresh = fresh.join(run, HASH, "left_anti")
        fresh = cut_lineage(fresh, "line-owners")
        self._store(fresh.select(*HASH), 0)
        # The document is part of the key, so a line that fills a third of all rows is spread out.
        return lines.join(fresh, [*HASH, "doc_id"], "left_anti")


def repeated_lines(docs: DataFrame, min_chars: int, batches: int) -> DataFrame:
    """``(doc_id, text_hash, dropped)``: the positions of lines to drop, per document that has any."""
    bounds = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = sum(((F.col("doc_id") > F.lit(bound)).cast("int") for bound in bounds), F.lit(0))
    key = line_key(F.col("line"))
    lines = cut_lineage(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .select("doc_id", "text_hash", "at", batch.alias("batch"), key.alias("key"))
        .where(F.length("key") >= min_chars)
        # Two hashes with different seeds: 128 bits tell all lines of a large corpus apart.
        .select("doc_id", "text_hash", "at", "batch", F.xxhash64("key").alias("h1"),
                F.xxhash64(F.lit(1), "key").alias("h2")), "lines")
    runs, dropped = LineRuns(docs.sparkSession), None
    for i in range(len(bounds) + 1):
        found = cut_lineage(runs.add(lines.where(F.col("batch") == i)).select("doc_id", "text_hash", "at"), "line-drops")
        dropped = found if dropped is None else dropped.union(found)
    return dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("dropped"))


def dedup_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``docs`` with repeated lines dropped from ``text``, and ``n_lines`` and ``n_dropped``.

    A line whose key (``line_key``) has ``min_chars`` characters or more stays
    only in the document with the smallest integer id that has it, there as
    often as it occurs; shorter lines always stay. A null or empty text counts
    as one empty line and becomes an empty text. A null id counts as one
    document after all others. Repeated rows stay and are treated alike.
    Columns already called ``n_lines`` or ``n_dropped`` are replaced.
    """
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
    whole = F.coalesce(F.col(text), F.lit(""))
    dropped = repeated_lines(docs.select(order.alias("doc_id"), whole.alias("text")), min_chars, batches).toDF(
        "_doc", "_hash", "_dropped")
    lines = F.split(whole, "\n")
    joined = docs.join(dropped, (order == F.col("_doc")) & (F.xxhash64(whole) == F.col("_hash")), "left")
    # As the element of an array, the split text is one value; named directly, it would be split again for every line.
    left = F.transform(F.array(lines), lambda split: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "_dropped"), lambda i: F.get(split, i)), "\n"))[0]
    kept = F.when(F.col("_dropped").isNull(), whole).otherwise(left)
    new = {text: kept, "n_lines": F.size(lines).cast("long"),
           "n_dropped": F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long")}
    return joined.withColumns(new).drop("_doc", "_hash", "_dropped")
