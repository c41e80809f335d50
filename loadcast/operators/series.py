"""Ordered per-station series that never put a whole station into one task.

A station's rows get a dense 0-based position ``rn`` by time. Positions are
assigned per (station, day) and offset by the row counts of earlier days,
so the numbering shuffles on (station, day) rather than on the station
alone. Row-offset windows then run per (station, block) where a block holds
``block_rows`` consecutive positions; each block also receives copies
("halo" rows) of the neighbouring block's rows that its frames reach, so
lags, leads and trailing frames are exact across block edges. Results on
halo copies are discarded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.config import BLOCK_ROWS, KEY, TS
from loadcast.runtime import cut_lineage

RN = "rn"
BLOCK = "_blk"
HALO = "_halo"


@dataclass(frozen=True)
class NumberedSeries:
    """Rows with their position ``rn`` and the per-station row count table."""

    rows: DataFrame
    counts: DataFrame  # key, n_rows
    key: str
    order: str


def number_rows(df: DataFrame, key: str = KEY, order: str = TS,
                bucket_of: Column | None = None) -> NumberedSeries:
    """Add ``rn``: the 0-based position of each row by ``order`` within ``key``.

    ``(key, order)`` must be unique. Buckets (days of ``order`` unless
    ``bucket_of`` gives another expression that grows with ``order``) bound
    the sort of each task; the cumulative offsets are computed on the small
    (station, bucket) count table. The rows are stored in between, so the
    sources are read once however often the result is used.
    """
    bucket = "_day"
    rows = df.withColumn(bucket, F.to_date(F.col(order)) if bucket_of is None else bucket_of)
    local = cut_lineage(rows.withColumn("_local", F.row_number().over(
        Window.partitionBy(key, bucket).orderBy(order)) - 1), "numbered")
    per_day = local.groupBy(key, bucket).agg((F.max("_local") + 1).alias("_n"))
    offsets = per_day.select(
        key, bucket,
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(key).orderBy(bucket)
                .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_off"),
    )
    numbered = (
        local.join(offsets, [key, bucket])
        .withColumn(RN, (F.col("_off") + F.col("_local")).cast("long"))
        .drop(bucket, "_off", "_local")
    )
    counts = per_day.groupBy(key).agg(F.sum("_n").cast("long").alias("n_rows"))
    return NumberedSeries(numbered, counts, key, order)


def with_blocks(rows: DataFrame, halo_before: int = 0, halo_after: int = 0,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assign each numbered row to block ``rn div block_rows`` and add halo copies.

    A row is copied into the next block when it is among the last
    ``halo_before`` rows of its block, and into the previous block when it is
    among the first ``halo_after``. Copies have ``_halo`` true.
    """
    if halo_before > block_rows or halo_after > block_rows:
        raise ValueError("halo larger than a block")
    blk = F.floor(F.col(RN) / block_rows)
    off = F.col(RN) - blk * block_rows
    shifts = F.array(F.lit(0))
    if halo_before:
        shifts = F.when(off >= block_rows - halo_before,
                        F.array_append(shifts, F.lit(1))).otherwise(shifts)
    if halo_after:
        shifts = F.when((off < halo_after) & (blk > 0),
                        F.array_append(shifts, F.lit(-1))).otherwise(shifts)
    return (
        rows.withColumn("_shift", F.explode(shifts))
        .withColumn(BLOCK, (blk + F.col("_shift")).cast("long"))
        .withColumn(HALO, F.col("_shift") != 0)
        .drop("_shift")
    )


def block_window(key: str = KEY) -> Window:
    """Window over one block of one station, in series order."""
    return Window.partitionBy(key, BLOCK).orderBy(RN)


def trailing(key: str, n: int) -> Window:
    """Frame of the current row and the ``n - 1`` rows before it."""
    return block_window(key).rowsBetween(-(n - 1), 0)


def without_halo(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(HALO)).drop(HALO)


def windowed(rows: DataFrame, columns: dict[str, Column], key: str = KEY,
             halo_before: int = 0, halo_after: int = 0,
             block_rows: int = BLOCK_ROWS, keep_block: bool = False) -> DataFrame:
    """Evaluate window ``columns`` (over ``block_window``) on numbered rows.

    ``halo_before`` must cover the farthest row looked back at and
    ``halo_after`` the farthest looked ahead at.
    """
    out = with_blocks(rows, halo_before, halo_after, block_rows).withColumns(columns)
    out = without_halo(out)
    return out if keep_block else out.drop(BLOCK)


def forward_fill(rows: DataFrame, cols: list[str], key: str = KEY,
                 backfill: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Replace NULLs by the nearest earlier non-NULL value of the same station.

    No distance limit: a block's missing prefix takes the last value of
    earlier blocks from a small per-block summary. With ``backfill`` a NULL
    with no earlier value takes the station's first non-NULL value.
    """
    blocked = rows.withColumn(BLOCK, F.floor(F.col(RN) / block_rows).cast("long"))
    upto = block_window(key).rowsBetween(Window.unboundedPreceding, 0)
    local = blocked.withColumns({f"_ff_{c}": F.last(c, ignorenulls=True).over(upto) for c in cols})
    place = {c: F.when(F.col(c).isNotNull(), F.col(RN)) for c in cols}
    summary = cut_lineage(blocked.groupBy(key, BLOCK).agg(
        *[F.max_by(c, place[c]).alias(f"_last_{c}") for c in cols],
        *([F.min_by(c, place[c]).alias(f"_head_{c}") for c in cols] if backfill else [])), "block_ends")
    earlier = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    station = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    carry = summary.select(key, BLOCK, *[
        F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in cols
    ], *([F.first(f"_head_{c}", ignorenulls=True).over(station).alias(f"_first_{c}")
          for c in cols] if backfill else []))
    out = local.join(carry, [key, BLOCK], "left").withColumns({
        c: F.coalesce(F.col(f"_ff_{c}"), F.col(f"_carry_{c}"),
                      *([F.col(f"_first_{c}")] if backfill else []))
        for c in cols
    })
    drop = [f"_{p}_{c}" for c in cols for p in ("ff", "carry", "first")]
    return out.drop(BLOCK, *drop)


def text_rank(df: DataFrame, col: str, name: str) -> DataFrame:
    """``name``: the 0-based rank of each distinct ``col`` value in code-point order.

    The distinct values are range-partitioned, ranked inside each partition,
    and offset by the sizes of the earlier partitions, so no single task
    sorts them all. The partition tags are checkpointed so that both uses
    of them see the same partitioning.
    """
    tagged = cut_lineage(df.select(col).distinct().repartitionByRange(col)
                         .withColumn("_pid", F.spark_partition_id()))
    local = tagged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(col)) - 1)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), "_pid").select(
        col, (F.col("_off") + F.col("_local")).cast("int").alias(name))
