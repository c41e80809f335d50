"""Token totals for every context limit from one exact histogram of document lengths."""

from __future__ import annotations

import base64
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.runtime import cut_lineage

# How byte-level rank files split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Lengths per block when totals are summed from the longest down.
BLOCK = 1024


@lru_cache(maxsize=2)
def rank_encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_count(spark: SparkSession, text: Column, path: str) -> Column:
    """Tokens of the whole text under the rank file at ``path`` (null: 0)."""
    with open(path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = rank_encoding(shared.value).encode_ordinary
        return pd.Series([len(encode(t)) if t else 0 for t in texts], dtype="int64")

    return count(text)


def length_table(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """What every context limit keeps, one row per encoded length that occurs.

    ``n_tokens`` is the length, or the limit; ``n_docs`` documents have it.
    ``docs_over`` and ``tokens_over`` count documents longer than it and their
    tokens, ``tokens_kept`` all tokens if longer documents are cut to it, and
    ``share_within`` is the share of documents that fit, so the row where it
    first reaches q is the q-quantile. Null and empty texts have length 0,
    repeated rows count each, and an empty table gives no rows.
    """
    lengths = docs.select(token_count(docs.sparkSession, F.col(text), path).alias("n_tokens"))
    table = cut_lineage(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
                        .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)), "length-table")
    # Sums behind a length: those of its own block, and those of all later blocks.
    tokens = F.col("n_tokens") * F.col("n_docs")
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = table.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens")).select(
        "block", F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("tokens").over(later), F.lit(0)).alias("later_tokens"))
    own = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    total = table.agg(F.sum("n_docs").alias("all_docs"), F.sum(tokens).alias("all_tokens"))
    return (table.withColumns({"docs_over": F.coalesce(F.sum("n_docs").over(own), F.lit(0)),
                               "tokens_over": F.coalesce(F.sum(tokens).over(own), F.lit(0))})
            .join(blocks, "block").join(F.broadcast(total))
            .withColumns({"docs_over": F.col("docs_over") + F.col("later_docs"),
                          "tokens_over": F.col("tokens_over") + F.col("later_tokens")})
            .select("n_tokens", "n_docs", "docs_over", "tokens_over",
                    (F.col("all_tokens") - F.col("tokens_over") + F.col("n_tokens") * F.col("docs_over")).alias("tokens_kept"),
                    (1 - F.col("docs_over") / F.col("all_docs")).alias("share_within")))
