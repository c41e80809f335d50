"""Find benchmark passages in documents by winnowing.

Of every ``WINDOW`` consecutive word k-grams the one with the smallest hash is a
fingerprint. Two texts that share a span of ``K + WINDOW - 1`` words share a
fingerprint inside it. Fingerprints of documents and benchmark items are joined,
and each hit is extended word by word to the span that both texts really share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.text import Words, hashed_words, mix, text_groups
from loadcast.runtime import cut_lineage

K = 5
# Entries of the table that tells which fingerprints the benchmark may have.
SLOTS = 1 << 22
GRAM = "array<struct<gram: long, at: int, length: int, around: array<string>>>"


def gram_hashes(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for the k-gram that starts at each word, and whether one text holds all of it."""
    n = max(0, len(words.hash) - k + 1)
    out = np.full(n, k, np.uint64)
    for i in range(k):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words.hash[i:i + n])
    return out, words.text[:n] == words.text[k - 1:k - 1 + n]


def winnowed(words: Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the k-grams that are smallest in some window of ``span`` words.

    Equal minima all count, so a shared span has one at the same place in both texts.
    """
    grams, _ = gram_hashes(words, K)
    n, window = len(words.hash) - span + 1, span - K + 1
    if n <= 0:
        return np.empty(0, np.int64), grams[:0]
    low = grams[:n]
    for i in range(1, window):
        low = np.minimum(low, grams[i:i + n])
    whole = words.text[:n] == words.text[span - 1:]
    chosen = np.zeros(len(grams), bool)
    for i in range(window):
        chosen[i:i + n] |= whole & (grams[i:i + n] == low)
    at = np.flatnonzero(chosen)
    return at, grams[at]


def grams_of(texts: list[str | None], span: int, short: list[int], wanted: np.ndarray | None,
             shorter_only: bool = False) -> Iterator[tuple[int, list[dict]]]:
    """Word count and fingerprints of each text.

    ``short``: lengths under ``span`` whose every n-gram is a fingerprint too.
    ``wanted``: a table of hash slots; others are left out.
    ``shorter_only``: a text under ``span`` words gives itself as one n-gram.
    """
    for first, part in text_groups(texts):
        words = hashed_words(part)
        count = np.bincount(words.text, minlength=len(part))
        bounds = np.concatenate([[0], np.cumsum(count)])
        found: list[list[dict]] = [[] for _ in part]
        sets = [(K, span - K, *winnowed(words, span))]
        for length in short:
            grams, whole = gram_hashes(words, length)
            at = np.flatnonzero(whole & (count[words.text[:len(whole)]] == length) if shorter_only else whole)
            sets.append((length, 0, at, grams[at]))
        for length, margin, at, grams in sets:
            if wanted is not None:
                passed = wanted[(grams >> np.uint64(42)).astype(np.int64)]
                at, grams = at[passed], grams[passed]
            for i, gram in zip(at.tolist(), grams.view(np.int64).tolist()):
                text = int(words.text[i])
                low, high = int(bounds[text]), int(bounds[text + 1])
                around = [words.data[words.start[j]:words.end[j]].decode() if low <= j < high else None
                          for j in range(i - margin, i + length + margin)]
                found[text].append({"gram": gram, "at": i - low, "length": length, "around": around})
        yield from zip(count.tolist(), found)


def grams_column(span: int, short: list[int], wanted: Callable[[], np.ndarray] | None, shorter_only: bool):
    @F.pandas_udf(f"n_words long, grams {GRAM}")
    def grams(texts: pd.Series) -> pd.DataFrame:
        table = wanted() if wanted else None
        rows = list(grams_of(list(texts), span, short, table, shorter_only))
        return pd.DataFrame(rows, columns=["n_words", "grams"])

    return grams


def shared_span(span: int) -> tuple[Column, Column]:
    """How many words before and behind a shared k-gram are shared as well; null if the k-gram differs."""
    margin = span - K
    same = F.zip_with("around", "item_around", lambda a, b: F.coalesce(a == b, F.lit(False)))
    run = lambda part: F.coalesce(F.nullif(F.array_position(part, False), F.lit(0)) - 1, F.lit(margin).cast("long"))
    whole = F.forall(F.slice("same", F.when(F.col("length") == K, margin + 1).otherwise(1), F.col("length")), lambda x: x)
    return same, whole, run(F.reverse(F.slice("same", 1, margin))), run(F.slice("same", margin + K + 1, margin))


def find_leaks(docs: DataFrame, benchmark: DataFrame, span: int = 10, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``items``.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case. ``n_hit`` counts the document's words that lie in an occurrence
    of ``span`` consecutive words of an item, or of the whole item where it is
    shorter. ``items`` are the ids of those items as sorted text. Null or empty
    texts have no words and match nothing; a null item id is not listed but its
    text counts; repeated rows of either table change nothing for the others.
    ``text_hash`` tells rows with the same id apart. Other columns are not read.
    """
    spark = docs.sparkSession
    lengths = grams_column(span, [], None, False)(F.col(item_text))["n_words"]
    items = cut_lineage(benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text"),
                                         lengths.alias("n_words")), "benchmark")
    short = sorted(r[0] for r in items.where(F.col("n_words").between(1, span - 1)).select("n_words").distinct().collect())
    found = items.select("item_id", F.explode(grams_column(span, short, None, True)(F.col("text"))["grams"]).alias("g"))
    # Equal passages of several items are one row with all their ids.
    grams = cut_lineage(found.groupBy("g.gram", "g.length", F.col("g.around").alias("item_around"))
                        .agg(F.collect_set("item_id").alias("item_ids")), "benchmark-grams")
    # At most one number for each slot comes to the driver, whatever the benchmark's size.
    slot = F.shiftrightunsigned("gram", 42).cast("int")
    used = spark.sparkContext.broadcast(np.packbits(_slot_table(grams.select(slot.alias("slot")).distinct().toPandas()["slot"])))

    def wanted() -> np.ndarray:
        return np.unpackbits(used.value).view(bool)

    scanned = cut_lineage(
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                    grams_column(span, short, wanted, False)(F.col(text)).alias("w"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", "w.*"), "document-grams")
    same, whole, before, behind = shared_span(span)
    pairs = (scanned.select("row", F.explode("grams").alias("g")).select("row", "g.*")
             .join(grams, ["gram", "length"]).withColumn("same", same).where(whole)
             .withColumns({"before": F.when(F.col("length") < F.size("same"), before).otherwise(0),
                           "behind": F.when(F.col("length") < F.size("same"), behind).otherwise(0)})
             .where((F.col("length") == F.size("same")) | (F.col("before") + F.col("length") + F.col("behind") >= span)))
    spans = pairs.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct((F.col("at") - F.col("before")).alias("a"),
                                            (F.col("at") + F.col("length") + F.col("behind")).alias("b")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda acc, s: F.struct((acc["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(s["a"], acc["to"]))).cast("long").alias("n"),
                                F.greatest(acc["to"], s["b"]).cast("long").alias("to")), lambda acc: acc["n"])
    hits = spans.select("row", covered.alias("n_hit"), "items")
    return (scanned.select("row", "doc_id", "text_hash", "n_words").join(hits, "row", "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _slot_table(slots: pd.Series) -> np.ndarray:
    table = np.zeros(SLOTS, bool)
    table[slots.to_numpy(np.int64)] = True
    return table


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, span: int = 10, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, columns as they are."""
    bad = (find_leaks(docs, benchmark, span, doc_id, text).where("n_hit > 0")
           .select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")))
    return docs.join(bad, F.col(doc_id).eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_hash")), "left_anti")
