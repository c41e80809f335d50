"""Phrase collocations by SON partitioning.

The corpus is dealt into a fixed number of shards. A phrase that is frequent in
the whole corpus reaches a proportionally lower support in at least one of them.
So every shard is mined completely at its own support: first words, then pairs of
frequent words, then longer phrases made of frequent pairs. What is frequent in
some shard is counted again over all texts, exactly and by its words. A shard is a
share of the corpus and not a task's input, so its support stays selective however
large the corpus is, and Spark counts it in as many tasks as it has.

While mining, phrases are known by hashes, and the frequent ones of a level by a
table of bits of fixed size. Both can only let more phrases through, which the
exact count then settles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.text import STEP, Words, hashed_words, mix, text_groups
from loadcast.runtime import cut_lineage, release

LONGEST = 5
UNKNOWN = "und"
# Signs that end a piece of text; no phrase crosses them.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORD_BYTES = ~BREAKS & ~np.isin(np.arange(256), list(b" \t"))
# A phrase's key: its hash above, and below the part of the corpus, which is a language's hash and a shard.
SHARD_BITS, PART_BITS = 3, 15
# Size of the table of bits, and how many of them travel as one row.
SLOT_BITS, CHUNK_BITS = 26, 15
# Keys that a task counts at once before Spark adds up.
KEYS = 1 << 22


def seeds(langs: pd.Series) -> np.ndarray:
    """A random number for each row's language."""
    return pd.util.hash_array(langs.to_numpy(object), categorize=True)


def may_be_frequent(table: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    slot = phrases >> np.uint64(64 - SLOT_BITS)
    return table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1


def phrases_of(words: Words, seed: np.ndarray, levels: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, starts, hashes)`` of the phrases that may be frequent, for one length after the other.

    ``levels`` has a table for words, one for pairs and one for longer phrases,
    as far as they are known; the first unknown level ends the search.
    """
    n = len(words.hash)
    piece = np.cumsum(BREAKS[np.frombuffer(words.data, np.uint8)])[words.start]
    at, value, alive = np.arange(n), seed[words.text], np.ones(n + 1, bool)
    for length in range(1, LONGEST + 1):
        last = at + length - 1
        # Both the phrase without its last word and the one without its first must be left.
        whole = (last < n) & alive[np.minimum(at + (length > 1), n)]
        whole &= piece[np.minimum(last, n - 1)] == piece[at]
        at, value, last = at[whole], value[whole], last[whole]
        value = mix(value * np.uint64(STEP) + words.hash[last])
        level = min(length, 3)
        if level <= len(levels):
            passed = may_be_frequent(levels[level - 1], value)
            at, value = at[passed], value[passed]
        alive = np.zeros(n + 1, bool)
        alive[at] = True
        yield length, at, value
        if level > len(levels) and length < 3:
            return


def count_keys(texts: DataFrame, levels: list[Broadcast]) -> DataFrame:
    """``(key, n)``: how often each phrase of the next level occurs in each part of the corpus."""
    first = len(levels) + 1

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables, held, size = [level.value for level in levels], [], 0

        def counted() -> pd.DataFrame:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pd.DataFrame({"key": keys.view(np.int64), "n": n})

        for batch in batches:
            seed = seeds(batch["lang"])
            part = (seed << np.uint64(SHARD_BITS) | batch["shard"].to_numpy(np.uint64)) & np.uint64((1 << PART_BITS) - 1)
            for row, some in text_groups(batch["text"].tolist()):
                words = hashed_words(some, WORD_BYTES)
                for length, at, value in phrases_of(words, seed[row:row + len(some)], tables):
                    if length >= first:
                        held.append(value >> np.uint64(PART_BITS) << np.uint64(PART_BITS) | part[row:][words.text[at]])
                        size += len(at)
                if size > KEYS:
                    yield counted()
                    size = 0
        if held:
            yield counted()

    return texts.mapInPandas(tally, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def bit_table(keys: DataFrame) -> np.ndarray:
    """A table with a bit for each slot that a key falls into; it comes to the driver in pieces of fixed size and number."""
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS)

    @F.pandas_udf("binary")
    def packed(slots: pd.Series) -> pd.Series:
        return slots.map(lambda s: np.packbits(np.isin(np.arange(1 << CHUNK_BITS), s), bitorder="little").tobytes())

    rows = (keys.groupBy(F.shiftright(slot, CHUNK_BITS).alias("chunk"))
            .agg(F.collect_set(slot.bitwiseAND(F.lit((1 << CHUNK_BITS) - 1)).cast("int")).alias("slots"))
            .select("chunk", packed("slots").alias("bits")).toPandas())
    table = np.zeros((1 << SLOT_BITS - CHUNK_BITS, 1 << CHUNK_BITS - 3), np.uint8)
    for chunk, bits in zip(rows["chunk"], rows["bits"]):
        table[chunk] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def mine_shards(texts: DataFrame, min_count: int) -> list[Broadcast]:
    """For words, pairs and longer phrases a table of those that are frequent in some shard."""
    part = F.col("key").bitwiseAND(F.lit((1 << PART_BITS) - 1)).alias("part")
    levels: list[Broadcast] = []
    supports = None
    for name in ("words", "pairs", "phrases"):
        counts = count_keys(texts, levels)
        if supports is None:
            counts = cut_lineage(counts, "shard-words")
            # A shard's support is its share of the language's words; languages with one hash only lower it.
            language = Window.partitionBy(F.shiftright("part", SHARD_BITS))
            sizes = counts.groupBy(part).agg(F.sum("n").alias("size"))
            supports = cut_lineage(sizes.select(
                "part", (min_count * F.col("size") / F.sum("size").over(language)).alias("support")), "shard-supports")
        # There are at most two to the power of ``PART_BITS`` supports.
        # The factor keeps rounding from raising a support.
        frequent = counts.withColumn("part", part).join(F.broadcast(supports), "part").where("n >= support * 0.999999")
        if name == "words":
            # All counts of words are at hand, so those that are rare in the whole corpus go as well.
            word = F.shiftright("key", PART_BITS)
            known = counts.groupBy(word.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
            frequent = frequent.join(known.select("word"), word == F.col("word"), "left_semi")
        levels.append(texts.sparkSession.sparkContext.broadcast(bit_table(frequent)))
        if name == "words":
            release(counts)
    return levels


def count_phrases(texts: DataFrame, levels: list[Broadcast], min_count: int) -> DataFrame:
    """``(lang, phrase, words, n)`` of all phrases with ``min_count`` occurrences, and ``words`` 0 for all words of a language."""

    def spelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = [level.value for level in levels]
        for batch in batches:
            langs, seed = batch["lang"].to_numpy(object), seeds(batch["lang"])
            for row, some in text_groups(batch["text"].tolist()):
                words = hashed_words(some, WORD_BYTES)
                owner = langs[row:row + len(some)]
                sizes = pd.Series(np.bincount(words.text, minlength=len(some))).groupby(owner).sum()
                yield pd.DataFrame({"lang": sizes.index, "phrase": "", "words": 0, "n": sizes.to_numpy()})
                starts, ends = words.start, words.end
                for length, at, value in phrases_of(words, seed[row:row + len(some)], tables):
                    if not len(at):
                        break
                    _, first, n = np.unique(value, return_index=True, return_counts=True)
                    at = at[first]
                    parts = [[words.data[a:b] for a, b in zip(starts[at + i].tolist(), ends[at + i].tolist())] for i in range(length)]
                    yield pd.DataFrame({"lang": owner[words.text[at]], "phrase": [b" ".join(p).decode() for p in zip(*parts)],
                                        "words": length, "n": n})

    found = texts.mapInPandas(spelled, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("words") == 0) | (F.col("n") >= min_count))


def mine_collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language that occur together most.

    A piece of text ends at ``.,;:!?`` and line ends, its words at spaces and
    tabs; A-Z count as a-z. A phrase has two to five words and ``a >= min_count``
    occurrences, overlapping ones included. Cut after any word, its parts occur
    ``l`` and ``r`` times among the language's ``n`` words; the cut with the
    lowest ``score = floor(1000 a n / (l r))`` counts, the first on ties. A phrase
    that only ever occurs inside a longer one is left out. Ties in score go to the
    higher ``a``, then the first phrase in byte order. A null language is ``und``;
    null and empty texts have no words; repeated rows count each; other columns
    are not read.
    """
    # Whole files make a shard, so what a task counts belongs to few of them; rows from elsewhere are one shard.
    shard = F.pmod(F.xxhash64(F.input_file_name()), F.lit(1 << SHARD_BITS)).cast("int")
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"),
                        shard.alias("shard")).where("text is not null")
    counts = cut_lineage(count_phrases(texts, mine_shards(texts, min_count), min_count), "phrase-counts")
    total = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    words, long = F.split("phrase", " "), counts.where("words > 1")
    # A longer phrase is as frequent as one inside it only if so is every phrase between them.
    inside = lambda start: F.array_join(F.slice(words, start, F.col("words") - 1), " ")
    covered = (long.where("words > 2").select("lang", F.explode(F.array(inside(1), inside(2))).alias("phrase"), F.col("n").alias("a")).distinct())
    kept = long.withColumnRenamed("n", "a").join(covered, ["lang", "phrase", "a"], "left_anti")
    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"), words.alias("w")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("w", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("cut") + 1, F.size("w")), " ").alias("right"))
    part = counts.where("words > 0")
    cuts = (cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(total, "lang"))
    # Products of counts may pass 64 bits; decimals of 38 digits hold them exactly.
    exact = cuts.selectExpr("lang", "phrase", "a", "total", "cut", "l", "r",
                            "cast(a as decimal(17, 0)) * 1000 * cast(total as decimal(17, 0)) "
                            "div (cast(l as decimal(17, 0)) * cast(r as decimal(17, 0))) as score")
    best = exact.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "cut", "l", "r")).alias("b"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "a", "b.l", "b.r", F.col("total").alias("n"), "b.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
