"""Near-duplicate documents by SimHash, with pivot distance tables to discard pairs.

Every distinct fingerprint gets its Hamming distances to fixed reference
fingerprints (pivots). Two fingerprints can only differ in ``bits`` places if
all their pivot distances differ by ``bits`` at most, so most pairs go without
being compared; the rest are verified exactly. Pairs come from groups that
agree in two of ``bits + 2`` bit blocks, which every true pair does.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.components import connected_components
from loadcast.llm.text import ascii_words
from loadcast.runtime import cut_lineage

SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 1 << 64, 16, dtype=np.uint64)
# Fingerprints of one group compared in one place; larger groups are split.
GROUP_ROWS = 1 << 14
# Groups up to this size are compared by shifting whole arrays.
SMALL_GROUP = 8


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash of a text: a bit is set if it is in over half the shingle hashes."""
    tokens = ascii_words(text)
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(tokens) - words + 1)
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hashed(joined[s:e], SEED) for s, e in zip(starts[:n].tolist(), ends[-n:].tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, words: int) -> Column:
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return prints(text)


def block_masks(bits: int) -> list[int]:
    """Masks of two blocks each; fingerprints within ``bits`` agree under one of them."""
    edges = np.linspace(0, 64, bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in signed]


def close(prints: np.ndarray, far: np.ndarray, a: np.ndarray | int, b: np.ndarray, bits: int) -> np.ndarray:
    """Which pairs of rows differ in ``bits`` places at most. ``far``: distances to the pivots."""
    left = np.flatnonzero((np.abs(far[b] - far[a]) <= bits).all(axis=1))
    found = np.zeros(len(b), bool)
    other = prints[a] if np.isscalar(a) else prints[a[left]]
    found[left] = np.bitwise_count(prints[b[left]] ^ other) <= bits
    return found


def group_links(groups: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    """Pairs that connect all close fingerprints inside each group of equal ``groups``.

    In larger groups a fingerprint takes every close one that is not yet
    reached, so a group of n gives fewer than n links however dense it is.
    """
    far = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    bounds = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
    sizes = np.diff(bounds)
    size = np.repeat(sizes, sizes)
    links = []
    for shift in range(1, SMALL_GROUP):
        a = np.flatnonzero((groups[:-shift] == groups[shift:]) & (size[:-shift] <= SMALL_GROUP))
        if not len(a):
            break
        a = a[close(prints, far, a, a + shift, bits)]
        links.append(np.stack([a, a + shift], axis=1))
    for start, n in zip(bounds[:-1][sizes > SMALL_GROUP].tolist(), sizes[sizes > SMALL_GROUP].tolist()):
        rest = np.arange(start, start + n)
        while len(rest):
            reached, rest = [int(rest[0])], rest[1:]
            while reached and len(rest):
                at = reached.pop()
                near = close(prints, far, at, rest, bits)
                if near.any():
                    links.append(np.stack([np.full(near.sum(), at), rest[near]], axis=1))
                    reached += rest[near].tolist()
                    rest = rest[~near]
    return prints[np.concatenate(links)] if links else np.empty((0, 2), np.uint64)


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``bits``.

    ``prints`` has one row per fingerprint. A group that agrees in two blocks
    and holds over ``GROUP_ROWS`` fingerprints is cut into parts, and every two
    parts are compared in a task's turn of their own.
    """
    masks = block_masks(bits)
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("masked"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(masks)])).alias("k")).select("fingerprint", "k.*")
    large = (keyed.groupBy("masked", "key").count().where(F.col("count") > GROUP_ROWS)
             .select("masked", "key", F.ceil(F.col("count") / (GROUP_ROWS // 2)).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    group = F.xxhash64("masked", "key", F.least("part", "other"), F.greatest("part", "other"))
    grouped = (keyed.join(large, ["masked", "key"], "left")
               .withColumn("part", F.coalesce(part, F.lit(0))).withColumn("other", other)
               .select(group.alias("group"), "fingerprint")
               .repartition("group").sortWithinPartitions("group"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            groups = np.concatenate([groups, batch["group"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy().view(np.uint64)])
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if whole:
                yield pd.DataFrame(group_links(groups[:whole], prints[:whole], bits).view(np.int64), columns=["a", "b"])
                groups, prints = groups[whole:], prints[whole:]
        if len(groups):
            yield pd.DataFrame(group_links(groups, prints, bits).view(np.int64), columns=["a", "b"])

    return grouped.mapInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id, text_hash)`` for every row of ``docs``.

    Words are runs without ASCII white space, with A-Z in lower case; shingles
    are ``words`` words long. Documents whose fingerprints differ in ``bits``
    bits at most are linked, and ``component_id`` is the smallest id that links
    reach. A null, empty or blank text has fingerprint zero and links like any
    other; repeated rows stay; null ids stay null and never name a component
    unless it has no other id. ``text_hash`` tells rows with the same id apart. Other columns of ``docs`` are not read.
    """
    rows = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                                   fingerprint_column(F.col(text), words).alias("fingerprint")), "simhash")
    prints = cut_lineage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = connected_components(near_links(prints, bits)).withColumnsRenamed({"node": "fingerprint"})
    rooted = (prints.join(roots, "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = rooted.join(first, "root").select("fingerprint", "component_id")
    return rows.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_hash")


def keep_first_of_group(docs: DataFrame, words: int = 4, bits: int = 4, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of their near-duplicate group, columns as they are.

    Rows that share an id are one document and stay or go together if their
    texts are equal. Rows with a null id go if their group has any other id.
    """
    found = near_duplicates(docs, words, bits, doc_id, text)
    lost = cut_lineage(found.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
                       .select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).distinct(), "simhash-lost")
    return docs.join(lost, F.col(doc_id).eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_hash")), "left_anti")


def fingerprint_hex(fingerprint: Column) -> Column:
    """16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
