"""BPE encoding and decoding with word ends, equal to the vocabulary's own library.

A word starts as one symbol per byte, the last one marked as a word end. A
segment tree holds the rank of every adjacent pair; its root is the leftmost
pair of lowest rank. Merging it changes three leaves, so each merge costs a
logarithmic number of steps, and merging ends when no pair has a rank. The
trees of many distinct words are worked on together as arrays.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

WORD_END = "</w>"
# Words whose ids a task remembers; the memory is emptied when full.
CACHED_WORDS = 300_000
# Symbols merged together at most, and the rank of a pair that cannot be merged.
MERGE_CELLS = 1 << 18
NEVER = 1 << 62
# Texts encoded together.
TEXTS = 256
SPACES = regex.compile(r"\p{White_Space}+").split
SEPARATORS = re.compile("[\x1c-\x1f]").search


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in set(printable))
    symbols = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [symbols[b] for b in range(256)]


class PairRanks:
    """Rank and merged id of every mergeable pair, looked up for whole arrays."""

    def __init__(self, pairs: list[tuple[int, int, int]]):
        """``pairs`` lists left id, right id and merged id, best rank first."""
        table = np.array(pairs, dtype=np.int64).reshape(-1, 3)
        keys = table[:, 0] << 32 | table[:, 1]
        self.keys, self.rank = np.unique(keys, return_index=True)
        self.merged = table[:, 2]

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks, ``NEVER`` where the pair has none or an id is negative."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.rank[at], NEVER)


def merge_words(ids: np.ndarray, pairs: PairRanks) -> np.ndarray:
    """Merge each row of symbol ids until none of its pairs has a rank.

    Rows are words, padded with -1 to a power of two. All rows advance
    together: one step merges the pair at the root of each row's tree. A node
    holds ``rank * width + position``, so a minimum is also the leftmost.
    Merged-away symbols are -1 in the result.
    """
    n, width = ids.shape
    ids = np.hstack([ids, np.full((n, 1), -1)])
    after = np.tile(np.arange(1, width + 2), (n, 1))
    before = after - 2
    rank = pairs.of(ids[:, :-1], ids[:, 1:])
    tree = [np.where(rank < NEVER, rank * width + np.arange(width), NEVER)]
    while tree[-1].shape[1] > 1:
        tree.append(np.minimum(tree[-1][:, ::2], tree[-1][:, 1::2]))
    rows = np.arange(n)
    while len(rows := rows[tree[-1][rows, 0] < NEVER]):
        rank, i = np.divmod(tree[-1][rows, 0], width)
        j = after[rows, i]
        k = after[rows, j]
        ids[rows, i], ids[rows, j] = pairs.merged[rank], -1
        after[rows, i], before[rows, k] = k, i
        # The merged symbol has a new pair on either side; the pair at j is gone.
        h = before[rows, i]
        left = np.where(h >= 0, pairs.of(ids[rows, h], ids[rows, i]), NEVER)
        right = pairs.of(ids[rows, i], ids[rows, k])
        tree[0][rows, j] = NEVER
        tree[0][rows, i] = np.where(right < NEVER, right * width + i, NEVER)
        tree[0][rows[h >= 0], h[h >= 0]] = np.where(left < NEVER, left * width + h, NEVER)[h >= 0]
        at, changed = np.concatenate([i, j, np.maximum(h, 0)]), np.tile(rows, 3)
        for below, above in zip(tree, tree[1:]):
            at = at >> 1
            above[changed, at] = np.minimum(below[changed, 2 * at], below[changed, 2 * at + 1])
    return ids[:, :-1]


# Before special tokens among the chunks; no ordinary chunk has a blank.
SPECIAL = " "


class WordCodec:
    """Encoder and decoder for a vocabulary file with word-end BPE."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.pairs = PairRanks([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges])
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols])
        self.last = np.array([vocab[s + WORD_END] for s in symbols])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.parts = regex.compile(f"({'|'.join(map(regex.escape, self.special))})").split
        # Contractions, letters, single digits and runs of other signs; white space is dropped.
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+").findall
        # Ids as packed 32-bit integers, which join fast.
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encode distinct words and remember their ids."""
        sized = defaultdict(list)
        for word in words:
            data = word.encode()
            sized[1 << (len(data) - 1).bit_length()].append((word, data))
        for width, group in sized.items():
            step = max(1, MERGE_CELLS // width)
            for at in range(0, len(group), step):
                part = group[at:at + step]
                data = np.frombuffer(b"".join(d.ljust(width, b"\0") for _, d in part), np.uint8).reshape(-1, width)
                end = np.array([len(d) for _, d in part])[:, None] - 1
                place = np.arange(width)
                ids = np.where(place < end, self.inner[data], np.where(place == end, self.last[data], -1))
                merged = merge_words(ids, self.pairs) if width > 1 else ids
                kept = merged >= 0
                flat, ends = merged[kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
                start = 0
                for (word, _), stop in zip(part, ends):
                    self.known[word] = flat[start:stop]
                    start = stop

    def chunk_words(self, chunk: str) -> list[str]:
        """Words of a run without white space; most are letters, perhaps with one sign behind."""
        if chunk.isalpha():
            return [chunk]
        if chunk[-1:] in (",", ".") and chunk[:-1].isalpha():
            return [chunk[:-1], chunk[-1]]
        return self.words(chunk)

    def chunks(self, text: str | None) -> list[str]:
        """The runs of a text between white space, normalised, and its special tokens."""
        out = []
        for part in self.parts(text) if text and "<|" in text else [text or ""]:
            if part in self.special:
                out.append(SPECIAL + part)
                continue
            # One character at a time, a capital sigma never becomes the final form.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # Python also splits at four separators that Unicode does not call white space.
            out += SPACES(part) if SEPARATORS(part) else part.split()
        return out

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text. No word crosses white space, so ids are kept per chunk."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self.known.update((SPECIAL + token, np.int32(i).tobytes()) for token, i in self.special.items())
        split = [self.chunks(text) for text in texts]
        new = {chunk: self.chunk_words(chunk) for chunk in set(chain.from_iterable(split)).difference(self.known)}
        self.learn(list(set(chain.from_iterable(new.values())).difference(self.known)))
        known = self.known
        for chunk, words in new.items():
            if len(words) != 1:
                known[chunk] = b"".join([known[word] for word in words])
        return [np.frombuffer(b"".join([known[chunk] for chunk in chunks]), np.int32) for chunks in split]

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(definition: str) -> WordCodec:
    return WordCodec(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder(spark: SparkSession, path: str):
    """A column function: text to ``array<int>`` of token ids (null: no ids)."""
    shared = spark.sparkContext.broadcast(read_definition(path))

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        own = codec(shared.value)
        parts = (own.encode(list(texts[at:at + TEXTS])) for at in range(0, len(texts), TEXTS))
        return pd.Series([ids for part in parts for ids in part], dtype=object)

    return encode


def decoder(spark: SparkSession, path: str):
    """A column function: ``array<int>`` of token ids to text (null: empty text)."""
    shared = spark.sparkContext.broadcast(read_definition(path))

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        own = codec(shared.value)
        return pd.Series(["" if ids is None else own.decode(ids.tolist()) for ids in rows], dtype=object)

    return decode


def encode_documents(docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of the whole text in column ``ids``.

    Null and empty texts get an empty array; repeated rows stay; a column
    already named ``ids`` is replaced. ``path`` is a tokenizer definition file.
    """
    return docs.withColumn(ids, encoder(docs.sparkSession, path)(F.col(text)))


def decode_documents(docs: DataFrame, path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids stand for in column ``text``."""
    return docs.withColumn(text, decoder(docs.sparkSession, path)(F.col(ids)))


def round_trip(docs: DataFrame, path: str, keep: list[str], text: str = "text") -> DataFrame:
    """``keep``, ``token_ids`` and the text they ``decoded`` to, for every row of ``docs``.

    One pass over the texts, in small steps, so that few results are in memory
    at a time. Null and empty texts have no ids and decode to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(path))

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(shared.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.iloc[at:at + TEXTS]
                ids = own.encode(list(part["_text"]))
                yield part.drop(columns="_text").assign(
                    token_ids=pd.Series(ids, part.index, dtype=object),
                    decoded=pd.Series([own.decode(i.tolist()) for i in ids], part.index, dtype=object))

    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = StructType([*rows.schema.fields[:-1], StructField("token_ids", ArrayType(IntegerType())),
                         StructField("decoded", StringType())])
    return rows.mapInPandas(coded, schema)


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by one space."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)
