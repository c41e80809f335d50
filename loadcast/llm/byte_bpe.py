"""Byte-level BPE encoding and decoding by replaying the merges over many pieces at once.

All distinct pieces of a stretch of texts stand in one long row of tokens. An
inverted index leads from every mergeable pair, known by its rank, to the places
where it stands. Merges are replayed in order of rank: each visits only its own
places, and only the pairs with the two neighbours of a merged token enter the
index anew. The tokens are those that the vocabulary's own library gives.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from loadcast.llm.text import text_groups

# A text is cut into contractions, letters, digits and other signs, each with a blank before it at most, and white space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Pieces whose tokens a task remembers; the memory is emptied when full.
CACHED_PIECES = 300_000


class ByteCodec:
    """Encoder and decoder for a list of tokens by rank; a token's rank is its id."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        """``ranks`` has a line per token: its bytes in base 64, a blank and its rank."""
        self.rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.pieces = regex.compile(pattern).findall
        self.single = np.array([self.rank[bytes([b])] for b in range(256)])
        # Stands for no token; a pair's key is its left token times ``width`` plus its right one.
        self.none = max(self.token) + 1
        self.width = self.none + 1
        # Rank of the token that each pair of tokens makes, if it makes one.
        self.pair = {self.rank[token[:i]] * self.width + self.rank[token[i:]]: rank for token, rank in self.rank.items()
                     for i in range(1, len(token)) if token[:i] in self.rank and token[i:] in self.rank}
        self.pair_keys, order = np.unique(np.array(list(self.pair), np.int64), return_index=True)
        self.pair_ranks = np.array(list(self.pair.values()))[order]
        self.known: dict[str, bytes] = {}

    def replay(self, pieces: list[bytes]) -> list[bytes]:
        """Packed tokens of each piece after all merges, lowest rank first and from left to right."""
        # Pieces stand one after the other, with a token between them that no pair has.
        row = self.single[np.frombuffer(b"".join([b"", *pieces]), np.uint8)]
        ends = np.cumsum([len(piece) for piece in pieces], dtype=np.int64)
        row = np.concatenate([[self.none], np.insert(row, ends, self.none)])
        pair, none, width = self.pair.get, self.none, self.width
        keys = row[:-1] * width + row[1:]
        slot = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        at = np.flatnonzero(self.pair_keys[slot] == keys)
        ranks = self.pair_ranks[slot[at]]
        order = np.argsort(ranks, kind="stable")
        found, first = np.unique(ranks[order], return_index=True)
        places = dict(zip(found.tolist(), (part.tolist() for part in np.split(at[order], first[1:]))))
        waiting = sorted(places)
        row = row.tolist()
        before, after = list(range(-1, len(row) - 1)), list(range(1, len(row) + 1))
        while waiting:
            rank = heappop(waiting)
            now = sorted(places.pop(rank, ()))
            for done, i in enumerate(now, 1):
                j = after[i]
                # A place is stale if one of its tokens has been merged since.
                if row[i] == none or pair(row[i] * width + row[j]) != rank:
                    continue
                h, k = before[i], after[j]
                row[i], row[j], after[i], before[k] = rank, none, k, i
                left, right = pair(row[h] * width + rank), pair(rank * width + row[k])
                if left is not None:
                    if left not in places:
                        places[left] = []
                        heappush(waiting, left)
                    places[left].append(h)
                if right is not None:
                    if right not in places:
                        places[right] = []
                        heappush(waiting, right)
                    places[right].append(i)
                if (left is not None and left < rank or right is not None and right < rank) and done < len(now):
                    # The new pair comes first; the other places of this one follow after it.
                    places.setdefault(rank, []).extend(now[done:])
                    heappush(waiting, rank)
                    break
        merged = np.array(row, np.int64)
        kept = merged != none
        stops = (4 * np.cumsum(kept)[ends + np.arange(1, len(pieces) + 1)]).tolist()
        packed = merged[kept].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]

    def learn(self, pieces: list[str]) -> None:
        """Encode distinct pieces and remember their ids. A piece that is a token needs no merges."""
        data = [piece.encode() for piece in pieces]
        whole = [self.rank.get(d) for d in data]
        merged = iter(self.replay([d for d, rank in zip(data, whole) if rank is None]))
        self.known.update((piece, next(merged) if rank is None else rank.to_bytes(4, "little"))
                          for piece, rank in zip(pieces, whole))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as packed little-endian 32-bit integers."""
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        cut = [self.pieces(text or "") for text in texts]
        self.learn(list(set(chain.from_iterable(cut)).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(ranks: bytes, pattern: str = PATTERN) -> ByteCodec:
    return ByteCodec(ranks, pattern)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids",
                     decoded: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the ids of every whole text in ``ids``, and with what they decode to in ``decoded`` if named.

    ``ids`` is binary: little-endian unsigned 32-bit integers one after the
    other, as training reads them; ``decoded`` is binary too. ``path`` is a file
    of ranks. Null and empty texts have no ids; special tokens in a text are
    ordinary text; repeated rows stay; columns with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(path))
    new = [ids] + [decoded] * (decoded is not None)
    # The text travels under a name of its own, as ``text`` may be one of the new columns.
    rows = docs.withColumn("_text", F.col(text)).select(*[c for c in docs.columns if c not in new], "_text")

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(shared.value, pattern)
        for batch in batches:
            for at, texts in text_groups(batch["_text"].tolist()):
                part = batch.iloc[at:at + len(texts)].drop(columns="_text")
                part[ids] = pd.Series(own.encode(texts), part.index, dtype=object)
                if decoded is not None:
                    part[decoded] = part[ids].map(own.decode)
                yield part

    schema = StructType([*rows.drop("_text").schema.fields, *(StructField(name, BinaryType()) for name in new)])
    return rows.mapInPandas(coded, schema)


def decode_documents(docs: DataFrame, path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that packed ``ids`` stand for in ``decoded`` (null: none)."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        return rows.map(codec(shared.value).decode)

    return docs.withColumn(decoded, decode(F.col(ids)))
