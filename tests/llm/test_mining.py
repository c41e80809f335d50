"""Byte-level tokens, phrases and hard negatives against the library and brute force, on tables made up here."""

import base64
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from loadcast.llm import byte_bpe, negatives, phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts: null, empty, blank, very long, with odd white space, and signs of many scripts.
TEXTS = [None, "", " ", "\n\n \t x", "It's 12,345 o'clock!", "x" * 30_000, " " * 30_001 + "a", "ab" * 10_000, "été \x1c\x85 ß 東京 \U0001f600",
         "<|endoftext|> is text", "It's 12,345 o'clock!"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    with open(ranks, "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def test_byte_tokens_equal_the_library(spark, ranks, library):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    rows = byte_bpe.encode_documents(docs, ranks, decoded="decoded").collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text.encode() and row.text == TEXTS[row.doc_id]
    again = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    assert {r.doc_id: bytes(r.decoded) for r in again.collect()} == {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    assert byte_bpe.encode_documents(docs.limit(0), ranks).count() == 0


def test_every_character_is_split_as_by_the_library(ranks, library):
    points = [chr(i) for i in range(0x30000) if not 0xD800 <= i < 0xE000]
    texts = [" a".join(points[i:i + 64]) + "  " + "".join(points[i:i + 64]) for i in range(0, len(points), 64)]
    for got, text in zip(byte_bpe.codec(byte_bpe.read_ranks(ranks)).encode(texts), texts):
        assert np.frombuffer(got, "<u4").tolist() == library.encode_ordinary(text)


def test_a_merged_pair_of_lower_rank_comes_first():
    # Made-up ranks in which "aba" comes before "ab" although it is made of it.
    tokens = [bytes([b]) for b in range(256)] + [b"aba", b"ab", b"abab"]
    lines = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens))
    own = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for text in ("ababab", "xabab", "abababababx"):
        assert np.frombuffer(byte_bpe.codec(lines).encode([text])[0], "<u4").tolist() == own.encode_ordinary(text)


def plain_collocations(rows, min_count, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 6):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, found in counts.items():
        total = sum(c for p, c in found.items() if len(p) == 1)
        frequent = {p: a for p, a in found.items() if a >= min_count and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and found[p[i:j]] == a}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_all_counts(spark, tmp_path):
    random = np.random.default_rng(4)
    words = [f"W{i}" if i % 9 else f"é{i}" for i in range(60)]
    weight = 1 / np.arange(1, 61)
    rows = [(" ".join(random.choice(words, 60, p=weight / weight.sum())) + (", New  York\tcity, " * (i % 3)), ("aa", "bb", None)[i % 3])
            for i in range(400)]
    # One text repeated often, one very long, and some without words.
    rows += [("again and again the same text", "aa")] * 200 + [("la " * 20_000, "bb"), (None, "aa"), ("", "cc"), (" .,\n", "aa"), ("\x1c \xa0 x", "aa")]
    docs = spark.createDataFrame([(t, k, i) for i, (t, k) in enumerate(rows)], "text string, lang string, n int")
    docs.repartition(20).write.parquet(f"{tmp_path}/docs")
    # Twenty files are dealt into shards; a table that no file holds is one shard.
    for table in (spark.read.parquet(f"{tmp_path}/docs"), docs):
        got = sorted(tuple(r) for r in phrases.mine_collocations(table, min_count=15, top=50).collect())
        assert got == plain_collocations(rows, 15, 50) and len(got) > 100
    assert phrases.mine_collocations(docs.limit(0)).count() == 0


def plain_negatives(rows, every):
    rows = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for anchor, (label, v) in rows.items():
        if anchor % every == 0:
            score = {i: sum(a * b for a, b in zip(v, w)) for i, (_, w) in rows.items()}
            order = sorted(score, key=lambda i: (-score[i], i))
            for p in [i for i in order if i != anchor and rows[i][0] == label][:5]:
                found = [i for i in order if rows[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
                out += [(anchor, p, rank, i, score[p], score[i]) for rank, i in enumerate(found, 1)]
    return sorted(out)


def test_hard_negatives_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 50)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + random.normal(size=8) / 4).round(2).tolist(), int(random.integers(0, 3))) for i in range(600)]
    # Many equal vectors, and rows that take no part.
    rows += [(1000 + i, [1.0] * 8, i % 2) for i in range(200)]
    rows += [(2000, None, 1), (2010, [1.0] * 8, None), (2020, [float("nan")] * 8, 1), (2030, [None] * 8, 1), (2040, [float("inf")] * 8, 1)]
    table = spark.createDataFrame(rows + rows[:20], "vec_id long, embedding array<float>, label int").withColumn("block", F.lit("other"))
    got = sorted(tuple(r) for r in negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect())
    exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], k) for i, v, k in rows]
    assert got == plain_negatives(exact, 10) and len(got) > 500
    assert negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_ranges_rule_out_far_leaves():
    random = np.random.default_rng(6)
    held = np.floor(256 * np.concatenate([random.normal(c, 0.05, (200, 4)) for c in np.eye(4) * 4]))
    tree = negatives.HyperplaneTree(held[::4])
    leaf, away = tree.route(held)
    length = (held * held).sum(axis=1)
    rows = [(k, (leaf == k).sum(), away[leaf == k].min(0), away[leaf == k].max(0), length[leaf == k].min(), length[leaf == k].max())
            for k in np.unique(leaf)]
    tree.measure(negatives.pd.DataFrame(rows, columns=["leaf", "n", "low", "high", "short", "long"]))
    score = held[:5] @ held.T
    visits = tree.visits(held[:5], [[s.max() * 0.9] for s in score], [[np.inf]] * 5)
    for s, blocks in zip(score, visits):
        wanted = {int(tree.first_block[tree.leaf == k][0]) for k in leaf[s >= s.max() * 0.9]}
        assert wanted <= set(blocks) and len(blocks) < len(tree.leaf) / 2
