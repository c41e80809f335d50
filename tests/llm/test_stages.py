"""What the pipeline's stages keep, and cases that only large or odd tables hold. All rows are made up here."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadcast.llm import language, lines, quality, simhash


def test_texts_stay_when_no_row_says_its_language(spark):
    rows = [(i, f"plain words of text number {i}", None, "h", 9) for i in range(20)] + [(90, None, None, "h", 0), (91, "12 34 !", None, "h", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = language.keep_identified(docs)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20)) and kept.columns == docs.columns


def test_a_missing_language_is_predicted(spark):
    word = {"aa": "thab thac thba ", "bb": "schab schca schbb "}
    rows = [(i, word[k] * 10, None if i % 7 == 0 else k) for i in range(300) for k in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in language.keep_identified(docs).collect()}
    assert found == {i: ("aa", "bb")[i % 2] for i in range(300)}


def test_rows_without_id_go_only_if_they_are_copies(spark):
    random = np.random.default_rng(0)
    text = lambda: " ".join(f"w{x}" for x in random.integers(0, 5_000, 80))
    copied, alone = text(), text()
    docs = spark.createDataFrame([(1, copied), (2, copied), (None, copied), (None, alone), (3, text())], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text == alone) for r in simhash.keep_first_of_group(docs).collect()) == [(0, True), (1, False), (3, False)]


def test_a_text_of_many_lines_takes_seconds(spark):
    body = [f"line number {i} of a long text" for i in range(40_000)]
    docs = spark.createDataFrame([(1, "line number 5 of a long text"), (2, "\n".join(body))], "doc_id long, text string")
    began = time.time()
    rows = {r.doc_id: r for r in lines.dedup_lines(docs).collect()}
    assert rows[2].text == "\n".join(body[:5] + body[6:]) and (rows[2].n_lines, rows[2].n_dropped) == (40_000, 1)
    assert time.time() - began < 60


def test_sparse_sites_lean_on_the_share_above_them(spark):
    # Two hosts with many documents and many with one; paths of the large ones differ.
    rows = [("big", f"/{i % 2}", i % 10 < (9 if i % 2 else 4)) for i in range(400)] + [(f"tiny{i}", "/", i % 2 == 0) for i in range(200)]
    record = quality.site_record(spark.createDataFrame(rows, "host string, path string, good boolean")).toPandas()

    def plain(groups):
        """Posterior shares of ``(n, good, prior)``, the prior's weight taken from the spread between groups."""
        seen = sum(n * (g / n - p) ** 2 for n, g, p in groups) - sum(p * (1 - p) for _, _, p in groups)
        between = max(1e-6, seen / max(1e-9, sum((n - 1) * p * (1 - p) for n, _, p in groups)))
        weight = min(10_000, max(1, 1 / between - 1))
        return [(g + weight * p) / (n + weight) for n, g, p in groups]

    overall = (sum(g for *_, g in rows) + 1) / (len(rows) + 2)
    count = lambda key: {k: (len(v), sum(v)) for k in dict.fromkeys(map(key, rows)) for v in [[r[2] for r in rows if key(r) == k]]}
    hosts, paths = count(lambda r: r[0]), count(lambda r: r[:2])
    host_share = dict(zip(hosts, plain([(*v, overall) for v in hosts.values()])))
    path_share = dict(zip(paths, plain([(*v, host_share[k[0]]) for k, v in paths.items()])))
    for r in record.itertuples():
        assert (r.host_share, r.path_share) == (pytest.approx(host_share[r.host]), pytest.approx(path_share[r.host, r.path]))


def test_the_pipeline_keeps_clean_texts_and_drops_the_rest(spark, tmp_path):
    random = np.random.default_rng(1)
    text = lambda: " ".join(f"word{x}" for x in random.integers(0, 5_000, 90))
    passage, clean = text(), [text() for _ in range(8)]
    shared = "a line that two of these texts share"
    texts = {i: t for i, t in enumerate(clean)} | {20: clean[0], 21: text() + " " + passage, 22: None, 23: "1234 5678",
                                                   24: text() + "\n" + shared, 25: text() + "\n" + shared}
    docs = spark.createDataFrame([(i, t, "en", "h", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.cut_lineage(stage(spark, kept, str(tmp_path)))
        assert kept.columns == docs.columns
    found = {r.doc_id: r.text for r in kept.collect()}
    # The copy lost its only line to the first text, and stands as the one empty text that is left.
    assert set(found) == {*range(8), 20, 24, 25} and found[20] == ""
    assert found[24] == texts[24] and found[25] == texts[25].removesuffix("\n" + shared)
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in tokens.collect()} == set(found) and tokens.where(F.col("n_tokens") != F.size("token_ids")).count() == 0
