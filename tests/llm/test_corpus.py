"""Corpus operators against plain Python versions on small tables made up here."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadcast.llm import bpe, chat, decontaminate, html_text, language, lines, quality, rules, simhash, tokens

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
# Made-up texts: null, empty, blank, repeated, tied and very long ones.
TEXTS = [None, "", " \n\t", "Shared line of text\nown line number one", "  SHARED line of text \nshort\nshort",
         "Shared line of text\nShared line of text", f"before {PASSAGE} after", PASSAGE.upper() + "\n" + PASSAGE,
         "a " * 30_000, "x" * 5_000, "été ÉTÉ Straße \x1c 'S don't <|endoftext|> 12", "tiny item", f"before {PASSAGE} after"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "host", "extra") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "en", "host", "extra")]
    # Columns that the operators make themselves clash with those of the input.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_lines string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_repeated_lines_stay_in_the_first_document(docs, none):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    owner = {}
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), i)
    for row in lines.dedup_lines(docs).collect():
        split = (TEXTS[row.doc_id] or "").split("\n")
        kept = [x for x in split if len(key(x)) < 10 or owner[key(x)] == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(split), len(split) - len(kept))
    assert lines.dedup_lines(none).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, none):
    random = np.random.default_rng(3)
    words = [f"word{i}" for i in range(400)]
    base = list(random.choice(words, 300))
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 300, 5)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(near)], "doc_id long, text string"))
    found = simhash.near_duplicates(table).toPandas()
    prints = found.fingerprint.to_numpy().view(np.uint64)
    label = found.doc_id.to_numpy().copy()
    for _ in range(len(label)):
        label = np.array([label[np.bitwise_count(prints ^ p) <= 4].min() for p in prints])
    assert (found.component_id.to_numpy() == label).all()
    assert simhash.near_duplicates(none).count() == 0


def test_dense_groups_give_fewer_links_than_rows():
    prints = np.unique(np.random.default_rng(0).choice([1 << i for i in range(20)], (500, 2)).sum(axis=1)).astype(np.uint64)
    links = simhash.group_links(np.zeros(len(prints), np.int64), prints, 4)
    assert len(links) == len(prints) - 1


@pytest.mark.parametrize("items", [[(1, PASSAGE), (2, PASSAGE), (3, "tiny item"), (None, "x y z"), (4, None)], [(9, "a " * 12)], []])
def test_leaks_match_every_window(spark, docs, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if w else ():
            windows.setdefault(tuple(w[i:i + n]), set()).add(item)
    for row in decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        w, hit, ids = words(TEXTS[row.doc_id]), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids |= windows[tuple(w[i:i + n])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(str(i) for i in ids if i is not None))


def test_tokens_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.round_trip(docs, path, ["doc_id"]).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
    again = bpe.decode_documents(bpe.encode_documents(docs, path), path)
    assert again.where(F.col("decoded").isNull()).count() == 0


def test_special_tokens_in_capitals_are_ordinary_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a <|ENDOFTEXT|> b", "a <|endoftext|> b"]
    ids = [i.tolist() for i in bpe.codec(bpe.read_definition(path)).encode(texts)]
    assert ids == [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]


def test_length_table_answers_every_limit(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    lengths = [r[0] for r in docs.select(tokens.token_count(docs.sparkSession, F.col("text"), path)).collect()]
    rows = tokens.length_table(docs, path).collect()
    assert {r.n_tokens: r.n_docs for r in rows} == Counter(lengths)
    for r in rows:
        assert r.docs_over == sum(n > r.n_tokens for n in lengths)
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths)
    assert tokens.length_table(none, path).count() == 0


def test_base_measures_and_binomial_bound():
    text = "a b c a b c d #x\nline\nline\n"
    n_words, chars, symbols, dup_lines, repeat = rules.measure(text)[:5]
    assert (n_words, chars, symbols, dup_lines, repeat) == (10, 17, 1, 1, 6)
    assert rules.measure(None)[:5] == (0, 0, 0, 0, 0)
    # No rejection in 298 draws leaves a true share of 1 % barely possible at the 5 % level, in 299 not.
    assert rules.proves_rare(np.array([0, 0]), np.array([298, 299]), 0.01, 0.05).tolist() == [False, True]


def test_rules_reject_junk_and_keep_good_texts(spark):
    # Made-up texts: plain prose, and the same words with signs behind each.
    random = np.random.default_rng(0)
    prose = [" ".join(f"w{x}" for x in random.integers(0, 10_000, 80)) for _ in range(2_000)]
    table = spark.createDataFrame([(i, t if i % 10 else t.replace(" ", "### "), "en", "h") for i, t in enumerate(prose)],
                                  "doc_id long, text string, lang string, source string")
    labels = table.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    judged = rules.apply_rules(table, labels).toPandas()
    assert judged[judged.doc_id % 10 != 0].kept.mean() > 0.98 and judged[judged.doc_id % 10 == 0].kept.mean() == 0
    half = labels.where("doc_id < 1000")
    scored = quality.classify_quality(table, half, F.col("source"), F.col("lang")).where("doc_id >= 1000").toPandas()
    assert (scored.kept == (scored.doc_id % 10 != 0)).mean() > 0.98


def test_rules_learn_from_few_labels_per_language(spark):
    # Made-up texts: 260 good ones in each of two languages and 20 in a third; every eleventh text has signs behind its words.
    random = np.random.default_rng(1)
    rows = [(i, " ".join(f"w{x}" for x in random.integers(0, 10_000, 80)), lang)
            for i, lang in enumerate(["aa"] * 286 + ["bb"] * 286 + ["cc"] * 22)]
    table = spark.createDataFrame([(i, t if i % 11 else t.replace(" ", "# "), k) for i, t, k in rows], "doc_id long, text string, lang string")
    labels = table.select("doc_id", (F.col("doc_id") % 11 != 0).cast("int").alias("quality"))
    judged = rules.apply_rules(table, labels).join(table.select("doc_id", "lang"), "doc_id").toPandas()
    known, junk = judged.lang != "cc", judged.doc_id % 11 == 0
    assert (judged.has_cutoffs == known).all()
    assert not judged[known & junk].kept.any() and judged[~junk].kept.all() and judged[~known].kept.all()


def test_rare_words_of_a_small_language_count():
    # Made-up words: "vile" ones stand in five of 60 texts of a small language and in none of a large one.
    random = np.random.default_rng(2)
    texts = [" ".join(f"{'ab'[i < 60]}{x}" for x in random.integers(100, 400, 60)) for i in range(1_500)]
    kind = np.where(np.arange(1_500) < 5, quality.TOXIC, quality.GOOD)
    texts = [t + " vile" if k else t for t, k in zip(texts, kind)]
    judge = quality.TextClassifier(quality.text_features(texts), kind, np.where(np.arange(1_500) < 60, "b", "a"), np.ones(1_500))
    plain = " ".join(f"b{x}" for x in random.integers(100, 400, 60))
    assert judge.log_odds([plain])[0] > 0 > judge.log_odds([plain + " vile"])[0]
    assert quality.sampling_rates([10, 1_000, 4_000], 1_010) == [1.0, 0.5, 0.125]


def test_quality_handles_odd_rows(docs, none, spark):
    labels = spark.createDataFrame([(3, 1, None), (4, None, None)], "doc_id long, quality int, toxic int")
    assert quality.classify_quality(docs, labels, F.col("source"), F.col("lang")).count() == docs.count()
    assert quality.classify_quality(none, labels, F.col("source"), F.col("lang")).count() == 0
    assert rules.apply_rules(docs, labels).where("kept").count() == 0


def test_languages_are_told_apart(spark, docs):
    # Made-up languages that differ in their letters' order.
    random = np.random.default_rng(0)
    word = {"aa": lambda: "".join(random.choice(list("abc"), 2)) + "th", "bb": lambda: "sch" + "".join(random.choice(list("abc"), 2))}
    rows = [(i, " ".join(word[k]() for _ in range(40)), k) for i in range(300) for k in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(table, steps=60).where("held_out")
    assert found.where("lang_pred = lang").count() == found.count() > 30
    odd = {r.doc_id: r for r in language.identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()}
    assert {r.lang_pred for r in odd.values()} == {"und"}


def test_main_text_of_a_page():
    page = """<title>T</title><header><a href=/>Home</a></header><div class="cookie-notice">We use cookies to make this site work well for you.</div>
      <article><h1>Title</h1><p>First &amp; <a href=x>linked</a>&nbsp;words<br>here<p>Second<aside>Buy this</aside></article>
      <div id=comments><p>A reader wrote a long comment about the article here.</p></div><script>var a="<p>"</script><footer>Imprint</footer>"""
    assert html_text.main_text(page) == "Title\nFirst & linked words here\nSecond"
    assert html_text.main_text(None) == html_text.main_text("") == ""


@pytest.mark.parametrize("odd", ['<svg class="i"/>', "<button>", "<select>", "<object>", "<svg-icon></svg-icon>", "<button-group></button-group>",
                                 "<button><p></p><button>Send</button>"])
def test_text_behind_odd_elements_stays(odd):
    assert html_text.main_text(f"<article><p>Before it.</p>{odd}<p>Behind it.</p></article>") == "Before it.\nBehind it."


LONG = "<p>" + "word " * 40 + "</p><p>Short one.</p><p>" + "more " * 30 + "</p>"


@pytest.mark.parametrize("page", [
    '<div class="layout with-sidebar"><article>{}</article></div>', '<form id="aspnetForm"><main>{}</main></form>',
    '<form id="aspnetForm"><div>{}</div></form>', '<div class="post-content social">{}</div>', '<div class="sidebar">{}</div>',
    '<main><section class="related-work">{}</section></main>', '<div class="has-ads"><div id="pageContent">{}</div></div>'])
def test_wrappers_with_furniture_names_keep_the_article(page):
    around = '<nav><a href=/>Home</a></nav>{}<div id="comments"><article><p>' + "A reader wrote this. " * 9 + "</p></article></div><footer>Imprint</footer>"
    assert [len(line.split()) for line in html_text.main_text(around.format(page.format(LONG))).split("\n")] == [40, 2, 30]


def test_links_in_a_row_are_no_main_text():
    links = "<ul>" + "".join(f"<li><a href=/{i}>Other story {i}</a>" for i in range(5)) + "</ul>"
    page = f"<article><h1><a href=/>Title</a></h1>{LONG}{links}<p>The end.</p></article>"
    assert [len(line.split()) for line in html_text.main_text(page).split("\n")] == [1, 40, 2, 30, 2]
    # The labelled blocks decide, inside the content too.
    kept = html_text.LABELLED + "\n".join(["1 5 0 3 1.0 3 1.0 3 1.0 1"] * 40)
    assert "Other story 3" in html_text.main_text(page, kept)
    assert html_text.main_text(page, "1 0 0 40 0.0 2 0.0 2 0.0 0") == ""


def test_pages_with_clashing_columns_and_without_rows(spark):
    pages = spark.createDataFrame([(1, "<p>" + "word " * 30, "old", 5), (1, None, "old", 5)], "page_id long, html string, text string, n_chars int")
    assert sorted(map(tuple, html_text.extract_pages(pages).drop("html").collect())) == [(1, "", 0), (1, ("word " * 30).strip(), 149)]
    assert html_text.extract_pages(pages.limit(0)).count() == 0


def test_short_conversations_are_one_row_each(spark):
    # Made-up chats, read in batches that end within them.
    turns = [(c, t, ("user", "assistant")[t % 2], f"c{c} t{t}") for c in range(400) for t in range(c % 9 + 1)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        rows = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    said = {c: "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for k, _, r, t in turns if k == c) for c in range(400)}
    assert len(rows) == 400 and {r.conv_id: r.text for r in rows} == said
    assert all((r.part, r.n_parts, r.n_turns) == (0, 1, r.conv_id % 9 + 1) for r in rows)


def test_roles_are_repaired_at_least_cost(spark):
    # Made-up conversations; the second is longer than one piece.
    turns = [(1, 0, "user", "hi"), (1, 1, "user", "there"), (1, 2, "assistant", "yes"), (1, 3, "system", None)]
    turns += [(2, i, ("user", "assistant")[i % 2], f"t{i}") for i in range(1200)] + [(None, 0, None, "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = chat.format_chats(table).toPandas().sort_values(["conv_id", "part"])
    one = rows[rows.conv_id == 1].iloc[0]
    assert one.text == ("<|im_start|>user\nhi\nthere<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
                        "<|im_start|>user\n<|im_end|>\n")
    assert (one.n_merged, one.n_relabelled, one.n_inserted) == (1, 1, 0)
    whole = "".join(rows[rows.conv_id == 2].text)
    assert whole == "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for _, _, r, t in turns[4:-1])
    assert chat.format_chats(table.limit(0)).count() == 0
