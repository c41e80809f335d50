"""Quality rules whose thresholds come with a guarantee on rejected good documents.

Each rule rejects documents whose measure is too far above what is usual in their
stratum. The cutoffs of all rules are tightened together, along a path that does
not depend on the labelled good documents. Per stratum the tightest point is taken
for which these prove, by an exact binomial test, that all rules together reject
at most a set share of good documents. The error level is divided by the number
of strata, so it holds for all of them together.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from loadcast.runtime import cut_lineage

BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_bangs"]
MIN_WORDS = 50
# Points per unit of the path of joint cutoffs, and the units at which it begins.
GRID = 50
FARTHEST = 200


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for a whole text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    without = lambda signs: len(data) - len(data.translate(None, signs))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, again = set(), set()
        for w in windows:
            (again if w in seen else seen).add(w)
        covered = 0
        for i, w in enumerate(windows):
            if w in again:
                repeated += i + 3 - max(covered, i)
                covered = i + 3
    return (len(words), len(text) - without(BLANKS), without(SYMBOLS), len(lines) - len(set(lines)), repeated,
            len(lines), without(string.ascii_uppercase.encode()), without(b"!"))


def measures(text: Column) -> Column:
    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=MEASURES)

    return measured(text)


# What each rule looks at, as SQL over the measures, and by how much it must exceed the
# usual value to be odd in prose: a symbol in ten words of five letters, three lines in
# ten repeated, words of ten letters instead of five.
RULES = {
    "symbols": ("n_symbols / greatest(1, word_chars)", 0.02),
    "repeated_words": ("n_repeat_words / greatest(1, n_words)", 0.3),
    "repeated_lines": ("n_dup_lines / greatest(1, n_lines)", 0.3),
    "capitals": ("n_capitals / greatest(1, word_chars)", 0.1),
    "exclamations": ("n_bangs / greatest(1, n_words)", 0.1),
    "long_words": ("word_chars / greatest(1, n_words)", 5.0),
}


def proves_rare(rejected: np.ndarray, total: np.ndarray, share: float, level: float) -> np.ndarray:
    """Whether so few rejections in ``total`` draws rule out a true share above ``share``.

    Exact: the chance of ``rejected`` or fewer under ``share`` is ``level`` at most.
    """
    def tail(k: int, n: int) -> float:
        i = np.arange(k + 1)
        steps = np.log((n - i[:-1]) / (i[:-1] + 1)) + math.log(share / (1 - share))
        logs = np.concatenate([[0.0], np.cumsum(steps)]) + n * math.log1p(-share)
        return float(np.exp(logs).sum())

    return np.array([k < n and k <= share * n and tail(int(k), int(n)) <= level for k, n in zip(rejected, total)], bool)


def usual_values(unlabelled: DataFrame) -> DataFrame:
    """``(stratum, usual)``: per rule the lower quartile, which holds for prose while under three quarters are junk."""
    return unlabelled.groupBy("stratum").agg(F.struct(*[
        F.percentile_approx(F.expr(value).cast("double"), 0.25).alias(name) for name, (value, _) in RULES.items()]).alias("usual"))


def excess(name: str) -> Column:
    """How far a document is above the usual value of a rule, in units of what is odd or of the usual value if that is more."""
    value, odd = RULES[name]
    usual = F.coalesce(F.col("usual")[name], F.lit(0.0))
    return (F.expr(value) - usual) / F.greatest(F.lit(odd), usual)


def safe_cutoffs(good: DataFrame, max_rejected: float, level: float) -> DataFrame:
    """``(stratum, cutoff)`` for every stratum with a proven cutoff; ``good``: ``stratum`` and ``excess``.

    Going from the laxest cutoff to tighter ones, the first that is not proven
    ends the search, which needs no correction for the number of cutoffs. Strata
    too small to prove anything are not tested and take no part of ``level``.
    """
    step = F.ceil(F.least(F.greatest("excess", F.lit(0.0)), F.lit(float(FARTHEST))) * GRID).alias("step")
    counts = cut_lineage(good.groupBy("stratum", step).count(), "rule-counts")
    fewest = math.log(level) / math.log1p(-max_rejected)
    strata = max(1, counts.groupBy("stratum").agg(F.sum("count").alias("n")).where(F.col("n") >= fewest).count())
    group = Window.partitionBy("stratum")
    above = F.sum("count").over(group.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1))

    @F.pandas_udf("boolean")
    def proven(rejected: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(proves_rare(rejected.to_numpy(), total.to_numpy(), max_rejected, level / strata))

    return (counts.withColumns({"above": F.coalesce(above, F.lit(0)), "total": F.sum("count").over(group)})
            .where((F.col("total") >= fewest) & proven("above", "total"))
            .groupBy("stratum").agg((F.min("step") / GRID).alias("cutoff")))


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_rejected: float = 0.02,
                level: float = 0.05, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``rejected_by``, ``has_cutoffs`` and ``kept`` for every row of ``docs``.

    Words are runs without ASCII white space. A text fails the base test with
    under 50 words or if over half of them repeat three-word windows. Others
    stay unless a rule rejects them. ``labels`` (``doc_id``, ``quality``) names
    good documents with quality 1; those that pass the base test are the
    holdout, and unlabelled documents tell what is usual in a stratum. A stratum
    with too few good ones (under 149 if it is the only one, 217 with four) has
    no cutoffs and rejects nothing, which ``has_cutoffs`` tells. With confidence
    ``1 - level`` all rules together reject a share of ``max_rejected`` of good
    documents at most, in every stratum. Null texts have no words; a null
    stratum is one of its own; repeated rows stay.
    """
    measured = cut_lineage(
        docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                    measures(F.col(text)).alias("m")).select("doc_id", "stratum", "m.*")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))),
        "measures")
    good = labels.where("quality = 1").select("doc_id").distinct()
    passed = measured.where("not base_failed")
    usual = cut_lineage(usual_values(passed.join(labels.where("quality is not null"), "doc_id", "left_anti")), "usual-values")
    farthest = F.greatest(*[excess(name) for name in RULES]).alias("excess")
    holdout = passed.join(good, "doc_id", "left_semi").join(usual, "stratum", "left").select("stratum", farthest)
    limits = cut_lineage(usual.join(safe_cutoffs(holdout, max_rejected, level), "stratum", "full"), "cutoffs")
    broken = F.array_compact(F.array(*[F.when(excess(name) > F.col("cutoff"), F.lit(name)) for name in RULES]))
    return (measured.join(limits, "stratum", "left")
            .withColumns({"rejected_by": broken, "has_cutoffs": F.col("cutoff").isNotNull()})
            .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
            .select("doc_id", *MEASURES, "base_failed", "rejected_by", "has_cutoffs", "kept"))
