"""Document quality from the text and from the record of its site, by empirical Bayes.

Two logistic classifiers judge the text, one against toxic and one against poor
ones. Labelled documents give every host, and
every path of a host, a posterior share of good documents: a path shrinks to its
host and a host to the global share, the more the fewer labels it has. Both
kinds of evidence add up on the log-odds scale.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.text import hashed_words, mix, text_groups
from loadcast.runtime import cut_lineage

BUCKETS = 1 << 20
# Bytes of the word beginnings that count as features, which inflected forms share.
STEMS = (4, 6, 8)
GOOD, TOXIC, POOR = range(3)
RIDGE = 0.5
PIECE = 1 << 20


def text_features(texts: list[str | None]) -> list[np.ndarray]:
    """Distinct feature numbers of each text.

    They stand for its words and their beginnings, what stands between words,
    which of these occur again, and how much repeats.
    """
    out: list[np.ndarray] = []
    for _, part in text_groups(texts):
        words = hashed_words(part)
        gap = np.flatnonzero(words.text[1:] == words.text[:-1])
        between = np.frombuffer(words.data, np.uint8)
        # Up to three signs behind a word, as one number.
        signs = [np.where(words.end[gap] + i < words.start[gap + 1], between[np.minimum(words.end[gap] + i, len(between) - 1)], 0)
                 for i in range(3)]
        packed = signs[0].astype(np.uint64) << np.uint64(16) | signs[1].astype(np.uint64) << np.uint64(8) | signs[2]
        numbers, owners, stem = [words.hash, mix(packed + np.uint64(1 << 40))], [words.text, words.text[gap]], np.uint64(0)
        for i in range(max(STEMS)):
            stem = mix(stem + between[np.minimum(words.start + i, len(between) - 1)] + np.uint64(i + 1))
            if i + 1 in STEMS:
                longer = words.end - words.start > i + 1
                numbers.append(stem[longer])
                owners.append(words.text[longer])
        number = np.concatenate(numbers) % np.uint64(BUCKETS)
        pairs, times = np.unique(np.concatenate(owners).astype(np.int64) << 20 | number.astype(np.int64), return_counts=True)
        again = pairs[times > 1]
        moved = mix((again & (BUCKETS - 1)).astype(np.uint64) + np.uint64(1 << 41)) % np.uint64(BUCKETS)
        pairs = np.unique(np.concatenate([pairs, again >> 20 << 20 | moved.astype(np.int64)]))
        owner = pairs >> 20
        count = np.bincount(words.text, minlength=len(part))
        distinct = np.bincount(owner, minlength=len(part))
        cuts = np.searchsorted(owner, np.arange(1, len(part)))
        for i, own in enumerate(np.split(pairs & (BUCKETS - 1), cuts)):
            band = min(9, int(10 * distinct[i] / max(1, count[i])))
            size = min(15, int(count[i]).bit_length())
            out.append(np.append(own, BUCKETS + 16 * band + size))
    return out


def evidence(row: np.ndarray, feature: np.ndarray, hit: np.ndarray, language: np.ndarray) -> np.ndarray:
    """Standard errors by which each feature's share differs between hits and others, overall or in the language where it is most."""
    size = BUCKETS + 256
    most = np.zeros(size, np.float32)
    for part in [np.ones(len(hit), bool), *(language == k for k in np.unique(language))]:
        n = np.array([max(1, (part & ~hit).sum()), max(1, (part & hit).sum())])
        seen = [np.bincount(feature[(part & (hit == g))[row]], minlength=size) for g in (False, True)]
        pooled = (seen[0] + seen[1] + 1) / (n.sum() + 2)
        clear = (seen[1] / n[1] - seen[0] / n[0]) / np.sqrt(pooled * (1 - pooled) * (1 / n).sum())
        most = np.where(np.abs(clear) > np.abs(most), clear, most).astype(np.float32)
    return most


def fit(rows: list[np.ndarray], hit: np.ndarray, language: np.ndarray, offset: np.ndarray) -> tuple[float, np.ndarray]:
    """Bias and weights of a logistic model for ``hit``, whose ridge shrinks a feature the more the weaker its evidence.

    ``offset`` holds the log-odds that sampling added to each row.
    """
    row, feature = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows]), np.concatenate(rows)
    scale = evidence(row, feature, hit, language)
    # What differs by less than chance does in most features would only cost time.
    told = np.abs(scale[feature]) > 1
    used = np.flatnonzero(np.bincount(feature[told], minlength=len(scale))).astype(np.int32)
    number = np.zeros(len(scale), np.int32)
    number[used] = np.arange(len(used))
    row, place, value = row[told], number[feature[told]], scale[feature[told]]
    del feature, told
    # A piece at a time, as each sum needs several times the memory of its rows.
    pieces = [slice(at, at + PIECE) for at in range(0, len(row), PIECE)]
    forward = lambda w: sum(np.bincount(row[k], value[k] * w[place[k]], len(rows)) for k in pieces) + w[-1]
    back = lambda e: np.append(sum(np.bincount(place[k], value[k] * e[row[k]], len(used)) for k in pieces), e.sum())
    # Newton's method; each step is solved by conjugate gradients. The last weight is the bias.
    ridge, weights = np.append(np.full(len(used), RIDGE), 1e-6), np.zeros(len(used) + 1)
    for _ in range(10):
        p = 1 / (1 + np.exp(-np.clip(forward(weights) + offset, -30, 30)))
        curve = np.maximum(p * (1 - p), 1e-6)
        left = back(hit - p) - ridge * weights
        step, way, size = np.zeros_like(weights), left, left @ left
        enough = max(1e-9, 1e-2 * size)
        for _ in range(20):
            if size <= enough:
                break
            bent = back(curve * forward(way)) + ridge * way
            length = size / (way @ bent)
            step, left = step + length * way, left - length * bent
            size, before = left @ left, size
            way = left + size / before * way
        weights += step
        if np.abs(step).max() < 0.01:
            break
    out = np.zeros(BUCKETS + 256, np.float32)
    out[used] = scale[used] * weights[:-1]
    return float(weights[-1]), out


class TextClassifier:
    """Log-odds of good texts against toxic and poor ones, each kind with a model of its own."""

    def __init__(self, rows: list[np.ndarray], kind: np.ndarray, language: np.ndarray, rate: np.ndarray):
        """``rate``: the share of its language and kind that was sampled, for each row."""
        self.models = []
        for bad in (TOXIC, POOR):
            if (kind == bad).any():
                part = np.flatnonzero((kind == bad) | (kind == GOOD))
                # Log of the sampling rate of bad texts over that of good ones, per language.
                offset = np.zeros(len(part))
                for k in np.unique(language[part]):
                    own = language[part] == k
                    rates = [rate[part][own & (kind[part] == x)] for x in (bad, GOOD)]
                    offset[own] = np.log(rates[0][0] / rates[1][0]) if all(map(len, rates)) else 0.0
                self.models.append(fit([rows[i] for i in part], kind[part] == bad, language[part], offset))

    def log_odds(self, texts: list[str | None]) -> list[float]:
        return [-float(np.logaddexp.reduce([bias + float(weights[f].sum()) for bias, weights in self.models]))
                for f in text_features(texts)]


def sampling_rates(counts: list[int], wanted: int) -> list[float]:
    """The share to take of each group, so that small ones are whole and the others equally large."""
    left, quota = wanted, 0.0
    for i, n in enumerate(sorted(counts)):
        quota = left / (len(counts) - i)
        if n > quota:
            break
        left -= n
        quota = float(n)
    return [min(1.0, quota / n) for n in counts]


def train_classifier(docs: DataFrame, kinds: DataFrame, max_docs: int = 20_000, max_features: int = 2_000) -> TextClassifier | None:
    """Fit on labelled rows of ``docs`` (``doc_id, text, language``); None unless good and other ones occur.

    ``kinds`` (``doc_id, kind``) has the labels. The sample is drawn from ids,
    languages and labels alone, about ``max_docs`` of them, and then looked up
    among the texts, which never move. A text with more than ``max_features``
    features is learned from by that many, evenly spread.
    """
    labelled = cut_lineage(docs.select("doc_id", "language").join(kinds.select("doc_id", "kind"), "doc_id"), "labelled")
    groups = labelled.groupBy("language", "kind").count().collect()
    if len({g["kind"] == GOOD for g in groups}) < 2:
        return None

    # Packed 32-bit integers, which take a tenth of the memory of a list.
    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([f[::-(-len(f) // max_features)].astype(np.int32).tobytes() for f in text_features(list(texts))], dtype=object)

    rates = docs.sparkSession.createDataFrame(
        [(g["language"], g["kind"], r) for g, r in zip(groups, sampling_rates([g["count"] for g in groups], max_docs))],
        "language string, kind int, rate double")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * F.col("rate")
    chosen = cut_lineage(labelled.join(F.broadcast(rates), ["language", "kind"]).where(part).distinct(), "sampled-labels")
    sample = (docs.select("doc_id", "language", "text").join(F.broadcast(chosen), ["doc_id", "language"])
              .select("doc_id", "language", "kind", "rate", features("text").alias("f")).toPandas().sort_values("doc_id"))
    if (sample["kind"] == GOOD).nunique() < 2:
        return None
    return TextClassifier([np.frombuffer(f, np.int32) for f in sample["f"]], sample["kind"].to_numpy(), sample["language"].to_numpy(str), sample["rate"].to_numpy())


def shrunk(groups: DataFrame, keys: list[str], prior: str, name: str) -> DataFrame:
    """Posterior share ``name`` of good documents per group, drawn to the column ``prior``.

    ``groups`` has ``n`` and ``good``. The weight of the prior, in documents,
    comes from the spread of the groups' shares beyond what chance explains.
    """
    share, p = F.col("good") / F.col("n"), F.col(prior)
    wanted = groups.where("n > 0").agg(
        F.sum(F.col("n") * (share - p) ** 2).alias("seen"), F.sum(p * (1 - p)).alias("chance"),
        F.sum((F.col("n") - 1) * p * (1 - p)).alias("whole")).first()
    between = max(1e-6, ((wanted["seen"] or 0) - (wanted["chance"] or 0)) / max(1e-9, wanted["whole"] or 0))
    weight = float(np.clip(1 / between - 1, 1, 10_000))
    return groups.select(*keys, ((F.col("good") + weight * p) / (F.col("n") + weight)).alias(name))


def site_record(labelled: DataFrame) -> DataFrame:
    """``(host, path, host_share, path_share, global_share)`` from rows of ``(host, path, good)``."""
    paths = cut_lineage(labelled.groupBy("host", "path").agg(
        F.count("good").alias("n"), F.sum(F.col("good").cast("int")).alias("good")), "site-counts")
    total = paths.agg(F.sum("n"), F.sum("good")).first()
    overall = ((total[1] or 0) + 1) / ((total[0] or 0) + 2)
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("prior", F.lit(overall))
    hosts = cut_lineage(shrunk(hosts, ["host"], "prior", "host_share"), "site-shares")
    below = paths.join(hosts, "host")
    return shrunk(below, ["host", "path", "host_share"], "host_share", "path_share").withColumn("global_share", F.lit(overall))


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def classify_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, doc_id: str = "doc_id",
                     text: str = "text", threshold: float = 0.5, max_docs: int = 20_000,
                     language: Column | None = None) -> DataFrame:
    """``doc_id``, ``text_score``, ``host_share``, ``path_share``, ``quality`` and ``kept`` per row of ``docs``.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) makes a document good if its
    quality is 1 and it is not toxic. The classifier learns from about
    ``max_docs`` labelled rows, as many of each ``language`` and kind as there
    are or fit, the site shares from all of them. ``quality``
    is the probability of a good document; ``kept`` those of ``threshold`` and
    more. Null hosts and paths count as empty ones; unseen ones get the share
    above them; null texts are judged as empty; repeated rows stay. Without
    labels of both kinds every text has the global share.
    """
    blank = F.lit("")
    good = labels.where("quality is not null").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") != 1, POOR).when(F.col("toxic") != 0, TOXIC).otherwise(GOOD)).alias("kind")
    ).withColumn("good", F.col("kind") == GOOD)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(host, blank).alias("host"), F.coalesce(path, blank).alias("path"),
                       F.coalesce(blank if language is None else language, blank).alias("language"))
    classifier = train_classifier(rows, good, max_docs)
    record = cut_lineage(site_record(rows.select("doc_id", "host", "path").join(good, "doc_id")), "site-record")
    hosts = cut_lineage(record.select("host", F.col("host_share").alias("own_share")).distinct(), "site-record")
    overall = record.select("global_share").first()
    overall = overall[0] if overall else 0.5

    @F.pandas_udf("double")
    def judged(texts: pd.Series) -> pd.Series:
        even = float(np.log(overall / (1 - overall)))
        return pd.Series(classifier.log_odds(list(texts)) if classifier else [even] * len(texts), dtype="float64")

    scored = rows.select("doc_id", "host", "path", judged("text").alias("text_score"))
    seen = (scored.join(record.drop("host_share", "global_share"), ["host", "path"], "left").join(hosts, "host", "left")
            .withColumn("host_share", F.coalesce("own_share", F.lit(overall)))
            .withColumn("path_share", F.coalesce("path_share", "host_share")))
    odds = F.col("text_score") + log_odds(F.col("path_share")) - float(np.log(overall / (1 - overall)))
    return (seen.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("kept", F.col("quality") >= threshold)
            .select("doc_id", "text_score", "host_share", "path_share", "quality", "kept"))
