"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in both directions, gives every position a
probability for each language, and a document's probabilities are the means
over its positions. It is trained here, by backpropagation through time, on a
bounded sample of labelled documents; texts of any length are labelled whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.text import UPPER_TO_LOWER, text_groups

UNKNOWN = "und"
# Bytes the network reads before its state starts anew, and such stretches read at once.
STRETCH = 64
TOGETHER = 4096
# Length of the excerpts that training uses.
EXCERPT = 512


class ByteTagger:
    """Weights with a leading axis for the reading direction, and their use.

    ``table`` holds what each byte adds to the update gate, reset gate and
    candidate; ``state`` what the hidden state adds; ``out`` and ``bias`` map
    both directions' states to scores. Gates are ``(1 + tanh(x)) / 2``.
    """

    def __init__(self, labels: list[str], hidden: int, seed: int = 0):
        random = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden
        self.weights = [
            random.normal(0, 0.3, (2, 256, 3 * hidden)).astype(np.float32),
            random.normal(0, hidden ** -0.5, (2, hidden, 3 * hidden)).astype(np.float32),
            random.normal(0, 0.3, (2, hidden, len(labels))).astype(np.float32),
            np.zeros(len(labels), np.float32)]

    def read(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Label probabilities of every position; ``data`` is (position, stretch)."""
        table, state, out, bias = self.weights
        steps, n = data.shape
        h, size = np.zeros((2, n, self.hidden), np.float32), self.hidden
        scores = np.empty((steps, n, len(self.labels)), np.float32)
        scores[:] = bias
        for t in range(steps):
            seen = np.stack([table[0].take(data[t], 0), table[1].take(data[steps - 1 - t], 0)])
            past = h @ state
            gates = np.tanh(seen[..., :2 * size] + past[..., :2 * size]) * np.float32(0.5) + np.float32(0.5)
            update, reset = gates[..., :size], gates[..., size:]
            new = np.tanh(seen[..., 2 * size:] + reset * past[..., 2 * size:])
            if keep is not None:
                keep.append((h, past, update, reset, new))
            h = new + update * (h - new)
            if keep is not None:
                keep[-1] += (h,)
            said = h @ out
            scores[t] += said[0]
            scores[steps - 1 - t] += said[1]
        np.exp(scores - scores.max(axis=2, keepdims=True), out=scores)
        return scores / scores.sum(axis=2, keepdims=True)

    def gradients(self, data: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, backwards through time."""
        table, state, out, _ = self.weights
        kept: list = []
        error = self.read(data, kept)
        steps, n = data.shape
        error[:, np.arange(n), label] -= 1
        error /= steps * n
        d_table, d_state, d_out, d_bias = [np.zeros_like(w) for w in self.weights]
        d_bias += error.sum(axis=(0, 1))
        size, d_h = self.hidden, np.zeros((2, n, self.hidden), np.float32)
        added = np.empty((2, steps, n, 3 * size), np.float32)
        for t in reversed(range(steps)):
            before, past, update, reset, new, h = kept[t]
            wrong = np.stack([error[t], error[steps - 1 - t]])
            d_out += h.transpose(0, 2, 1) @ wrong
            d_h = d_h + wrong @ out.transpose(0, 2, 1)
            d_new = d_h * (1 - update) * (1 - new * new)
            d_update = d_h * (before - new) * 2 * update * (1 - update)
            d_reset = d_new * past[..., 2 * size:] * 2 * reset * (1 - reset)
            d_seen = np.concatenate([d_update, d_reset, d_new], axis=2)
            d_past = np.concatenate([d_update, d_reset, d_new * reset], axis=2)
            added[:, t] = d_seen
            d_state += before.transpose(0, 2, 1) @ d_past
            d_h = d_h * update + d_past @ state.transpose(0, 2, 1)
        for way, read in enumerate((data, data[::-1])):
            order = np.argsort(read, axis=None, kind="stable")
            seen, first = np.unique(read.ravel()[order], return_index=True)
            d_table[way][seen] = np.add.reduceat(added[way].reshape(-1, 3 * size)[order], first)
        return [d_table, d_state, d_out, d_bias]

    def train(self, texts: list[bytes], label: np.ndarray, steps: int, batch: int = 128, rate: float = 0.02) -> None:
        """Adam on random stretches, each language equally often."""
        random = np.random.default_rng(1)
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        of_label = [np.flatnonzero(label == k) for k in range(len(self.labels))]
        for step in range(1, steps + 1):
            rows = np.array([random.choice(of_label[k]) for k in np.arange(batch) % len(of_label)])
            cut = [texts[i][(at := random.integers(0, max(1, len(texts[i]) - STRETCH + 1))):at + STRETCH] for i in rows]
            data = np.frombuffer(b"".join(c.ljust(STRETCH) for c in cut), np.uint8).reshape(-1, STRETCH).T
            now = rate * (1 - step / (steps + 1))
            for w, g, m, v in zip(self.weights, self.gradients(data, label[rows]), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        # Zero bytes fill up stretches; they read as the spaces that training filled up with.
        self.weights[0][:, 0] = self.weights[0][:, 32]

    def pooled(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Mean probabilities of each text over all its bytes (no bytes: zeros)."""
        for _, part in text_groups(texts):
            encoded = [clean(t) for t in part]
            count = [-(-len(e) // STRETCH) for e in encoded]
            data = np.frombuffer(b"".join(e.ljust(n * STRETCH, b"\0") for e, n in zip(encoded, count)), np.uint8)
            data = data.reshape(-1, STRETCH)
            sums = [np.zeros((1, len(self.labels)))]
            for at in range(0, len(data), TOGETHER):
                some = np.ascontiguousarray(data[at:at + TOGETHER].T)
                sums.append(np.einsum("tnc,tn->nc", self.read(some), (some != 0).astype(np.float32)))
            total = np.concatenate(sums).cumsum(axis=0)
            end = np.cumsum([0, *count])
            yield from (total[end[1:]] - total[end[:-1]]) / np.maximum(1, [len(e) for e in encoded])[:, None]


def clean(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case; zero bytes, which only fill up, become spaces."""
    return (text or "").encode().translate(UPPER_TO_LOWER).replace(b"\0", b" ")


def train_tagger(labelled: DataFrame, docs_per_language: int = 500, hidden: int = 8, steps: int = 300) -> ByteTagger | None:
    """Fit a tagger on about ``docs_per_language`` rows of ``(doc_id, text, lang)`` per language.

    The sample is chosen by a hash of the id, and an excerpt of each chosen
    text comes to the driver. None if there is nothing to learn from.
    """
    labelled = labelled.where("lang is not null and length(text) > 0")
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, docs_per_language / n)])[F.col("lang")]
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    excerpt = F.expr(f"substring(text, 1 + place % greatest(1, length(text) - {EXCERPT}), {EXCERPT})")
    sample = (labelled.withColumn("place", place).where(F.col("place") < share * 1_000_003)
              .select("lang", excerpt.alias("text"), "doc_id").toPandas().sort_values(["doc_id", "text"]))
    labels = sorted(set(sample["lang"]))
    tagger = ByteTagger(labels, hidden)
    tagger.train([clean(t) for t in sample["text"]], np.array([labels.index(x) for x in sample["lang"]]), steps)
    return tagger


def predict(text: Column, tagger: ByteTagger | None) -> Column:
    """``struct<lang_pred, score>`` of whole texts; ``und`` and 0 for null or letterless ones."""

    @F.pandas_udf("lang_pred string, score double")
    def tagged(texts: pd.Series) -> pd.DataFrame:
        texts = list(texts)
        rows = tagger.pooled(texts) if tagger else (None for _ in texts)
        said = [(tagger.labels[p.argmax()], min(1.0, float(p.max()))) if p is not None and t and any(map(str.isalpha, t))
                else (UNKNOWN, 0.0) for t, p in zip(texts, rows)]
        return pd.DataFrame(said, columns=["lang_pred", "score"])

    # Otherwise Spark would read the texts once for a filter and once more for the result.
    return tagged.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by id, that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def identify_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", **fit) -> DataFrame:
    """``docs`` with ``held_out``, ``lang_pred`` and ``score``.

    Learns from the rows with a language that are not held out; a prediction
    uses nothing but the text. A null, empty or letterless text, and every text
    if no row can be learned from, gets ``und`` with score 0. A null id is
    never learned from and counts as not held out. Repeated rows stay; columns
    with the new names are replaced.
    """
    columns = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    tagger = train_tagger(columns.where(~held_out(F.col("doc_id"))), **fit)
    found = docs.withColumn("held_out", F.coalesce(held_out(F.col(doc_id)), F.lit(False)))
    return (found.withColumn("_said", predict(F.col(text), tagger))
            .withColumns({"lang_pred": F.col("_said.lang_pred"), "score": F.col("_said.score")}).drop("_said"))


def keep_identified(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is in some language; a row without a ``lang`` gets the predicted one.

    Null, empty and letterless texts go. If no row says its language, none can be
    predicted: all other texts stay, and their ``lang`` stays null.
    """
    columns = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    tagger = train_tagger(columns.where(~held_out(F.col("doc_id"))))
    if tagger is None:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    said = docs.withColumn("_said", predict(F.col(text), tagger)["lang_pred"]).where(F.col("_said") != UNKNOWN)
    return said.withColumn(lang, F.coalesce(F.col(lang), F.col("_said"))).drop("_said")
