"""Hard negatives by a multiway hyperplane tree with distance ranges, in the manner of GNAT.

Every node has a few split points, and each vector goes to the nearest of them. For
each subtree a table keeps the lowest and the highest distance of its vectors to
every split point of the node. A search that wants scores in a window knows by the
triangle inequality between which bounds the scores of a subtree lie, and leaves it
out if they miss the window. The leaves that remain are searched exactly.

The split points come from a bounded sample; the ranges and the leaves hold every
vector. Large leaves are cut into blocks, so that no task has more than one block
in memory, and the anchors stream past the blocks they have to visit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.runtime import cut_lineage

# Split points of a node; the tree has two levels of nodes above its leaves.
FANOUT = 8
SAMPLE = 4096
BLOCK_ROWS = 1 << 14
# Scores that a task holds at once.
CELLS = 1 << 20


def matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """The vectors as rows of ``size`` numbers, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` to every row of ``b``."""
    return np.sqrt(np.maximum(0, (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T))


def far_apart(sample: np.ndarray) -> np.ndarray:
    """``FANOUT`` rows, each as far as possible from those before it; few rows repeat."""
    if not len(sample):
        return np.zeros((FANOUT, sample.shape[1]))
    chosen, near = [0], distances(sample, sample[:1])[:, 0]
    while len(chosen) < FANOUT:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


class HyperplaneTree:
    """Split points of all nodes, and for each leaf its ranges of distances and squared lengths, and its blocks."""

    def __init__(self, sample: np.ndarray):
        self.top = far_apart(sample)
        nearest = distances(sample, self.top).argmin(axis=1) if len(sample) else np.empty(0, int)
        self.below = np.stack([far_apart(sample[nearest == i]) for i in range(FANOUT)])

    def route(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each row, and its distances to the split points of the two nodes it passes."""
        first = distances(rows, self.top)
        node = first.argmin(axis=1)
        second = np.empty_like(first)
        for i in np.unique(node):
            second[node == i] = distances(rows[node == i], self.below[i])
        return node * FANOUT + second.argmin(axis=1), np.hstack([first, second])

    def measure(self, leaves: pd.DataFrame) -> None:
        """Take in ``leaf, n, low, high, short, long``: size, ranges to both nodes' split points, range of squared lengths."""
        self.leaf = leaves["leaf"].to_numpy(int)
        self.low, self.high = (np.array(leaves[c].tolist()).reshape(-1, 2, FANOUT) for c in ("low", "high"))
        self.short, self.long = leaves["short"].to_numpy(), leaves["long"].to_numpy()
        self.blocks = -(-leaves["n"].to_numpy(int) // BLOCK_ROWS)
        self.first_block = np.cumsum(self.blocks) - self.blocks

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that each anchor can have in each leaf."""
        least = np.zeros((len(anchors), len(self.leaf)))
        most = np.full_like(least, np.inf)
        for level, points in enumerate((self.top[None].repeat(len(self.leaf), 0), self.below[self.leaf // FANOUT])):
            for k in range(FANOUT):
                away, low, high = distances(anchors, points[:, k]), self.low[:, level, k], self.high[:, level, k]
                least = np.maximum(least, np.maximum(away - high, low - away))
                most = np.minimum(most, away + high)
        own = (anchors * anchors).sum(axis=1)[:, None]
        # One more than rounding can cost.
        return (own + self.short - most ** 2) / 2 - 1, (own + self.long - least ** 2) / 2 + 1

    def visits(self, anchors: np.ndarray, low: list[np.ndarray], high: list[np.ndarray]) -> list[list[int]]:
        """The blocks that may hold a score within one of each anchor's windows."""
        least, most = self.bounds(anchors)
        out = []
        for a, b, floor, ceiling in zip(least, most, low, high):
            open_leaves = np.flatnonzero(((b >= np.asarray(floor)[:, None]) & (a <= np.asarray(ceiling)[:, None])).any(axis=0))
            out.append([int(self.first_block[i] + j) for i in open_leaves for j in range(self.blocks[i])])
        return out


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of the ``k`` highest allowed scores of every row; the first of equal ones wins."""
    left, rows = np.where(allowed, scores, -np.inf), np.arange(len(scores))
    found = []
    for _ in range(min(k, scores.shape[1])):
        column = left.argmax(axis=1)
        score = left[rows, column]
        some = score > -np.inf
        found.append((rows[some], column[some], score[some]))
        left[rows, column] = -np.inf
    return tuple(np.concatenate(part) for part in zip(*found))


def meet(rows: DataFrame, visitors: DataFrame, size: int, schema: str, found: Callable[..., pd.DataFrame]) -> DataFrame:
    """What ``found(ids, labels, scores, visitors)`` gives for each block of ``rows`` and the visitors that come to it.

    ``visitors`` has the columns of ``rows`` and some more. A block's rows arrive first, in order of their ids.
    """
    both = (rows.withColumn("visits", F.lit(False)).unionByName(visitors.withColumn("visits", F.lit(True)), allowMissingColumns=True)
            .repartition("block").sortWithinPartitions("block", "visits", "id"))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, parts, whole = None, [], None
        for batch in batches:
            for (number, visits), part in batch.groupby(["block", "visits"], sort=True):
                if number != block:
                    block, parts, whole = number, [], None
                if not visits:
                    parts.append((part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], size)))
                    continue
                whole = whole or tuple(np.concatenate(column) for column in zip(*parts))
                ids, labels, held = whole
                step = max(1, CELLS // len(ids))
                for at in range(0, len(part), step):
                    some = part.iloc[at:at + step]
                    yield found(ids, labels, matrix(some["vector"], size) @ held.T, some)

    return both.mapInPandas(searched, schema)


def top(found: DataFrame, group: list[str], score: str, of: str, k: int) -> DataFrame:
    """The ``k`` rows of each group with the highest score, ties by smaller id, and their ``rank`` from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), of)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def plant_tree(rows: DataFrame, size: int, total: int) -> tuple[HyperplaneTree, DataFrame]:
    """A tree fitted on about ``SAMPLE`` rows, and ``rows`` with the ``block`` they lie in."""
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < int(1_000_003 * min(1.0, SAMPLE / max(1, total))) + 1
    sample = rows.where(chosen).select("id", "vector").toPandas().sort_values("id")
    tree = HyperplaneTree(matrix(sample["vector"], size))

    @F.pandas_udf("leaf int, away array<double>, length double")
    def routed(vectors: pd.Series) -> pd.DataFrame:
        held = matrix(vectors, size)
        leaf, away = tree.route(held)
        return pd.DataFrame({"leaf": leaf, "away": list(away), "length": (held * held).sum(axis=1)})

    placed = cut_lineage(rows.withColumn("r", routed("vector")).select("id", "label", "vector", "r.*"), "tree-rows")
    ends = lambda end: F.array(*[end(F.col("away")[k]) for k in range(2 * FANOUT)])
    # One row per leaf, of which there are at most the square of ``FANOUT``.
    tree.measure(placed.groupBy("leaf").agg(F.count("*").alias("n"), ends(F.min).alias("low"), ends(F.max).alias("high"),
                                            F.min("length").alias("short"), F.max("length").alias("long")).toPandas())
    by_leaf = lambda values: F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(tree.leaf, values) for x in pair]), F.col("leaf"))
    if not len(tree.leaf):
        return tree, placed.select("id", "label", "vector", F.lit(0).alias("block"))
    # A leaf's blocks share its ranges; equal vectors spread over them by their ids.
    block = by_leaf(tree.first_block) + F.pmod(F.xxhash64("id"), by_leaf(tree.blocks)).cast("int")
    return tree, placed.select("id", "label", "vector", block.alias("block"))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                        scale: float = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``anchors`` chooses.

    Scores are inner products of vectors whose components are ``floor(scale x)``;
    higher ones come first, ties by smaller id. An anchor's positives are its
    first rows of the same label. For each, the first rows of other labels follow
    whose score is ``low`` to ``high`` percent of the positive's.

    Rows with a null id, label or vector, or with a null or non-finite component
    take no part. Shorter vectors are filled up with zeros. Of rows with one id
    that with the smallest label and vector counts. Other columns are not read.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    floor = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & sound).select(
        F.col(vec_id).cast("long").alias("id"), anchors.alias("anchor"), F.col(label).alias("label"), floor.alias("vector"))
    rows = cut_lineage(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*"), "vectors")
    total, size = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    tree, placed = plant_tree(rows.drop("anchor"), size, total)
    placed = cut_lineage(placed.join(rows.where("anchor").select("id", F.lit(True).alias("anchor")), "id", "left"), "tree-blocks")
    held, asking = placed.drop("anchor"), placed.where("anchor").drop("anchor")

    @F.pandas_udf("array<int>")
    def visits(vectors: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
        return pd.Series(tree.visits(matrix(vectors, size), low.tolist(), high.tolist()), dtype=object)

    def positives_in(ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, some: pd.DataFrame) -> pd.DataFrame:
        own = some["id"].to_numpy()
        row, column, score = best(scores, (labels == some["label"].to_numpy()[:, None]) & (ids != own[:, None]), positives)
        return pd.DataFrame({"anchor_id": own[row], "positive_id": ids[column], "positive_score": score})

    def negatives_in(ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, some: pd.DataFrame) -> pd.DataFrame:
        own, other, out = some["id"].to_numpy(), labels != some["label"].to_numpy()[:, None], []
        for k in range(positives):
            wanted = np.array([p[k]["positive_score"] if k < len(p) else np.nan for p in some["positives"]])
            row, column, score = best(scores, other & (100 * scores >= low * wanted[:, None]) & (100 * scores <= high * wanted[:, None]), negatives)
            found = [some["positives"].iat[i][k]["positive_id"] for i in row]
            out.append(pd.DataFrame({"anchor_id": own[row], "positive_id": found, "positive_score": wanted[row],
                                     "negative_id": ids[column], "negative_score": score}))
        return pd.concat(out)

    pair = "anchor_id long, positive_id long, positive_score double"
    # An anchor's own block tells what its last positive scores at least; only leaves that may have more are searched.
    near = top(meet(held, asking, size, pair, positives_in), ["anchor_id"], "positive_score", "positive_id", positives)
    near = cut_lineage(near.drop("rank"), "near-positives")
    reach = near.groupBy(F.col("anchor_id").alias("id")).agg(F.count("*").alias("n"), F.min("positive_score").alias("least"))
    least = F.array(F.when(F.col("n") >= positives, F.col("least")).otherwise(float("-inf")))
    further = (asking.join(reach, "id", "left").withColumn("all", visits("vector", least, F.array(F.lit(float("inf")))))
               .select("id", "label", "vector", F.explode(F.array_remove("all", F.col("block"))).alias("block")))
    nearest = top(near.union(meet(held, further, size, pair, positives_in)), ["anchor_id"], "positive_score", "positive_id", positives)
    wanted = nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    share = lambda percent: F.transform("positives", lambda p: p["positive_score"] * percent / 100)
    windows = (cut_lineage(asking.drop("block").join(wanted, "id"), "windows")
               .withColumn("block", F.explode(visits("vector", share(low), share(high)))))
    found = meet(held, windows, size, f"{pair}, negative_id long, negative_score double", negatives_in)
    return top(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long").alias("positive_score"),
        F.col("negative_score").cast("long").alias("negative_score"))
