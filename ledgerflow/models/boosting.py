"""Gradient-boosted trees for a 0/1 label, grown from histograms.

The method is MLlib's: log loss of labels -1 and 1, regression trees on the
negative gradient, a first tree of full weight, and rows and features drawn
per tree and per node. What differs is the form of the data. Every feature is
cut once at quantiles, so a value is a code of one byte, and the rows stay in
the tasks as blocks of such codes with their margins. A level of a tree is one
job: the tasks add up rows and gradients by node, feature and code, and only
these sums, whose size does not depend on the rows, reach the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.util import MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shapley import Tree, load_trees, tree_margin

# Functions of this module run inside Python tasks; see models.shapley.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Codes of a feature; one more than its cut points.
BINS = 32
#: Rows of a block: its columns fit into a processor's cache.
BLOCK_ROWS = 65_536
#: Margins are worked out anew from all trees this often, which bounds what a lost block takes to restore.
RESTART = 25

#: One level of a tree: the feature and the last code that goes left, for each node.
Level = tuple[np.ndarray, np.ndarray]
#: Levels, weighted value of each place below the last one.
GrownTree = tuple[list[Level], np.ndarray]
NO_SPLIT = BINS


class BoostedTrees:
    """A fitted model: the weighted sum of its trees is the margin, and 1 / (1 + exp(-2 margin)) the probability of label 1."""

    def __init__(self, trees: list[Tree]):
        self.trees = trees

    def margin(self, features: Column | str) -> Column:
        """The margin of an ``array<double>`` of features."""
        shared = SparkSession.active().sparkContext.broadcast([vars(t) for t in self.trees])

        def score(batches):
            trees = [Tree(**t) for t in shared.value]
            for batch in batches:
                yield pd.Series(tree_margin(np.vstack(batch.to_numpy()), trees) if len(batch) else [], dtype=float)

        score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(score, "double")(features)

    def write(self) -> MLWriter:
        return _Writer(self.trees)

    @classmethod
    def load(cls, path: str) -> BoostedTrees:
        return cls(load_trees(SparkSession.active(), path))


class _Writer(MLWriter):
    """Writes the node table in the columns of MLlib's tree ensembles, which :func:`load_trees` reads."""

    def __init__(self, trees: list[Tree]):
        super().__init__()
        self.trees = trees

    def saveImpl(self, path: str) -> None:
        spark = SparkSession.active()
        nodes = [
            (i, (n, float(t.value[n]), [float(t.cover[n])], int(t.left[n]), int(t.right[n]), (int(t.feature[n]), [float(t.threshold[n])])))
            for i, t in enumerate(self.trees)
            for n in range(len(t.value))
        ]
        node = "id int, prediction double, impurityStats array<double>, leftChild int, rightChild int"
        split = "split struct<featureIndex int, leftCategoriesOrThreshold array<double>>"
        spark.createDataFrame(nodes, f"treeID int, nodeData struct<{node}, {split}>").coalesce(1).write.parquet(f"{path}/data")
        weights = [(i, "", float(t.weight)) for i, t in enumerate(self.trees)]
        spark.createDataFrame(weights, "treeID int, metadata string, weights double").coalesce(1).write.parquet(f"{path}/treesMetadata")


def cut_points(rows: DataFrame, width: int) -> list[np.ndarray]:
    """Up to 31 distinct quantiles of each feature over all rows, the smallest value among them."""
    names = [f"f{i}" for i in range(width)]
    values = rows.select(*[F.get("features", F.lit(i)).alias(n) for i, n in enumerate(names)])
    found = values.approxQuantile(names, [k / (BINS - 1) for k in range(BINS - 1)], 0.002)
    return [np.unique(q) for q in found]


def _coded(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Blocks of feature codes (feature by feature) and labels of -1 and 1."""

    def block() -> pa.RecordBatch:
        columns = [np.concatenate(codes, axis=1).tobytes()], [np.concatenate(labels).tobytes()]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["codes", "labels"])

    codes, labels = [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(cuts))
        # Features are counted in pairs, so an odd one gets a constant partner.
        part = np.zeros((len(cuts) + len(cuts) % 2, len(x)), np.uint8)
        for i, c in enumerate(cuts):
            part[i] = np.searchsorted(c, x[:, i])
        codes.append(part)
        labels.append(np.where(batch.column(1).to_numpy(zero_copy_only=False) == 1, 1, -1).astype(np.int8))
        if sum(map(len, labels)) >= BLOCK_ROWS:
            yield block()
            codes, labels = [], []
    if labels:
        yield block()


def _numbered(part: int, rows: Iterator) -> Iterator[tuple]:
    for i, row in enumerate(rows):
        labels = np.frombuffer(row.labels, np.int8)
        yield (part, i), np.frombuffer(row.codes, np.uint8).reshape(-1, len(labels)), labels


def _places(codes: np.ndarray, levels: list[Level]) -> np.ndarray:
    """The place that each row reaches below the given levels, counted from the left."""
    place = np.zeros(codes.shape[1], np.uint8)
    for features, last in levels:
        right = np.zeros(len(place), bool)
        # Plain integers: compared with numpy's, the codes would be widened to eight bytes each.
        for node, (feature, code) in enumerate(zip(features.tolist(), last.tolist(), strict=True)):
            if code < NO_SPLIT:
                right |= (place == node) & (codes[feature] > code)
        place = place * np.uint8(2) + right
    return place


def _advanced(block: tuple, trees: list[GrownTree]) -> tuple:
    """The block with the margins after these trees."""
    key, codes, labels, *before = block
    margin = before[0] if before else np.zeros(len(labels))
    for levels, values in trees:
        margin = margin + values.take(_places(codes, levels))
    return key, codes, labels, margin


def _sums(blocks: Iterator[tuple], levels: list[Level], width: int, number: int, row_sample: float, seed: int) -> Iterator[np.ndarray]:
    """Rows and gradients of a task by node of the next level of tree ``number``, feature and code.

    Gradients and the left-out rows are worked out at every level: that takes
    less time than moving them in and out of the cache.
    """
    nodes, pairs = 2 ** len(levels), width // 2
    size = (nodes + 1) * BINS * BINS
    total = np.zeros((2, pairs, size))
    for key, codes, labels, margin in blocks:
        gradient = 4.0 * labels / (1.0 + np.exp(2.0 * labels * margin)) if number else labels.astype(float)
        left_out = np.random.default_rng([seed, number, *key]).random(len(labels), np.float32) >= row_sample
        place = _places(codes, levels).astype(np.intp)
        place[left_out] = nodes
        place *= BINS * BINS
        for i in range(pairs):
            # Both features of a pair are counted at once.
            cell = place + (codes[2 * i].astype(np.uint16) * np.uint16(BINS) + codes[2 * i + 1])
            total[0, i] += np.bincount(cell, minlength=size)
            total[1, i] += np.bincount(cell, gradient, minlength=size)
    cells = total.reshape(2, pairs, nodes + 1, BINS, BINS)[:, :, :nodes]
    yield np.stack([cells.sum(axis=4), cells.sum(axis=3)], axis=2).reshape(2, width, nodes, BINS)


def _best_splits(sums: np.ndarray, allowed: np.ndarray) -> tuple[Level, np.ndarray]:
    """The split of each node that lowers the squared error most, and rows and gradients of the nodes below."""
    left = sums.cumsum(axis=3)
    whole = left[..., -1:]
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]
    gain[(left[0] == 0) | (right[0] == 0) | ~allowed[:, :, None]] = 0.0
    nodes = np.arange(sums.shape[2])
    feature, last = np.divmod(gain.transpose(1, 0, 2).reshape(len(nodes), -1).argmax(axis=1), BINS)
    split = gain[feature, nodes, last] > 1e-12 * whole[0, 0, :, 0]
    last = np.where(split, last, NO_SPLIT)
    # All rows of a node without a split go left.
    kept = left[:, feature, nodes, np.minimum(last, BINS - 1)]
    return (feature, last), np.stack([kept, whole[:, 0, :, 0] - kept], axis=2).reshape(2, -1)


def _as_tree(levels: list[Level], totals: list[np.ndarray], cuts: list[np.ndarray], weight: float) -> Tree:
    """The tree as a node table, without the places that no row can reach."""
    columns: dict[str, list] = {k: [] for k in ("feature", "threshold", "left", "right", "value", "cover")}

    def add(depth: int, node: int) -> int:
        at = len(columns["value"])
        rows, gradient = totals[depth][:, node]
        for k, v in zip(columns, (-1, 0.0, -1, -1, gradient / rows if rows else 0.0, rows), strict=True):
            columns[k].append(v)
        if depth < len(levels) and levels[depth][1][node] < NO_SPLIT:
            feature, last = (int(v[node]) for v in levels[depth])
            columns["feature"][at], columns["threshold"][at] = feature, float(cuts[feature][last])
            columns["left"][at] = add(depth + 1, 2 * node)
            columns["right"][at] = add(depth + 1, 2 * node + 1)
        return at

    add(0, 0)
    return Tree(**{k: np.array(v) for k, v in columns.items()}, weight=weight)


def _grow(
    state: RDD, width: int, depth: int, per_node: int, draw: np.random.Generator, **sampling: float
) -> tuple[list[Level], list[np.ndarray]]:
    """One tree: its levels, and rows and gradients of the nodes of each level."""
    levels: list[Level] = []
    totals: list[np.ndarray] = []
    for _ in range(depth):
        sums = np.sum(state.mapPartitions(partial(_sums, levels=levels, width=width + width % 2, **sampling)).collect(), axis=0)[:, :width]
        nodes = sums.shape[2]
        allowed = draw.random((width, nodes)).argsort(axis=0).argsort(axis=0) < per_node
        if levels:
            allowed &= np.repeat(levels[-1][1] < NO_SPLIT, 2)
        else:
            totals.append(sums[:, 0].sum(axis=2))
        level, below = _best_splits(sums, allowed)
        levels.append(level)
        totals.append(below)
    return levels, totals


def fit(
    rows: DataFrame, width: int, partitions: int, trees: int, depth: int, learning_rate: float, row_sample: float, feature_sample: float, seed: int
) -> BoostedTrees:
    """Trees fitted on ``features`` (an array of ``width`` doubles) and ``label`` (0 or 1); depth is 7 at most.

    ``rows`` are read twice, for the cut points and for the codes.
    """
    cuts = cut_points(rows, width)
    coded = rows.select("features", F.col("label").cast("int")).mapInArrow(partial(_coded, cuts=cuts), "codes binary, labels binary")
    blocks = coded.repartition(partitions).rdd.mapPartitionsWithIndex(_numbered).persist(StorageLevel.MEMORY_AND_DISK)
    draw = np.random.default_rng(seed)
    per_node = int(np.ceil(feature_sample * width))
    fitted: list[Tree] = []
    grown: list[GrownTree] = []
    state = before = None
    try:
        for number in range(trees):
            source, new = (blocks, grown) if number % RESTART == 0 else (state, grown[-1:])
            before, state = state, source.map(partial(_advanced, trees=list(new)))
            state.persist(StorageLevel.MEMORY_AND_DISK)
            levels, totals = _grow(state, width, depth, per_node, draw, number=number, row_sample=row_sample, seed=seed)
            if before is not None:
                before.unpersist()
            weight = learning_rate if number else 1.0
            fitted.append(_as_tree(levels, totals, cuts, weight))
            count, gradient = totals[-1]
            grown.append((levels, weight * gradient / np.maximum(count, 1)))
    finally:
        for cached in (before, state, blocks):
            if cached is not None:
                cached.unpersist()
    return BoostedTrees(fitted)
