"""Exact path-dependent tree Shapley values for boosted trees.

The value of a feature set S for one tree is the tree's expected output when
the features in S are known and the others follow the training covers: at a
split on a known feature the row takes its branch; at a split on an unknown
one both branches are weighted by their share of the node's training rows
(Lundberg, Erion and Lee, 2018). This game is a sum over leaves. For one leaf
with value v whose path tests the distinct features F, the leaf's game is

    v * prod_{j in S & F} o_j * prod_{j in F - S} z_j

where o_j is 1 when the row follows the path at every test of feature j and
z_j is the product of the cover shares of those tests. That is a product game
on at most ``depth`` features, whose Shapley values have a closed form:

    phi_i = v (o_i - z_i) sum_k w(k, d) e_k(others),   w(k, d) = k! (d-k-1)! / d!

with e_k the coefficient of t^k in prod_{j != i} (z_j + o_j t). Summing over
leaves and weighting by tree weight gives exact values for the ensemble
margin, vectorised over a batch of rows with numpy. The forest (trees x
nodes, bounded by the model, not by the data) is broadcast to the tasks.
"""

from __future__ import annotations

import sys

from dataclasses import dataclass
from math import factorial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python tasks; shipping them by value
# means executors need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Tree:
    feature: np.ndarray  # split feature per node, -1 for a leaf
    threshold: np.ndarray  # go left when x <= threshold
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    weight: float


def load_trees(spark: SparkSession, model_path: str) -> list[Tree]:
    """Trees of a saved tree-ensemble model, from its node table (in the columns that MLlib writes)."""
    weights = {r[0]: r[2] for r in spark.read.parquet(f"{model_path}/treesMetadata").collect()}
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.get(F.col("nodeData.impurityStats"), 0).alias("cover"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    ).toPandas()
    trees = []
    for tree_id, g in nodes.groupby("treeID", sort=True):
        g = g.sort_values("id")
        size = int(g["id"].max()) + 1
        arr = {k: np.zeros(size) for k in ("threshold", "value", "cover")}
        ints = {k: np.full(size, -1, dtype=np.int64) for k in ("feature", "left", "right")}
        idx = g["id"].to_numpy()
        arr["threshold"][idx] = g["threshold"].fillna(0.0).to_numpy()
        arr["value"][idx] = g["prediction"].to_numpy()
        arr["cover"][idx] = g["cover"].to_numpy()
        for k in ("feature", "left", "right"):
            ints[k][idx] = g[k].to_numpy()
        leaf = ints["left"] < 0
        ints["feature"][leaf] = -1
        trees.append(Tree(ints["feature"], arr["threshold"], ints["left"], ints["right"], arr["value"], arr["cover"], float(weights[tree_id])))
    return trees


def _leaves(tree: Tree, columns: np.ndarray):
    """(leaf value, {feature: (cover share, which rows follow the path at every test of it)}) for each leaf."""
    stack: list[tuple[int, dict]] = [(0, {})]
    while stack:
        node, tested = stack.pop()
        if tree.left[node] < 0:
            yield tree.value[node], tested
            continue
        f, c = int(tree.feature[node]), tree.cover[node]
        goes_left = columns[f] <= tree.threshold[node]
        share, follows = tested.get(f, (1.0, True))
        for child, here in ((tree.left[node], goes_left), (tree.right[node], ~goes_left)):
            part = tree.cover[child] / c if c > 0 else 0.5
            stack.append((child, tested | {f: (share * part, here & follows)}))


def _weights(d: int) -> np.ndarray:
    return np.array([factorial(k) * factorial(d - k - 1) / factorial(d) for k in range(d)])


def _leaf_game(zero: tuple[float, ...]) -> np.ndarray:
    """Shapley values of a leaf of value 1, features x 2^d: bit j of the second index says if the row follows feature j."""
    d = len(zero)
    one = [np.arange(2**d) >> j & 1 for j in range(d)]
    w = _weights(d)
    phi = np.empty((d, 2**d))
    for i in range(d):
        coeffs = [np.ones(2**d)]
        for j in range(d):
            if j == i:
                continue
            nxt = [c * zero[j] for c in coeffs] + [np.zeros(2**d)]
            for k, c in enumerate(coeffs):
                nxt[k + 1] = nxt[k + 1] + c * one[j]
            coeffs = nxt
        phi[i] = (one[i] - zero[i]) * sum(w[k] * coeffs[k] for k in range(d))
    return phi


def tree_shap(x: np.ndarray, trees: list[Tree], games: dict[tuple, np.ndarray] | None = None) -> tuple[np.ndarray, float]:
    """Shapley values (rows x features) of the weighted tree sum, and its expected value.

    A leaf's game depends on a row only through the features whose tests it
    follows, so its values are worked out once per such set and looked up.
    Calls with the same ``games`` share them.
    """
    games = {} if games is None else games
    columns = np.ascontiguousarray(x.T)
    phi = np.zeros(columns.shape)
    base = 0.0
    for tree in trees:
        for value, tested in _leaves(tree, columns):
            scale = tree.weight * value
            zero = tuple(share for share, _ in tested.values())
            base += scale * float(np.prod(zero))
            if not tested:
                continue
            followed = np.zeros(len(x), np.intp)
            for j, (_, follows) in enumerate(tested.values()):
                followed |= follows.astype(np.intp) << j
            if zero not in games:
                games[zero] = _leaf_game(zero)
            for f, values in zip(tested, scale * games[zero], strict=True):
                phi[f] += values[followed]
    return phi.T, base


def tree_margin(x: np.ndarray, trees: list[Tree]) -> np.ndarray:
    """The weighted sum of leaf values each row reaches."""
    columns = np.ascontiguousarray(x.T)
    total = np.zeros(len(x))
    for tree in trees:
        for value, tested in _leaves(tree, columns):
            reached = np.ones(len(x), bool)
            for _, follows in tested.values():
                reached &= follows
            total += tree.weight * value * reached
    return total


def feature_contributions(
    rows: DataFrame,
    trees: list[Tree],
    feature_col: str = "features",
    key: str = "invoice_id",
    passthrough: tuple[str, ...] = (),
) -> DataFrame:
    """Per-row Shapley contributions of each feature to the ensemble margin.

    ``rows`` holds a key, an ``array<double>`` of features in model order and
    any ``passthrough`` columns. Output: the key, passthrough columns,
    ``contributions``, ``base_value`` and ``margin`` (the trees' weighted
    sum, so a boosted classifier's probability is 1 / (1 + exp(-2 margin))).
    Runs as Arrow-batched ``mapInPandas``; the trees travel once per executor
    as a broadcast variable.
    """
    # Plain arrays travel in the broadcast; the Tree wrapper is rebuilt in the task.
    shared = rows.sparkSession.sparkContext.broadcast([vars(t) for t in trees])
    schema = T.StructType(
        [rows.schema[key]]
        + [rows.schema[c] for c in passthrough]
        + [
            T.StructField("contributions", T.ArrayType(T.DoubleType())),
            T.StructField("base_value", T.DoubleType()),
            T.StructField("margin", T.DoubleType()),
        ]
    )

    def explain(batches):
        forest, games = [Tree(**t) for t in shared.value], {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf[feature_col].to_numpy()).astype(float)
            phi, base = tree_shap(x, forest, games)
            out = pdf[[key, *passthrough]].copy()
            out["contributions"] = list(phi)
            out["base_value"] = base
            out["margin"] = tree_margin(x, forest)
            yield out

    return rows.select(key, feature_col, *passthrough).mapInPandas(explain, schema)
