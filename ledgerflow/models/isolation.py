"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Training uses a bounded sample by design: each of the 100 trees is grown on
256 rows. The rows come from a seeded hash of the invoice id, so the sample
does not depend on partitioning: a first hash keeps a uniform subset of about
twice the rows all trees need, and a second hash per tree picks that tree's
256 rows from the subset. Trees are grown in parallel, one task per tree
(grouped ``applyInPandas``); only the forest (trees x nodes, bounded by
the settings) reaches the driver. Scoring runs over every row with the forest
broadcast to ``mapInPandas`` tasks, and the flag cut-off is the 5th
percentile of the training scores, taken with ``percentile_approx`` over the
whole table.

Score: -2^(-E[h(x)] / c(psi)), lower is stranger, where h is the path length
(plus c(size) at an unsplit leaf) and c(n) = 2 H(n-1) - 2 (n-1) / n.
"""

from __future__ import annotations

import sys

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python tasks; shipping them by value
# means executors need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649015329


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 100
    sample_rows: int = 256
    contamination: float = 0.05
    seed: int = 42


def average_path(n: np.ndarray | float) -> np.ndarray:
    """c(n): average path length of an unsuccessful search in a binary tree of n rows."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


TREE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("feature", T.ArrayType(T.IntegerType())),
        T.StructField("threshold", T.ArrayType(T.DoubleType())),
        T.StructField("left", T.ArrayType(T.IntegerType())),
        T.StructField("right", T.ArrayType(T.IntegerType())),
        T.StructField("size", T.ArrayType(T.IntegerType())),
    ]
)


def grow_tree(x: np.ndarray, rng: np.random.Generator, height_limit: int):
    """One isolation tree as node arrays; a leaf has feature -1."""
    feature, threshold, left, right, size = [], [], [], [], []

    def node(rows: np.ndarray, depth: int) -> int:
        i = len(feature)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(rows))
        if depth >= height_limit or len(rows) <= 1:
            return i
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if len(usable) == 0:
            return i
        f = int(rng.choice(usable))
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < thr
        feature[i], threshold[i] = f, thr
        left[i] = node(rows[go_left], depth + 1)
        right[i] = node(rows[~go_left], depth + 1)
        return i

    node(np.arange(len(x)), 0)
    return feature, threshold, left, right, size


def _sample_for_trees(rows: DataFrame, key: str, s: ForestSettings) -> DataFrame:
    total = rows.count()
    keep = min(1.0, 2.0 * s.trees * s.sample_rows / max(total, 1))
    unit = (F.xxhash64(F.col(key), F.lit(s.seed)).cast("double") / F.lit(2.0**64)) + F.lit(0.5)
    subset = rows.filter(unit < keep)
    # Each tree draws its rows from the subset by a second hash; a loose
    # pre-filter (three times the rows a tree needs) bounds every window.
    per_tree_keep = min(1.0, 3.0 * s.sample_rows / max(keep * total, 1.0))
    tree_unit = (F.xxhash64(F.col(key), F.lit(s.seed), F.col("tree")).cast("double") / F.lit(2.0**64)) + F.lit(0.5)
    per_tree = subset.select("*", F.explode(F.sequence(F.lit(0), F.lit(s.trees - 1))).alias("tree")).filter(
        tree_unit < per_tree_keep
    )
    # One layout by tree serves both the ranking window and the grouped fit;
    # the sample is bounded, so the partition count follows the trees and cores.
    parallel = max(1, min(s.trees, 2 * rows.sparkSession.sparkContext.defaultParallelism))
    per_tree = per_tree.repartition(parallel, "tree")
    ranked = per_tree.withColumn(
        "_r",
        F.row_number().over(Window.partitionBy("tree").orderBy(F.xxhash64(F.col(key), F.lit(s.seed), F.col("tree")), F.col(key))),
    )
    return ranked.filter(F.col("_r") <= s.sample_rows).drop("_r")


def fit_forest(rows: DataFrame, features: list[str], key: str = "invoice_id", settings: ForestSettings = ForestSettings()) -> list[dict]:
    """Grow the forest on a seeded sample; returns the trees as node arrays."""
    sample = _sample_for_trees(rows.select(key, *features), key, settings)
    height = int(np.ceil(np.log2(max(settings.sample_rows, 2))))
    seed = settings.seed

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree"].iloc[0])
        x = pdf.sort_values(key)[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree_id])
        f, t, lft, rgt, sz = grow_tree(x, rng, height)
        return pd.DataFrame([{"tree": tree_id, "feature": f, "threshold": t, "left": lft, "right": rgt, "size": sz}])

    trees = sample.groupBy("tree").applyInPandas(grow, TREE_SCHEMA).collect()
    return sorted(
        (
            {
                "tree": r["tree"],
                "feature": np.array(r["feature"], dtype=np.int64),
                "threshold": np.array(r["threshold"], dtype=float),
                "left": np.array(r["left"], dtype=np.int64),
                "right": np.array(r["right"], dtype=np.int64),
                "size": np.array(r["size"], dtype=float),
            }
            for r in trees
        ),
        key=lambda t: t["tree"],
    )


def _node_depths(tree: dict) -> np.ndarray:
    depth, level, below = np.zeros(len(tree["feature"])), np.array([0]), 0
    while len(level):
        depth[level] = below
        level = level[tree["feature"][level] >= 0]
        level, below = np.concatenate([tree["left"][level], tree["right"][level]]), below + 1
    return depth


def path_lengths(x: np.ndarray, forest: list[dict]) -> np.ndarray:
    """Mean adjusted path length of each row over the forest."""
    total = np.zeros(len(x))
    values, first = np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
    for tree in forest:
        leaf, nodes, depth = tree["feature"] < 0, np.arange(len(tree["feature"])), _node_depths(tree)
        feature = np.where(leaf, 0, tree["feature"])
        # Where a row goes from a node, right and left; at a leaf it stays.
        following = np.stack([np.where(leaf, nodes, tree[side]) for side in ("right", "left")], axis=1).ravel()
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(int(depth.max())):
            node = following[2 * node + (values[first + feature[node]] < tree["threshold"][node])]
        total += (depth + average_path(tree["size"]))[node]
    return total / max(len(forest), 1)


def anomaly_scores(
    rows: DataFrame,
    forest: list[dict],
    features: list[str],
    key: str = "invoice_id",
    sample_rows: int = 256,
    keep_features: bool = False,
) -> DataFrame:
    """Score every row: -2^(-E[h]/c(psi)), lower is stranger.

    With ``keep_features`` the feature columns pass through, so callers need
    no join back to the scored rows.
    """
    shared = rows.sparkSession.sparkContext.broadcast(forest)
    norm = float(average_path(np.array([sample_rows]))[0])
    kept = [rows.schema[c] for c in features] if keep_features else []
    schema = T.StructType([rows.schema[key], *kept, T.StructField("score", T.DoubleType())])

    def score(batches):
        trees = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[features].to_numpy(dtype=float)
            out = pdf[[key, *features]] if keep_features else pdf[[key]]
            out = out.assign(score=-np.power(2.0, -path_lengths(x, trees) / norm))
            yield out

    return rows.select(key, *features).mapInPandas(score, schema)


def save_forest(spark, forest: list[dict], path: str) -> None:
    rows = [
        (int(t["tree"]), t["feature"].tolist(), t["threshold"].tolist(), t["left"].tolist(), t["right"].tolist(), t["size"].astype(int).tolist())
        for t in forest
    ]
    spark.createDataFrame(rows, TREE_SCHEMA).write.parquet(path)


def load_forest(spark, path: str) -> list[dict]:
    out = []
    for r in spark.read.parquet(path).collect():
        out.append(
            {
                "tree": r["tree"],
                "feature": np.array(r["feature"], dtype=np.int64),
                "threshold": np.array(r["threshold"], dtype=float),
                "left": np.array(r["left"], dtype=np.int64),
                "right": np.array(r["right"], dtype=np.int64),
                "size": np.array(r["size"], dtype=float),
            }
        )
    return sorted(out, key=lambda t: t["tree"])


def cutoff(scores: DataFrame, contamination: float = 0.05) -> float:
    """Score below which a row is flagged: the contamination percentile of scores."""
    return float(scores.agg(F.percentile_approx("score", contamination, 100_000)).first()[0])
