"""Tree Shapley values against brute-force enumeration on small trees."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest

from ledgerflow.models.shapley import Tree, tree_margin, tree_shap


def _expected_value(tree: Tree, x: np.ndarray, known: set[int], node: int = 0) -> float:
    if tree.left[node] < 0:
        return tree.value[node]
    f = tree.feature[node]
    left, right = tree.left[node], tree.right[node]
    if f in known:
        return _expected_value(tree, x, known, left if x[f] <= tree.threshold[node] else right)
    c = tree.cover[node]
    return (tree.cover[left] * _expected_value(tree, x, known, left) + tree.cover[right] * _expected_value(tree, x, known, right)) / c


def _brute_force(trees, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(len(others) + 1):
            for subset in combinations(others, k):
                w = factorial(k) * factorial(m - k - 1) / factorial(m)
                s = set(subset)
                gain = sum(t.weight * (_expected_value(t, x, s | {i}) - _expected_value(t, x, s)) for t in trees)
                phi[i] += w * gain
    return phi


def _random_tree(rng, m, depth, weight):
    feature, threshold, left, right, value, cover = [], [], [], [], [], []

    def grow(d, n):
        i = len(feature)
        feature.append(-1); threshold.append(0.0); left.append(-1); right.append(-1)
        value.append(float(rng.normal())); cover.append(float(n))
        if d < depth and n > 2:
            feature[i] = int(rng.integers(m))
            threshold[i] = float(rng.normal())
            nl = int(rng.integers(1, n))
            left[i] = grow(d + 1, nl)
            right[i] = grow(d + 1, n - nl)
        return i

    grow(0, 100)
    return Tree(np.array(feature), np.array(threshold), np.array(left), np.array(right), np.array(value), np.array(cover), weight)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_matches_brute_force_and_adds_up(seed):
    rng = np.random.default_rng(seed)
    m = 4
    trees = [_random_tree(rng, m, 3, w) for w in (1.0, 0.05, 0.05)]
    x = rng.normal(size=(6, m))
    phi, base = tree_shap(x, trees)
    for r in range(len(x)):
        assert phi[r] == pytest.approx(_brute_force(trees, x[r], m), abs=1e-9)
    assert base + phi.sum(axis=1) == pytest.approx(tree_margin(x, trees), abs=1e-9)


def test_unused_feature_gets_zero():
    rng = np.random.default_rng(5)
    tree = _random_tree(rng, 2, 3, 1.0)  # splits only on features 0 and 1
    x = rng.normal(size=(5, 4))
    phi, _ = tree_shap(x, [tree])
    assert np.all(phi[:, 2:] == 0)
