"""Boosted trees against the same method written out row by row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.models import boosting


def _grown(x, gradient, depth):
    """Leaf value of every row, of the tree that lowers the squared error most at each split."""
    best = (1e-9, None)
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            gain = sum(gradient[side].sum() ** 2 / side.sum() for side in (left, ~left)) - gradient.sum() ** 2 / len(x)
            if gain > best[0] + 1e-9:
                best = gain, left
    if not depth or best[1] is None:
        return np.full(len(x), gradient.mean())
    out = np.empty(len(x))
    for side in (best[1], ~best[1]):
        out[side] = _grown(x[side], gradient[side], depth - 1)
    return out


@pytest.mark.parametrize("width", [3, 4])
def test_margins_equal_the_plain_method(spark, width):
    rng = np.random.default_rng(width)
    x = rng.integers(0, 10, (600, width)).astype(float)
    label = (x[:, 0] + x[:, 1] * x[:, 2] / 5 + rng.normal(0, 3, 600) > 10).astype(int)
    y, margin = 2.0 * label - 1, np.zeros(600)
    for number in range(boosting.RESTART + 2):  # past the point where margins are worked out anew
        gradient = 4 * y / (1 + np.exp(2 * y * margin)) if number else y
        margin = margin + (0.3 if number else 1.0) * _grown(x, gradient, 2)
    rows = spark.createDataFrame([(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))], "i int, features array<double>, label int")
    model = boosting.fit(rows, width, 3, boosting.RESTART + 2, 2, 0.3, 1.0, 1.0, 42)
    found = {r.i: r.m for r in rows.select("i", model.margin(F.col("features")).alias("m")).collect()}
    assert [found[i] for i in range(600)] == pytest.approx(margin.tolist(), abs=1e-9)


def test_cached_rows_hold_codes_label_and_margin_only():
    block = (0, 0), np.zeros((4, 10), np.uint8), np.ones(10, np.int8)
    _, *kept = boosting._advanced(block, [])
    assert sum(a.nbytes for a in kept) == 10 * (4 + 1 + 8)
