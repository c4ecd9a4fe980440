"""Text quality score from a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one for each feature and one for each of
a few feature pairs. Training visits the features in turn, and each visit fits
a shallow tree on that feature's bins to what the tables so far get wrong and
adds a small part of it. A score is then a handful of table lookups, and every
table can be read as the effect of its feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words",
    "mean_word_bytes",
    "distinct_words",
    "distinct_lines",
    "upper_case",
    "digits",
    "sentence_marks",
    "markup_and_signs",
    "other_marks",
    "beyond_ascii",
)


def text_features(texts: Iterator[str | None]) -> np.ndarray:
    """One row of :data:`FEATURES` for each whole text; a null text counts as empty."""
    rows, histograms = [], []
    for text in texts:
        text = text or ""
        words, lines = text.split(), text.split("\n")
        data = np.frombuffer(text.encode(), np.uint8)
        histograms.append(np.bincount(data, minlength=256))
        n = max(1, len(words))
        rows.append((np.log1p(len(words)), len(data) / n, len(set(words)) / n, len(set(lines)) / len(lines)))
    counts = np.array(histograms, np.float64).reshape(-1, 256)
    total = np.maximum(counts.sum(axis=1), 1)

    def share(characters: str) -> np.ndarray:
        return counts[:, list(characters.encode())].sum(axis=1) / total

    signs = "#*$%&|<>{}[]\\^~_=+@/"
    marks = "!\"'();:-?`"
    return np.column_stack(
        [
            np.array(rows, np.float64).reshape(-1, 4),
            share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
            share("0123456789"),
            share(".,"),
            share(signs),
            share(marks),
            counts[:, 128:].sum(axis=1) / total,
        ]
    )


@dataclass(frozen=True)
class Settings:
    bins: int = 32
    rounds: int = 200
    pairs: int = 5
    pair_rounds: int = 60
    rate: float = 0.1
    #: Added to a leaf's weight, so that leaves of few rows say little.
    shrinkage: float = 5.0
    #: Labelled rows that training reads at most, drawn by a hash of their key.
    max_rows: int = 50_000


def _gain(g: np.ndarray, h: np.ndarray, shrinkage: float) -> np.ndarray:
    return g * g / (h + shrinkage)


def _split(g: np.ndarray, h: np.ndarray, shrinkage: float) -> tuple[int, float]:
    """The best cut of a row of bins, and what it gains."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h, shrinkage) + _gain(g.sum() - left_g, h.sum() - left_h, shrinkage)
    at = int(np.argmax(gains))
    return at + 1, float(gains[at] - _gain(g.sum(), h.sum(), shrinkage))


def _leaf(g: np.ndarray, h: np.ndarray, shrinkage: float) -> float:
    return float(g.sum() / (h.sum() + shrinkage))


def _tree(g: np.ndarray, h: np.ndarray, shrinkage: float) -> np.ndarray:
    """A tree of depth two over the bins of one feature, as its value in each bin."""
    values = np.zeros(len(g))
    cut, _ = _split(g, h, shrinkage)
    for start, end in ((0, cut), (cut, len(g))):
        inner = end
        if end - start > 1:
            at, gain = _split(g[start:end], h[start:end], shrinkage)
            inner = start + at if gain > 0 else end
        for a, b in ((start, inner), (inner, end)):
            if b > a:
                values[a:b] = _leaf(g[a:b], h[a:b], shrinkage)
    return values


def _pair_tree(g: np.ndarray, h: np.ndarray, shrinkage: float) -> tuple[np.ndarray, float]:
    """A tree over a grid of bins with one cut for each feature, as its value in each cell; and its gain."""

    def quarters(cells: np.ndarray) -> list[np.ndarray]:
        """Sums of the four parts, for every pair of cuts."""
        sums = cells.cumsum(axis=0).cumsum(axis=1)
        both, rows, columns = sums[:-1, :-1], sums[:-1, -1:], sums[-1:, :-1]
        return [both, rows - both, columns - both, sums[-1, -1] - rows - columns + both]

    parts_g, parts_h = quarters(g), quarters(h)
    gains = sum(_gain(a, b, shrinkage) for a, b in zip(parts_g, parts_h, strict=True))
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    leaves = [a[i, j] / (b[i, j] + shrinkage) for a, b in zip(parts_g, parts_h, strict=True)]
    values = np.empty_like(g)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = leaves
    return values, float(gains[i, j])


@dataclass
class AdditiveModel:
    """Bin edges by feature, and the tables that scores are summed from."""

    edges: list[np.ndarray]
    base: float
    single: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)])

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = self.base + self.single[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of the label 1."""
        return 1 / (1 + np.exp(-self.margin(self.bins(features))))


def fit(features: np.ndarray, labels: np.ndarray, settings: Settings = Settings()) -> AdditiveModel:
    """Train on rows of features and labels 0 or 1.

    Without rows every score is 0.5, and with one label alone scores follow
    its share.
    """
    s, n_features = settings, features.shape[1]
    quantiles = np.linspace(0, 1, s.bins + 1)[1:-1]
    edges = [np.unique(np.quantile(features[:, i], quantiles)) if len(features) else np.array([]) for i in range(n_features)]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((n_features, s.bins)), {})
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    margin = model.margin(bins)

    def gradients(cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return np.bincount(cell, labels - p, cells), np.bincount(cell, p * (1 - p), cells)

    for _ in range(s.rounds):
        for i in range(n_features):
            step = s.rate * _tree(*gradients(bins[:, i], s.bins), s.shrinkage)
            model.single[i] += step
            margin += step[bins[:, i]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        g, h = gradients(bins[:, i] * s.bins + bins[:, j], s.bins**2)
        return g.reshape(s.bins, -1), h.reshape(s.bins, -1)

    gains = {pair: _pair_tree(*grid(*pair), s.shrinkage)[1] for pair in combinations(range(n_features), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[: s.pairs]
    model.pairs = {pair: np.zeros((s.bins, s.bins)) for pair in chosen}
    for _ in range(s.pair_rounds):
        for i, j in chosen:
            step = s.rate * _pair_tree(*grid(i, j), s.shrinkage)[0]
            model.pairs[i, j] += step
            margin += step[bins[:, i], bins[:, j]]
    return model


def features_column(text: Column | str) -> Column:
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(text_features(texts)), dtype=object)

    compute.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(compute, "array<double>")(text)


def sampled(labels: DataFrame, key: str, label: str, settings: Settings = Settings()) -> DataFrame:
    """At most about ``settings.max_rows`` labelled rows, drawn by a hash of the key."""
    rows = labels.filter(F.col(label).isNotNull())
    share = settings.max_rows / max(1, rows.count())
    return rows if share >= 1 else rows.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", settings: Settings = Settings()) -> AdditiveModel:
    """Fit the model on the texts that ``labels`` has a label for.

    The rows to learn from are drawn before any text is read; see :func:`sampled`.
    """
    marks = sampled(labels, key, label, settings).select(F.col(key).alias("key"), F.col(label).alias("label"))
    # Bounded by the size of the sample.
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(marks), "key")
    # The key alone orders the rows, so that every run trains on the same sequence.
    found = texts.select("key", "label", features_column("text").alias("features")).toPandas().sort_values("key")
    x = np.array(found["features"].tolist(), np.float64).reshape(-1, len(FEATURES))
    return fit(x, found["label"].to_numpy(np.float64), settings)


def score_column(df: DataFrame, model: AdditiveModel, text: Column | str = "text") -> Column:
    """Score of every whole text from 0 to 1; null and empty texts get that of an empty text."""
    shared = df.sparkSession.sparkContext.broadcast((model.edges, model.base, model.single, model.pairs))

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables = AdditiveModel(*shared.value)
        for texts in batches:
            yield pd.Series(tables.score(text_features(texts)))

    compute.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(compute, "double")(text)
