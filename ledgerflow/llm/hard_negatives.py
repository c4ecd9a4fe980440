"""Hard negatives for contrastive training, mined from one sorted stream of scores.

Every scored pair becomes a key (anchor, descending score, id). Spark shuffles
the keys by anchor and sorts them within partitions, so a task reads each
anchor's rows from the highest score down. The first rows of the anchor's own
label are its positives. Each opens a window of scores, and rows of other
labels that fall into an open window are its negatives. The stream holds a few
rows of state for one anchor at a time, however many rows an anchor has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .vectors import as_exact, in_cells, one_of_each, usable, whole_numbers, width_of

#: Scores computed at once in a cell.
SCORES = 8_000_000
#: A negative's score as a percentage of its positive's, lowest and highest.
WINDOW = (50, 95)


def reachable(scores: np.ndarray, same: np.ndarray, other: np.ndarray, positives: int) -> np.ndarray:
    """Which pairs of a cell can still matter once all cells are known.

    An anchor's positives are its best rows of the same label, so only the
    best ``positives`` of a cell can be among them, and none of them scores
    below the last of these. That bounds from below every window that a row of
    another label could fall into.
    """
    lowest = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
    own = np.where(same, scores, lowest)
    if own.shape[1] > positives:
        last = np.partition(own, -positives, axis=1)[:, -positives]
    else:
        last = np.full(len(own), lowest)
    return (same & (scores >= last[:, None])) | (other & (100 * scores >= WINDOW[0] * np.maximum(last, 0)[:, None]))


class Windows:
    """Positives and negatives of one anchor, found while its rows pass in order."""

    def __init__(self, anchor: int, positives: int, negatives: int):
        self.anchor, self.positives, self.negatives = anchor, positives, negatives
        self.open: list[tuple[int, int, list[tuple[int, int]]]] = []
        self.at_zero: list[tuple[int, int]] = []

    def read(self, ids: np.ndarray, scores: np.ndarray, same: np.ndarray) -> None:
        """The anchor's next rows."""
        for at in np.nonzero(same)[0][: self.positives - len(self.open)]:
            self.open.append((int(ids[at]), int(scores[at]), []))
        ids, scores = ids[~same], scores[~same]
        # A positive that scores 0 has the window 0 to 0, and its negatives may have passed before it.
        first = np.searchsorted(-scores, 0)
        zeros = ids[first : first + self.negatives - len(self.at_zero)]
        self.at_zero += [(int(i), 0) for i, s in zip(zeros, scores[first:]) if s == 0]
        for _, score, found in self.open:
            if score > 0 and len(found) < self.negatives:
                highest = WINDOW[1] * score // 100
                lowest = -(-WINDOW[0] * score // 100)
                at = np.searchsorted(-scores, -highest)
                for i, s in zip(ids[at : at + self.negatives - len(found)], scores[at:]):
                    if s >= lowest:
                        found.append((int(i), int(s)))

    def rows(self) -> Iterator[tuple[int, int, int, int, int, int]]:
        for positive, score, found in self.open:
            for rank, (negative, reached) in enumerate(self.at_zero if score == 0 else found, 1):
                yield self.anchor, positive, rank, negative, score, reached


def hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    scale: int = 256,
    id_col: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and positive, rows of other labels that score 50 to 95% of the positive's score.

    Returns anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. A score is the inner product of two vectors whose
    components were multiplied by ``scale`` and rounded down; higher scores
    come first, ties by smaller id. An anchor's positives are the first
    ``positives`` other rows of its label, and each gets the first
    ``negatives`` rows of its window. A positive with a score below 0 has an
    empty window. Rows with a null id, label or vector, or a component that is
    null or not finite, take no part. A shorter vector counts as if zeros
    followed. Of rows that repeat an id one counts. Scores must fit into 57 bits.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), is_anchor.alias("anchor"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable("vector"))

    def keys_of_cell(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))]
        if len(anchors) and len(rows):
            anchors, rows = one_of_each(anchors), one_of_each(rows)
            width = width_of(anchors["vector"], rows["vector"])
            asked, given = as_exact(whole_numbers(anchors["vector"], scale, width), whole_numbers(rows["vector"], scale, width))
            names, ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
            name_labels, labels = (np.asarray(t["label"].to_pylist()) for t in (anchors, rows))
            step = max(1, SCORES // len(rows))
            for at in range(0, len(anchors), step):
                part = slice(at, at + step)
                scores = asked[part] @ given.T
                same = name_labels[part, None] == labels
                anchor, row = np.nonzero(reachable(scores, same & (names[part, None] != ids), ~same, positives))
                found.append((names[part][anchor], -scores[anchor, row].astype(np.int64), ids[row], same[anchor, row]))
        return pa.table(dict(zip(("anchor_id", "below", "id", "same"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        now: Windows | None = None

        def batch(done: list[Windows]) -> pa.RecordBatch:
            columns = list(zip(*(row for windows in done for row in windows.rows()), strict=True)) or [()] * len(names)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for keys in batches:
            anchors, below, ids = (keys.column(i).to_numpy() for i in range(3))
            same = keys.column(3).to_numpy(zero_copy_only=False)
            done = []
            starts = np.append(0, np.nonzero(np.diff(anchors))[0] + 1) if len(anchors) else []
            for start, end in zip(starts, np.append(starts[1:], len(anchors)), strict=True):
                if now is None or now.anchor != anchors[start]:
                    done += [now] if now else []
                    now = Windows(int(anchors[start]), positives, negatives)
                now.read(ids[start:end], -below[start:end], same[start:end])
            yield batch(done)
        if now:
            yield batch([now])

    keys = in_cells(
        rows.filter("anchor").select("id", "label", "vector"),
        rows.select("id", "label", "vector"),
        keys_of_cell,
        "anchor_id long, below long, id long, same boolean",
    )
    ordered = keys.repartition("anchor_id").sortWithinPartitions("anchor_id", "below", "id")
    return ordered.mapInArrow(
        mine, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
