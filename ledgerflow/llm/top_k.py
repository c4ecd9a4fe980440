"""Exact search for the rows with the highest inner products, pruned a block at a time.

A vector is read as a document whose terms are its dimensions, one term for
the positive side of a dimension and one for the negative. Rows are ordered so
that similar ones stand together and cut into ranges of a few dozen rows. Each
such block keeps its vectors (a forward index) and the largest value of every
term. For one query, the sum of its weights times these maxima bounds every
score in the block. A query visits its blocks from the highest bound down and
stops where the bound falls below its k-th best score so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .vectors import as_exact, in_cells, one_of_each, usable, whole_numbers, width_of

#: Rows of a block.
BLOCK = 64
#: Found scores held before all but the best k of each query are forgotten.
HELD = 2_000_000


def similar_together(rows: np.ndarray) -> np.ndarray:
    """An order of the rows in which those closest to the same example follow each other."""
    examples = rows[:: max(1, int(len(rows) ** 0.5))]
    closest = [np.argmax(rows[i : i + 8_192] @ examples.T, axis=1) for i in range(0, len(rows), 8_192)]
    return np.argsort(np.concatenate(closest), kind="stable")


class Best:
    """The k best (score, smaller id) of each query among what was added."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.score, self.id = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.held = 0
        self.least = np.full(queries, -np.inf)
        self.least_id = np.full(queries, np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each query and a column for each id; those that can't be among the best are left out."""
        least = self.least[queries, None]
        row, column = np.nonzero((scores > least) | ((scores == least) & (ids < self.least_id[queries, None])))
        self.new.append((queries[row], scores[row, column].astype(np.int64), ids[column]))
        self.held += len(row)
        if self.held > HELD:
            self.settle()

    def settle(self) -> None:
        query, score, ids = (np.concatenate(x) for x in zip((self.query, self.score, self.id), *self.new, strict=True))
        order = np.lexsort((ids, ~score, query))
        query, score, ids = query[order], score[order], ids[order]
        starts = np.searchsorted(query, query)
        kept = np.arange(len(query)) - starts < self.k
        self.query, self.score, self.id = query[kept], score[kept], ids[kept]
        last = np.arange(len(query)) - starts == self.k - 1
        self.least[query[last]], self.least_id[query[last]] = score[last], ids[last]
        self.new, self.held = [], 0


def search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the query, id and score of the ``k`` best rows of each query, its own id left out.

    Each turn of the loop takes the next blocks of every query, twice as many
    as the turn before, and scores a block for all queries that want it at once.
    """
    order = similar_together(rows)
    rows, ids = rows[order], ids[order]
    starts = np.arange(0, len(rows), BLOCK)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ high.T.astype(float) + np.minimum(queries, 0) @ low.T.astype(float)
    if rows.dtype != np.float64:  # bounds are rounded; never let that hide a row
        bounds += np.abs(bounds).max(initial=0) * 1e-9
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best = Best(len(queries), k + 1)  # one more for the query itself
    done, turn = 0, 1
    while done < len(starts):
        wanted = visits[:, done : done + turn]
        query, place = np.nonzero(np.take_along_axis(bounds, wanted, axis=1) >= best.least[:, None])
        if not len(query):
            break
        blocks = wanted[query, place]
        by_block = np.argsort(blocks, kind="stable")
        for group in np.split(by_block, np.nonzero(np.diff(blocks[by_block]))[0] + 1):
            at, asked = starts[blocks[group[0]]], query[group]
            best.add(asked, queries[asked] @ rows[at : at + BLOCK].T, ids[at : at + BLOCK])
        best.settle()
        done, turn = done + turn, 2 * turn
    other = best.id != query_ids[best.query]
    return best.query[other], best.id[other], best.score[other]


def nearest(df: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest scores for each query row: query_id, rank, the row's id, score.

    A score is the inner product of two vectors whose components were
    multiplied by ``scale`` and rounded down; equal scores are ordered by the
    smaller id. A query is never its own answer; with fewer other rows, all are
    returned. Rows with a null id, a null vector or a component that is null or
    not finite take no part. A shorter vector counts as if zeros followed. Of
    rows that repeat an id one counts. Scores must fit into 64 bits.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector).alias("vector"), is_query.alias("asked")).filter(F.col("id").isNotNull() & usable("vector"))

    def best_of_cell(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if len(queries) and len(rows):
            queries, rows = one_of_each(queries), one_of_each(rows)
            width = width_of(queries["vector"], rows["vector"])
            asked, given = as_exact(whole_numbers(queries["vector"], scale, width), whole_numbers(rows["vector"], scale, width))
            names = queries["id"].to_numpy()
            place, ids, scores = search(asked, names, given, rows["id"].to_numpy(), k)
            found = [names[place], ids, scores]
        return pa.table(dict(zip(("query_id", "id", "score"), found, strict=True)))

    cells = in_cells(rows.filter("asked").select("id", "vector"), rows.select("id", "vector"), best_of_cell, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return cells.select("query_id", rank.alias("rank"), F.col("id").alias(id_col), "score").filter(F.col("rank") <= k)
