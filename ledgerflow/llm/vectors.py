"""Vectors of whole numbers, and a query set against all rows in bounded cells.

A query set of n / 20 rows has n * n / 20 scores, so neither side may be held
whole. :func:`in_cells` cuts both sides into parts by a hash of the id and
brings each part of the queries together with each part of the rows. A cell
holds at most about ``CELL_ROWS`` of either, whatever the size of the tables.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most queries, and most rows, that one cell holds on average.
CELL_ROWS = 65_536
#: Whole numbers up to here are exact as doubles.
EXACT = 2.0**53


def usable(vector: str) -> Column:
    """Neither null nor holding a component that is null, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))


def in_cells(queries: DataFrame, rows: DataFrame, score: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``score(queries, rows)`` of every cell; both sides need an ``id``, on which repeated rows meet in one cell.

    Rows are sent once for each part of the queries and queries once for each
    part of the rows, so what is shuffled is the input times a count of parts,
    never one record a pair.
    """
    n_rows, n_queries = rows.count(), queries.count()
    row_parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // CELL_ROWS))
    query_parts = max(1, -(-n_queries // CELL_ROWS))

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    placed_rows = rows.select("*", part(row_parts).alias("row_part"), every(query_parts).alias("query_part"))
    placed_queries = queries.select("*", every(row_parts).alias("row_part"), part(query_parts).alias("query_part"))
    placed_queries = placed_queries.toDF(*placed_queries.columns)  # both sides may stem from one table
    by = ("row_part", "query_part")
    return placed_queries.groupBy(*by).cogroup(placed_rows.groupBy(*by)).applyInArrow(score, schema)


def one_of_each(table: pa.Table) -> pa.Table:
    """One row for each id, in the order of ids."""
    return table.take(np.unique(table["id"].to_numpy(), return_index=True)[1])


def whole_numbers(column: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """Each vector's components times ``scale``, rounded down, as a matrix of ``width`` columns; missing ones are 0."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def width_of(*columns: pa.ChunkedArray) -> int:
    """Length of the longest vector."""
    return max((int(c.combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max()) for c in columns if len(c)), default=0)


def as_exact(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The matrices in a type in which their products are exact: doubles while these suffice, else 64-bit integers."""
    most = max(1, a.shape[1]) * np.abs(a).max(initial=0) * np.abs(b).max(initial=0)
    return (a, b) if most < EXACT else (a.astype(np.int64), b.astype(np.int64))
