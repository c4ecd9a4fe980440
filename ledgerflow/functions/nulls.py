"""Arithmetic with the report's empty-value rules.

A report measure over no rows is empty (NULL, counts included). In ``+`` and
``-`` an empty side acts as 0 unless both sides are empty; a ratio with an
empty or zero denominator, or an empty numerator, is empty. Plain ``/`` would
raise on zero under ANSI mode, so ratios go through ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_add(a: Column, b: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def blank_sub(a: Column, b: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL on an empty or zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows meeting ``cond``; NULL (not 0) when none do."""
    return F.sum(F.when(cond, F.lit(1)))


def sum_where(value: Column, cond: Column) -> Column:
    return F.sum(F.when(cond, value))
