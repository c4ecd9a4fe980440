"""Checked writes of the macro and model output tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from ..operators.contracts import CONTRACTS, passed, rejected, with_failures
from ..sources.store import TableStore, work_root


def write_checked(store: TableStore, tables: dict[str, DataFrame]) -> dict[str, int]:
    """Replace tables by the rows that keep their contract; returns the rows written.

    The rest is saved as ``quarantine_<table>``, with reasons. Each table's
    rows are computed once, and all tables switch together. A table that no
    row passes for keeps its old rows.
    """
    work_root(store.spark)
    frames: dict[str, DataFrame] = {}
    for name, rows in tables.items():
        flagged = with_failures(rows.checkpoint(), CONTRACTS[name])
        frames[name] = passed(flagged, CONTRACTS[name])
        frames[f"quarantine_{name}"] = rejected(flagged, name, CONTRACTS[name])
    counts = store.replace_many(frames, may_be_empty=tuple(name for name in frames if name not in tables))
    return {name: counts[name] for name in tables}


def held_back(store: TableStore, tables: list[str]) -> DataFrame:
    """What the last checked writes of these tables rejected."""
    return reduce(DataFrame.unionByName, [store.read(f"quarantine_{name}") for name in tables])
