"""Macro conditions: the latest known values, shocked scenarios, rate upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.macro import INDICATORS

# Fallbacks when no month has a value: rate 5%, CPI 150, sector index 100.
MACRO_DEFAULTS = {"bank_rate": 0.05, "cpi": 150.0, "sector_index": 100.0}

# Scenario shocks applied to the latest conditions, as
# (scenario, rate added, CPI factor, sector index factor).
SCENARIO_SHOCKS = [
    ("Base", 0.0, 1.0, 1.0),
    ("Stress", 0.0075, 1.05, 0.92),
    ("Upside", -0.0025, 0.98, 1.05),
]


def latest_macro(macro: DataFrame) -> DataFrame:
    """One row: each indicator's value at the latest month where it is known.

    Each column is resolved on its own (a newer month with a rate but no CPI
    keeps the older CPI), then falls back to its default.
    """
    cols = []
    for c, default in MACRO_DEFAULTS.items():
        latest = F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("indicator_date")))
        cols.append(F.coalesce(latest.cast("double"), F.lit(default)).alias(c))
    return macro.agg(*cols)


def known_by_month(macro: DataFrame, column: str) -> DataFrame:
    """One indicator for every ``month`` of all four-digit years, whatever the ledger's size.

    A month without a value takes that of the latest month before it that has one.
    """
    first, last = (F.lit(day).cast("date") for day in ("0001-01-01", "9999-12-01"))
    months = macro.sparkSession.range(1).select(F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    known = months.join(F.broadcast(macro.select(F.col("indicator_date").alias("month"), column)), "month", "left")
    return known.select("month", F.last(column, ignorenulls=True).over(Window.orderBy("month")).alias(column))


def macro_scenarios(latest: DataFrame) -> DataFrame:
    """Base, Stress and Upside conditions shocked from the latest ones (three rows)."""
    parts = [
        latest.select(
            F.lit(name).alias("scenario"),
            (F.col("bank_rate") + F.lit(rate_add)).alias("bank_rate"),
            (F.col("cpi") * F.lit(cpi_factor)).alias("cpi"),
            (F.col("sector_index") * F.lit(sector_factor)).alias("sector_index"),
        )
        for name, rate_add, cpi_factor, sector_factor in SCENARIO_SHOCKS
    ]
    return reduce(DataFrame.unionByName, parts)


def latest_rate_per_month(observations: DataFrame) -> DataFrame:
    """Per month, the rate of the latest fetch (then greatest fetch id) with a rate."""
    valid = observations.filter(F.col("bank_rate").isNotNull())
    return valid.groupBy("indicator_date").agg(
        F.max_by(F.col("bank_rate"), F.struct(F.col("fetched_at"), F.col("fetch_id"))).alias("bank_rate")
    )


def merge_keep_existing(target: DataFrame, source: DataFrame, key: str = "indicator_date", loaded_at=None) -> DataFrame:
    """Upsert where a NULL in the source keeps the target's value.

    Keys only in the target are unchanged; keys only in the source take its
    values and NULL elsewhere; ``loaded_at`` of merged rows is the run time.
    """
    src_cols = [c for c in source.columns if c != key]
    run = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    s = source.select(key, *[F.col(c).alias(f"_src_{c}") for c in src_cols]).withColumn("_in_src", F.lit(True))
    joined = target.join(s, key, "full_outer")
    out = [F.col(key)]
    for c in INDICATORS:
        if c in src_cols:
            out.append(F.coalesce(F.col(f"_src_{c}"), F.col(c)).cast(target.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    out.append(F.when(F.col("_in_src"), run).otherwise(F.col("loaded_at")).alias("loaded_at"))
    return joined.select(*out)

