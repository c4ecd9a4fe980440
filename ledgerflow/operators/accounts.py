"""Chart of accounts: typed load, statement structures and the hierarchy rollup."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.accounts import ACCOUNT_COLUMNS

BOOLEAN_FLAGS = ["is_working_capital", "is_non_cash", "is_kpi_numerator", "is_kpi_denominator"]
REQUIRED = ["account_name", "fs_line_item", "statement", "section", "display_order", "sign"]

# Spellings of the boolean flags in the export, compared case-insensitively.
TRUE_WORDS = ["true", "1", "yes"]
FALSE_WORDS = ["false", "0"]


@dataclass
class LoadedAccounts:
    rows: DataFrame
    #: One row per rejected row and failed check.
    rejected: DataFrame


def _clean(col: str) -> Column:
    """Text without surrounding white space of any kind; an empty result is NULL."""
    t = F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def _flag(col: str) -> Column:
    v = F.lower(F.col(col))
    return (
        F.when(v.isin(*TRUE_WORDS), F.lit(True))
        .when(v.isin(*FALSE_WORDS), F.lit(False))
        .when(v.isNull(), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def load_account_map(export: DataFrame) -> LoadedAccounts:
    """Trim, type and check the exported chart of accounts.

    Rows with a missing required value are rejected, as are all rows of an
    account code that occurs more than once. Flags take their default
    (false) when empty; an unrecognised flag spelling rejects the row.
    """
    trimmed = export.select(*[_clean(c).alias(c) for c in ACCOUNT_COLUMNS])
    typed = trimmed.select(
        *[
            _flag(c).alias(c)
            if c in BOOLEAN_FLAGS
            else F.col(c).try_cast("int").alias(c)
            if c == "display_order"
            else F.coalesce(F.col(c), F.lit("N/A")).alias(c)
            if c == "cash_flow_category"
            else F.col(c)
            for c in ACCOUNT_COLUMNS
        ],
        *[F.col(c).alias(f"_raw_{c}") for c in BOOLEAN_FLAGS + ["display_order"]],
    )
    dup = typed.groupBy("gl_account").agg(F.count(F.lit(1)).alias("_n"))
    checked = typed.join(dup, "gl_account", "left")
    missing = F.exists(F.array(*[F.col(c).isNull() for c in ["gl_account", *REQUIRED, *BOOLEAN_FLAGS]]), lambda gap: gap)
    reasons = F.array(F.when(F.col("_n") > 1, F.lit("duplicate_account")), F.when(missing, F.lit("missing_value")))
    checked = checked.withColumn("_reasons", F.array_compact(reasons))
    rows = checked.filter(F.size("_reasons") == 0).select(*ACCOUNT_COLUMNS)
    rejected = checked.filter(F.size("_reasons") > 0).select(
        "gl_account", "account_name", F.explode("_reasons").alias("reason")
    )
    return LoadedAccounts(rows, rejected)


STRUCTURE_COLUMNS = [
    "gl_account",
    "account_name",
    "fs_line_item",
    "section",
    "subsection",
    "display_order",
    "sign",
    "is_kpi_numerator",
    "is_kpi_denominator",
]


def pl_structure(accounts: DataFrame) -> DataFrame:
    """Income-statement accounts in display order."""
    return accounts.filter(F.col("statement") == "P&L").select(*STRUCTURE_COLUMNS).orderBy("display_order", "gl_account")


def bs_structure(accounts: DataFrame) -> DataFrame:
    """Balance-sheet accounts in display order, with the working-capital flag."""
    return (
        accounts.filter(F.col("statement") == "Balance Sheet")
        .select(*STRUCTURE_COLUMNS, "is_working_capital")
        .orderBy("display_order", "gl_account")
    )


def statement_rollup(accounts: DataFrame) -> DataFrame:
    """Account counts at every level of statement > section > subsection > account.

    ``rollup`` yields the subtotals; ``grouping_id`` tells a genuine NULL
    subsection from a subtotal row. Level 0 is an account, 3 a statement.
    """
    keys = ["statement", "section", "subsection", "account_name"]
    g = accounts.rollup(*keys).agg(F.count(F.lit(1)).alias("account_count"), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).when(F.col("_gid") == 7, 3)
    )
    return g.withColumn("level", level).filter(F.col("level").isNotNull()).select(
        F.col("level").cast("int"), *keys, "account_count"
    )


def account_coverage(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy("statement").agg(F.count(F.lit(1)).alias("account_count"))
