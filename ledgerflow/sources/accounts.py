"""The chart of accounts as exported: every column is text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCOUNT_COLUMNS = [
    "gl_account",
    "account_name",
    "fs_line_item",
    "statement",
    "section",
    "subsection",
    "display_order",
    "sign",
    "is_working_capital",
    "is_non_cash",
    "cash_flow_category",
    "is_kpi_numerator",
    "is_kpi_denominator",
    "benchmark_sector",
]
ACCOUNT_EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ACCOUNT_COLUMNS])


def read_account_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the export with an explicit all-text schema (Parquet or CSV)."""
    if path.endswith(".csv"):
        return spark.read.schema(ACCOUNT_EXPORT_SCHEMA).option("header", True).csv(path)
    return spark.read.schema(ACCOUNT_EXPORT_SCHEMA).parquet(path)
