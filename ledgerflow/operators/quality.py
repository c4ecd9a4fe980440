"""Verification and data-quality reports over the landing and staged tables.

Every report is a handful of aggregates; where several tables are reported,
each is aggregated in one pass and the one-row results are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.landing import instant, local_date, sync_version


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def null_checks(customers: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """NULL or empty counts in the staged columns the reports rely on."""
    parts = [
        customers.agg(F.count_if(F.coalesce(F.trim(F.col("display_name")), F.lit("")) == "").alias("n")).select(
            F.lit("customer_display_name").alias("check_name"), "n"
        ),
        invoices.agg(F.count_if(F.coalesce(F.col("customer_id"), F.lit("")) == "").alias("n")).select(
            F.lit("invoice_customer_id").alias("check_name"), "n"
        ),
        invoices.agg(F.count_if(F.col("status").isNull()).alias("n")).select(F.lit("invoice_status").alias("check_name"), "n"),
        payments.agg(F.count_if(F.col("amount").isNull()).alias("n")).select(F.lit("payment_amount").alias("check_name"), "n"),
    ]
    return reduce(DataFrame.unionByName, parts).select("check_name", F.col("n").cast("bigint").alias("issue_count"))


def invoice_date_range(invoices: DataFrame) -> DataFrame:
    return invoices.agg(
        F.min("invoice_date").alias("min_invoice_date"),
        F.max("invoice_date").alias("max_invoice_date"),
        F.count(F.lit(1)).alias("invoice_count"),
    )


def landing_freshness(records: dict[str, DataFrame]) -> DataFrame:
    """Latest landing time, landed rows, distinct records and latest edit date."""
    parts = [
        df.agg(
            F.max("extracted_at").alias("latest_extracted_at"),
            F.count(F.lit(1)).alias("landed_rows"),
            F.count_distinct("Id").alias("current_records"),
            F.max(local_date(F.col("MetaData.LastUpdatedTime"))).alias("latest_edit_date"),
        ).select(F.lit(name).alias("table_name"), "*")
        for name, df in records.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def landing_duplicates(name: str, records: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Exact repeats, superseded versions and late rows of one record set.

    Rows are folded to distinct rows by a 64-bit hash of the whole row
    (together with its id and version, so a collision would also have to
    match those), counting how often each landed. A distinct row is
    superseded when its record has a greater version. One shuffle, by record
    id, carries only the hash, id, version and late flag; both the fold and
    the per-record window reuse that layout.
    """
    late_micros = late_after_days * 86_400_000_000
    edited = F.unix_micros(instant(F.col("MetaData.LastUpdatedTime")))
    landed = F.unix_micros(F.col("extracted_at"))
    per_row = records.select(
        F.xxhash64(*[F.col(c) for c in records.columns]).alias("_h"),
        F.col("Id"),
        sync_version().alias("_v"),
        F.coalesce(landed - edited > late_micros, F.lit(False)).alias("_late"),
    )
    distinct_rows = per_row.repartition("Id").groupBy("Id", "_h", "_v").agg(
        F.count(F.lit(1)).alias("_copies"), F.count_if("_late").alias("_late_rows")
    )
    newest = F.max("_v").over(Window.partitionBy("Id"))
    flagged = distinct_rows.withColumn("_superseded", F.col("_v") < newest)
    return flagged.agg(
        F.sum("_copies").cast("bigint").alias("landed_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
        F.count_if("_superseded").cast("bigint").alias("superseded_rows"),
        F.sum("_late_rows").cast("bigint").alias("late_rows"),
    ).select(F.lit(name).alias("table_name"), "*")


def landing_duplicate_report(records: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [landing_duplicates(n, df) for n, df in records.items()])


def table_freshness(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Latest load time and row count of written tables.

    ``tables`` maps a table name to the frame and its load-time column
    (staged invoices by ``loaded_at``, predictions by ``scored_at``, the
    forecast by ``generated_at``), so stale outputs show up next to fresh
    ones.
    """
    parts = [
        df.agg(F.max(col).alias("latest_load"), F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "latest_load", "row_count"
        )
        for name, (df, col) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
