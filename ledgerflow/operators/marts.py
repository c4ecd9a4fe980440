"""Reporting marts over the staged ledger.

Invoices join customers on the exact customer id; invoices of unknown
customers drop out of every customer-facing mart. The customer table is one
row per customer and much smaller than invoices, but it grows with the ledger,
so the join is left to the optimizer (and AQE, which turns it into a
broadcast only when the runtime size allows) rather than forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.nulls import ratio
from ..functions.rules import aging_bucket, days_past_due, month_start
from ..functions.text import whole_percent
from ..sources.store import work_root

SUM_MONEY = "decimal(28,2)"


def _with_customer(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    cust = customers.select(
        "customer_id",
        F.col("display_name").alias("customer_name"),
        "country",
    )
    return invoices.join(cust, "customer_id", "inner")


def invoice_detail(invoices: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Every invoice of a known customer with days past due and aging bucket.

    A fully paid invoice is bucketed 'Current' while its days past due keep
    counting.
    """
    days = days_past_due(F.col("due_date"), as_of)
    return _with_customer(invoices, customers).select(
        "invoice_id",
        "customer_id",
        "customer_name",
        "country",
        "invoice_date",
        "due_date",
        "amount",
        "balance",
        days.alias("days_past_due"),
        F.when(F.col("balance") == 0, F.lit("Current")).otherwise(aging_bucket(days)).alias("aging_bucket"),
        "status",
    )


def ar_aging(invoices: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Receivables: invoices of known customers that still owe money, aged."""
    days = days_past_due(F.col("due_date"), as_of)
    return _with_customer(invoices.filter(F.col("balance") > 0), customers).select(
        "invoice_id",
        "customer_id",
        "customer_name",
        "country",
        "invoice_date",
        "due_date",
        "amount",
        "balance",
        days.alias("days_past_due"),
        aging_bucket(days).alias("aging_bucket"),
    )


def aging_summary(aging: DataFrame) -> DataFrame:
    """Invoice count and balance per aging bucket (buckets with receivables only)."""
    return aging.groupBy("aging_bucket").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("balance").cast(SUM_MONEY).alias("total_balance"),
    )


def most_overdue(aging: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` receivables with the most days past due (NULL last, then id)."""
    return aging.orderBy(F.col("days_past_due").desc_nulls_last(), F.col("invoice_id").asc()).limit(n)


def sales_summary(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and invoice count per customer and invoice month.

    Invoices are aggregated to (customer, month) before the customer join, so
    the join sees one row per customer-month instead of one per invoice.
    """
    monthly = invoices.groupBy("customer_id", month_start(F.col("invoice_date")).alias("revenue_month")).agg(
        F.sum("amount").cast(SUM_MONEY).alias("total_revenue"),
        F.count(F.lit(1)).alias("invoice_count"),
    )
    return _with_customer(monthly, customers).select(
        "customer_id", "customer_name", "country", "revenue_month", "total_revenue", "invoice_count"
    )


def earliest_sales_months(sales: DataFrame, n: int = 5) -> DataFrame:
    return sales.orderBy(F.col("revenue_month").asc(), F.col("customer_id").asc()).limit(n)


def cash_received(payments: DataFrame) -> DataFrame:
    """Amount and count of payments per month and method (NULL method is a group)."""
    return payments.groupBy(
        month_start(F.col("payment_date")).alias("payment_month"), F.col("payment_method")
    ).agg(
        F.sum("amount").cast(SUM_MONEY).alias("total_received"),
        F.count(F.lit(1)).alias("payment_count"),
    )


def customer_balances(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each staged customer's balance: the sum of its positive invoice balances."""
    owed = (
        invoices.filter(F.col("balance") > 0)
        .groupBy("customer_id")
        .agg(F.sum("balance").alias("_owed"))
    )
    return customers.select("customer_id").join(owed, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("_owed"), F.lit(0)).cast(SUM_MONEY).alias("balance")
    )


def status_mix(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("status").agg(F.count(F.lit(1)).alias("invoice_count"))


def _debtor_totals(aging: DataFrame, name_col: str, n: int) -> DataFrame:
    """Total balance per debtor name, with ``_top`` set for names ranked ``n`` or better.

    Rank with ties shared means: a name is in the top ``n`` when its total is
    at least the ``n``-th largest total. That threshold comes from a
    distributed top-k (each partition keeps its ``n`` largest, then one small
    merge) evaluated as a scalar subquery, so no task ever holds all names.
    """
    work_root(aging.sparkSession)
    # One row per debtor name: checkpointed so the cut-off and the callers
    # read it without recomputing the receivables behind it.
    totals = aging.groupBy(name_col).agg(F.sum("balance").alias("_total")).checkpoint()
    cutoff = totals.orderBy(F.col("_total").desc()).limit(n).agg(F.min("_total")).scalar()
    return totals.withColumn("_top", F.col("_total") >= cutoff)


def top_debtors_by_bucket(aging: DataFrame, n: int = 8, name_col: str = "customer_name") -> DataFrame:
    """Balance per aging bucket of the ``n`` largest debtors by name (ties kept)."""
    top = _debtor_totals(aging, name_col, n).filter("_top").select(name_col)
    return (
        aging.join(top, name_col, "left_semi")
        .groupBy(name_col, "aging_bucket")
        .agg(F.sum("balance").cast(SUM_MONEY).alias("balance"))
    )


def ar_concentration(aging: DataFrame, n: int = 8, name_col: str = "customer_name", sliced: DataFrame | None = None) -> DataFrame:
    """Share of all receivables held by the ``n`` largest debtors, with its sentence.

    With ``sliced`` (the aging rows under report slicers) the top debtors
    and their balance come from the sliced rows, while the total stays the
    unfiltered one, as on the report card.
    """
    totals = _debtor_totals(sliced if sliced is not None else aging, name_col, n)
    top = totals.agg(F.sum(F.when(F.col("_top"), F.col("_total"))).cast(SUM_MONEY).alias("top8_balance"))
    total = aging.agg(F.sum("balance")).scalar()
    agg = top.withColumn("total_balance", total.cast(SUM_MONEY))
    share = ratio(F.col("top8_balance"), F.col("total_balance"))
    return agg.withColumn("concentration", share).withColumn(
        "insight", F.concat(F.lit(f"Top {n} customers hold "), whole_percent(F.col("concentration")), F.lit("% of total AR"))
    )


def aging_by_key(aging: DataFrame, key: str = "country") -> DataFrame:
    """Receivables count and balance per key (NULL its own group) and aging bucket."""
    return aging.groupBy(key, "aging_bucket").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("balance").cast(SUM_MONEY).alias("total_balance"),
    )


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Cash per month and payment method, with method names folded.

    Methods are trimmed and compared case-insensitively ('credit card' and
    'Credit Card' are one method); a missing method reads 'Unspecified'.
    Each row carries its share of the month's cash.
    """
    method = F.coalesce(F.nullif(F.lower(F.trim(F.col("payment_method"))), F.lit("")), F.lit("unspecified"))
    monthly = payments.groupBy(month_start(F.col("payment_date")).alias("payment_month"), method.alias("_m")).agg(
        F.sum("amount").cast(SUM_MONEY).alias("total_received"),
        F.count(F.lit(1)).alias("payment_count"),
    )
    month_total = F.sum("total_received").over(Window.partitionBy("payment_month"))
    return monthly.select(
        "payment_month",
        F.initcap(F.col("_m")).alias("payment_method"),
        "total_received",
        "payment_count",
        ratio(F.col("total_received"), month_total).alias("share_of_month"),
    )
