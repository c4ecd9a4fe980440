"""The ledger as it stood at any past moment, from every landed version.

A version of an invoice is in force from the moment it lands until a greater
version lands. Records that land later can end a version that is still in
force, and change nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import month_start
from ..sources.landing import sync_version, utc_date
from .staging import SUM_MONEY, invoice_fields

HISTORY_COLUMNS = ("version", "in_force_from", "in_force_to")


def invoice_history(records: DataFrame) -> DataFrame:
    """One row per invoice and version that was ever in force, with its time in force.

    A version that lands after a greater one, or together with it, is left
    out. So is one that breaks the staged contract, but it ends its
    predecessor all the same.
    """
    fields = ("TxnDate", "DueDate", "TotalAmt", "Balance")
    row = F.struct(F.struct(F.col("CustomerRef.value").alias("value")).alias("CustomerRef"), *fields)
    landed = records.groupBy("Id", sync_version().alias("version")).agg(
        F.min("extracted_at").alias("in_force_from"), F.any_value(row).alias("_row")
    )
    greater = Window.partitionBy("Id").orderBy(F.desc("version")).rowsBetween(Window.unboundedPreceding, -1)
    periods = landed.withColumn("in_force_to", F.min("in_force_from").over(greater)).filter(
        F.col("in_force_to").isNull() | (F.col("in_force_to") > F.col("in_force_from"))
    )
    typed = invoice_fields(periods.select("Id", *HISTORY_COLUMNS, "_row.*"), None, carry=HISTORY_COLUMNS)
    return typed.filter(F.size("_reasons") == 0).select(
        "invoice_id", *HISTORY_COLUMNS, "customer_id", "invoice_date", "due_date", "amount", "balance"
    )


def revenue_restatements(history: DataFrame, as_of) -> DataFrame:
    """Each month's revenue as reported at its own end and at every later month end.

    A version adds its amount at the first month end that it sees in force and
    takes it away at the first one after. These changes are summed per month
    and month end before anything is ordered, so the running totals are as
    large as the calendar, not the ledger.
    """
    as_of = F.lit(as_of).cast("date")
    last_end = F.date_sub(month_start(F.date_add(as_of, 1)), 1)
    own_end = F.last_day("invoice_date")
    enters = F.greatest(F.last_day(utc_date(F.col("in_force_from"))), own_end)
    leaves = F.when(F.col("in_force_to").isNotNull(), F.greatest(F.last_day(utc_date(F.col("in_force_to"))), own_end))
    change = F.explode(
        F.array(
            F.struct(enters.alias("reported_on"), F.col("amount").alias("revenue"), F.lit(1).alias("invoices")),
            F.struct(leaves.alias("reported_on"), (-F.col("amount")).alias("revenue"), F.lit(-1).alias("invoices")),
        )
    )
    changes = (
        history.filter(enters <= last_end)
        .select(month_start(F.col("invoice_date")).alias("month"), change.alias("_c"))
        .select("month", "_c.*")
        .filter(F.col("reported_on") <= last_end)
        .groupBy("month", "reported_on")
        .agg(F.sum("revenue").alias("revenue"), F.sum("invoices").alias("invoices"))
    )
    ends = F.sequence(month_start(F.min("reported_on")), last_end, F.expr("interval 1 month"))
    spine = changes.groupBy("month").agg(ends.alias("_ends")).select("month", F.explode("_ends").alias("_end"))
    spine = spine.select("month", F.last_day("_end").alias("reported_on"))
    by_end = Window.partitionBy("month").orderBy("reported_on")
    reported = spine.join(changes, ["month", "reported_on"], "left").select(
        "month",
        "reported_on",
        F.sum("revenue").over(by_end).cast(SUM_MONEY).alias("revenue"),
        F.sum("invoices").over(by_end).alias("invoice_count"),
    )
    counted = reported.filter("invoice_count > 0")
    return counted.withColumn("change", (F.col("revenue") - F.lag("revenue").over(by_end)).cast(SUM_MONEY))
