"""Receivables as they stood at past month ends, rebuilt from record versions.

Every landed invoice version carries the time it was made
(``MetaData.LastUpdatedTime``); a version is in effect from that date until
the date of the next version of the same invoice. For each month end, the
version in effect is the one the ledger showed on that day, so aging can be
reported as of any past month end, not only today.

Validity intervals come from ``lead`` over the versions of each invoice (a
window per invoice id, a handful of rows). Only versions that still owe money
are expanded into the month ends they cover, so the expansion is proportional
to open receivables, not to the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.nulls import blank_add, blank_sub, ratio
from ..functions.rules import aging_bucket
from ..sources.landing import local_date, sync_version

SUM_MONEY = "decimal(28,2)"


def invoice_versions(records: DataFrame) -> DataFrame:
    """One row per invoice version with its validity interval [valid_from, valid_to)."""
    v = records.select(
        F.col("Id").alias("invoice_id"),
        sync_version().alias("_v"),
        local_date(F.col("MetaData.LastUpdatedTime")).alias("valid_from"),
        F.try_to_date(F.col("TxnDate"), "yyyy-MM-dd").alias("invoice_date"),
        F.try_to_date(F.col("DueDate"), "yyyy-MM-dd").alias("due_date"),
        F.coalesce(F.col("CustomerRef.value"), F.lit("")).alias("customer_id"),
        F.coalesce(F.col("Balance").try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)")).alias("balance"),
    ).dropDuplicates(["invoice_id", "_v"])
    later = Window.partitionBy("invoice_id").orderBy("_v")
    return v.withColumn("valid_to", F.lead("valid_from").over(later))


def receivable_snapshots(records: DataFrame, customers: DataFrame, as_of, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per invoice and month end at which it owed money, with its bucket."""
    as_of_col = F.lit(as_of).cast("date")
    owing = invoice_versions(records).filter(
        (F.col("balance") > 0) & F.col("invoice_date").isNotNull() & F.col("valid_from").isNotNull()
    )
    last = F.least(F.coalesce(F.date_sub(F.col("valid_to"), 1), as_of_col), as_of_col)
    month_ends = F.sequence(F.last_day("valid_from"), F.last_day(last), F.expr("INTERVAL 1 MONTH"))
    snap = (
        owing.filter(F.last_day("valid_from") <= F.last_day(last))
        .select("*", F.explode(month_ends).alias("_m"))
        .withColumn("month_end", F.last_day("_m"))
        .filter(
            (F.col("month_end") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("month_end") < F.col("valid_to")))
            & (F.col("month_end") <= as_of_col)
            & (F.col("invoice_date") <= F.col("month_end"))
        )
    )
    if by:
        known = snap.join(customers.select("customer_id", *by), "customer_id", "inner")
    else:
        known = snap.join(customers.select("customer_id"), "customer_id", "left_semi")
    days = F.datediff(F.col("month_end"), F.col("due_date"))
    return known.select(*by, "invoice_id", "month_end", aging_bucket(days).alias("aging_bucket"), "balance")


def aging_history(records: DataFrame, customers: DataFrame, as_of, by: tuple[str, ...] = ()) -> DataFrame:
    """Count and balance of receivables per month end and aging bucket.

    At each month end up to ``as_of``, an invoice counts when the version in
    effect owes money, is dated on or before that day and belongs to a known
    customer; days past due run to the month end. ``by`` adds customer
    columns (such as ``country``, NULL its own group) to the grouping.
    """
    snaps = receivable_snapshots(records, customers, as_of, by)
    return snaps.groupBy(*by, "month_end", "aging_bucket").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("balance").cast(SUM_MONEY).alias("total_balance"),
    )


def collections_effectiveness(snapshots: DataFrame, detail: DataFrame) -> DataFrame:
    """Collections effectiveness index per month from month-end receivables.

    collected = opening receivables + billing - closing receivables;
    cei = collected / (opening + billing - closing receivables not yet due).
    Opening receivables are the previous month end's closing ones (the
    calendar month before, found by a range frame on a month index). Every
    input here is one row per month, so the window is bounded by the
    calendar. Months after the last month end with a snapshot are still open
    and are left out.
    """
    ends = snapshots.groupBy("month_end").agg(
        F.sum("total_balance").alias("closing"),
        F.sum(F.when(F.col("aging_bucket") == "Current", F.col("total_balance"))).alias("closing_current"),
    )
    billed = detail.groupBy(F.last_day("invoice_date").alias("month_end")).agg(F.sum("amount").alias("billed"))
    months = ends.join(billed, "month_end", "full_outer").withColumn(
        "_idx", F.year("month_end") * 12 + F.month("month_end")
    )
    months = months.filter(F.col("month_end") <= ends.agg(F.max("month_end")).scalar())
    prev = Window.orderBy("_idx").rangeBetween(-1, -1)
    t = months.withColumn("opening", F.sum("closing").over(prev))
    inflow = blank_add(F.col("opening"), F.col("billed"))
    collected = blank_sub(inflow, F.col("closing"))
    collectible = blank_sub(inflow, F.col("closing_current"))
    return t.select(
        "month_end",
        F.col("opening").cast(SUM_MONEY).alias("opening_receivables"),
        F.col("billed").cast(SUM_MONEY).alias("billed"),
        F.col("closing").cast(SUM_MONEY).alias("closing_receivables"),
        F.col("closing_current").cast(SUM_MONEY).alias("closing_current"),
        collected.cast("decimal(30,2)").alias("collected"),
        ratio(collected, collectible).alias("cei"),
    )


def countback_dso(snapshots: DataFrame, detail: DataFrame) -> DataFrame:
    """Days sales outstanding by the count-back method, per month end.

    Closing receivables are matched against billing walking back from the
    month end: whole months whose billing is used up count all their days,
    the month that covers the remainder counts the covered share of its
    days. NULL when all billing since the first month does not cover the
    receivables; 0 when nothing is owed.

    The monthly table is gap-free and one row per month, so each month's
    billing history (an array of at most the months so far) is bounded by
    the calendar, and the walk is one ``aggregate`` over it.
    """
    from .periods import period_totals

    billed = period_totals(detail, "month", {"billed": F.sum("amount")})
    ends = snapshots.groupBy("month_end").agg(F.sum("total_balance").alias("closing"))
    t = billed.withColumn("month_end", F.last_day("period")).join(ends, "month_end", "left")
    t = t.withColumn("_days", F.dayofmonth("month_end").cast("double")).withColumn(
        "_b", F.coalesce(F.col("billed").cast("double"), F.lit(0.0))
    )
    so_far = Window.orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("_hist", F.reverse(F.collect_list(F.struct(F.col("_b").alias("b"), F.col("_days").alias("d"))).over(so_far)))
    owed = F.coalesce(F.col("closing").cast("double"), F.lit(0.0))
    start = F.struct(owed.alias("rem"), F.lit(0.0).alias("dso"), (owed <= 0).alias("done"))

    def step(acc, x):
        covers = (x["b"] > 0) & (x["b"] >= acc["rem"])
        return F.when(acc["done"], acc).when(
            covers,
            F.struct(F.lit(0.0).alias("rem"), (acc["dso"] + x["d"] * acc["rem"] / x["b"]).alias("dso"), F.lit(True).alias("done")),
        ).otherwise(
            F.struct((acc["rem"] - x["b"]).alias("rem"), (acc["dso"] + x["d"]).alias("dso"), F.lit(False).alias("done"))
        )

    walk = F.aggregate(F.col("_hist"), start, step)
    return t.select(
        "month_end",
        F.col("closing").cast(SUM_MONEY).alias("closing_receivables"),
        F.col("billed").cast(SUM_MONEY).alias("billed"),
        F.when(walk["done"], walk["dso"]).alias("dso_countback"),
    )


def expected_collections(snapshots: DataFrame, as_of) -> DataFrame:
    """Next month's expected collections per aging bucket from historical collection rates.

    For every invoice owing money at a month end, the amount collected by
    the next month end is its balance minus what it still owes then (0 once
    it no longer owes). A bucket's rate is collected over owed, across all
    month ends that have a following month end by ``as_of``; the expected
    collections apply each rate to the receivables open at the last month
    end. Consecutive month ends are matched per invoice, one row to one.
    """
    last_end = F.last_day(F.add_months(F.lit(as_of).cast("date"), -1))
    last_end = F.when(F.last_day(F.lit(as_of).cast("date")) == F.lit(as_of).cast("date"), F.lit(as_of).cast("date")).otherwise(last_end)
    now = snapshots.alias("_n")
    nxt = snapshots.select("invoice_id", F.col("month_end").alias("_next_end"), F.col("balance").alias("_next_balance"))
    paired = now.filter(F.col("month_end") < last_end).withColumn(
        "_next_end", F.last_day(F.add_months(F.col("month_end"), 1))
    ).join(nxt, ["invoice_id", "_next_end"], "left")
    rates = paired.groupBy("aging_bucket").agg(
        ratio(F.sum(F.col("balance") - F.coalesce(F.col("_next_balance"), F.lit(0))), F.sum("balance")).alias("collection_rate")
    )
    open_now = snapshots.filter(F.col("month_end") == last_end).groupBy("aging_bucket").agg(
        F.sum("balance").alias("open_balance")
    )
    return open_now.join(rates, "aging_bucket", "left").select(
        "aging_bucket",
        F.col("open_balance").cast(SUM_MONEY).alias("open_balance"),
        "collection_rate",
        (F.col("open_balance").cast("double") * F.col("collection_rate")).alias("expected_collections"),
    )
