"""Customer accounts line by line: statements, and credit matched to what is owed.

Running totals of a customer are taken day by day (or, for sums of money,
stretch by stretch) with the total of everything before carried over, so that
the lines of one very large customer are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import SUM_MONEY

#: A sum of money within which one task matches a customer's credit to invoices.
STRETCH = 1_000_000
_LAST_DAY = "9999-12-31"


def with_running_totals(lines: DataFrame, day: str, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Adds each total up to and including the line, per customer in order of ``day`` and then ``order``."""
    key = ["customer_id", day]
    within = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("customer_id").orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy(*key).agg(*[F.sum(value).alias(name) for name, value in totals.items()])
    carried = days.select(*key, *[F.sum(name).over(before).alias(f"_before_{name}") for name in totals])
    counted = lines.select("*", *[F.sum(value).over(within).alias(f"_within_{name}") for name, value in totals.items()])
    sums = [(F.col(f"_within_{n}") + F.coalesce(f"_before_{n}", F.lit(0))).alias(n) for n in totals]
    return counted.join(carried, key).select(*lines.columns, *sums)


def customer_statements(customers: DataFrame, invoices: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """All invoices and payments of each known customer up to ``as_of``, with the balance after each."""

    def entries(rows: DataFrame, kind: str, amount: Column) -> DataFrame:
        name = kind.lower()
        return rows.select(
            "customer_id",
            F.col(f"{name}_date").alias("entry_date"),
            F.lit(kind).alias("entry_type"),
            F.col(f"{name}_id").alias("entry_id"),
            amount.cast("decimal(18,2)").alias("amount"),
        )

    lines = entries(invoices, "Invoice", F.col("amount")).unionByName(entries(payments, "Payment", -F.col("amount")))
    lines = lines.filter(F.col("entry_date") <= F.lit(as_of).cast("date"))
    totals = {"line_number": F.lit(1), "running_balance": F.col("amount")}
    running = with_running_totals(lines, "entry_date", ["entry_type", "entry_id"], totals)
    named = customers.select("customer_id", F.col("display_name").alias("customer_name"))
    return running.join(named, "customer_id").select(
        "customer_id",
        "customer_name",
        F.col("line_number").cast("bigint").alias("line_number"),
        "entry_date",
        "entry_type",
        "entry_id",
        "amount",
        F.col("running_balance").cast(SUM_MONEY).alias("running_balance"),
    )


def apply_credit(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Unapplied payments matched to open invoices of the same customer, both oldest first.

    ``payments`` has ``unapplied``. Laid end to end, a customer's credits and
    open balances are two divisions of the same line of money. Every piece
    between two neighbouring cuts belongs to one payment and one invoice, so
    matching them needs no pairs.
    """
    credit = payments.select("customer_id", "payment_id", "payment_date", F.coalesce(F.col("unapplied").try_cast("decimal(18,2)"), F.lit(0)).alias("credit"))
    credit = with_running_totals(
        credit.filter("credit > 0 AND customer_id <> ''"), "payment_date", ["payment_id"], {"cut": F.col("credit")}
    )
    owed = invoices.filter("balance > 0 AND customer_id <> ''").select(
        "customer_id", "invoice_id", F.coalesce("due_date", F.lit(_LAST_DAY).cast("date")).alias("due"), "balance"
    )
    owed = with_running_totals(owed, "due", ["invoice_id"], {"cut": F.col("balance")})
    stretch = F.floor(F.col("cut") / STRETCH).alias("stretch")
    cuts = (
        credit.select("customer_id", "cut", "payment_id")
        .unionByName(owed.select("customer_id", "cut", "invoice_id"), allowMissingColumns=True)
        .select("*", stretch)
        .groupBy("customer_id", "stretch", "cut")
        .agg(F.max("payment_id").alias("payment_id"), F.max("invoice_id").alias("invoice_id"))
        .withColumn("invoice", F.when(F.col("invoice_id").isNotNull(), F.struct("invoice_id", F.col("cut").alias("end"))))
    )
    key = ["customer_id", "stretch"]
    here = Window.partitionBy(*key).orderBy("cut")
    ahead = here.rowsBetween(0, Window.unboundedFollowing)
    pieces = cuts.select(
        *key,
        "cut",
        F.lag("cut").over(here).alias("start"),
        F.first("payment_id", ignorenulls=True).over(ahead).alias("payment_id"),
        F.first("invoice", ignorenulls=True).over(ahead).alias("invoice"),
    )
    stretches = cuts.groupBy(*key).agg(
        F.max("cut").alias("last_cut"),
        F.min_by("payment_id", F.when(F.col("payment_id").isNotNull(), F.col("cut"))).alias("first_payment"),
        F.min_by("invoice", F.when(F.col("invoice").isNotNull(), F.col("cut"))).alias("first_invoice"),
    )
    by_stretch = Window.partitionBy("customer_id").orderBy("stretch")
    later = by_stretch.rowsBetween(1, Window.unboundedFollowing)
    around = stretches.select(
        *key,
        F.lag("last_cut").over(by_stretch).alias("cut_before"),
        F.first("first_payment", ignorenulls=True).over(later).alias("next_payment"),
        F.first("first_invoice", ignorenulls=True).over(later).alias("next_invoice"),
    )
    matched = pieces.join(around, key).select(
        "customer_id",
        F.coalesce("payment_id", "next_payment").alias("payment_id"),
        F.coalesce("invoice", "next_invoice").alias("invoice"),
        "cut",
        F.coalesce("start", "cut_before", F.lit(0)).alias("start"),
    )
    return matched.filter(F.col("payment_id").isNotNull() & F.col("invoice").isNotNull()).select(
        "customer_id",
        "payment_id",
        "invoice.invoice_id",
        (F.col("cut") - F.col("start")).cast("decimal(18,2)").alias("applied_amount"),
        (F.col("invoice.end") - F.col("cut")).cast("decimal(18,2)").alias("open_after"),
    )
