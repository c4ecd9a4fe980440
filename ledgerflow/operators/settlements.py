"""Which invoices each payment settles, and what follows from it.

Payment and invoice records carry their lines as nested lists. Lines are read
from the current version of a record only, so repeated and superseded records
change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import month_start
from .macro import MACRO_DEFAULTS, known_by_month

SUM_MONEY = "decimal(28,2)"


def payment_links(payments: DataFrame) -> DataFrame:
    """One row per payment and linked invoice, with the amount applied.

    ``payments`` has ``payment_id``, ``payment_date`` and ``lines``. The amount
    is NULL where it is not known: a line without an amount, or one line that
    names several invoices.
    """
    line = payments.select("payment_id", "payment_date", F.explode("lines").alias("line"))
    links = F.filter("line.LinkedTxn", lambda t: (t["TxnType"] == "Invoice") & t["TxnId"].isNotNull())
    named = line.select(
        "payment_id",
        "payment_date",
        F.col("line.Amount").cast("decimal(28,6)").alias("amount"),
        F.array_distinct(F.transform(links, lambda t: t["TxnId"])).alias("invoices"),
    )
    known = F.col("amount").isNotNull() & (F.size("invoices") == 1)
    return (
        named.select("payment_id", "payment_date", "amount", known.alias("known"), F.explode("invoices").alias("invoice_id"))
        .groupBy("payment_id", "invoice_id", "payment_date")
        .agg(F.when(F.bool_and("known"), F.sum("amount")).cast("decimal(18,2)").alias("applied_amount"))
        .select("payment_id", "invoice_id", "payment_date", "applied_amount")
    )


def days_to_pay(invoices: DataFrame, links: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Paid invoices with the date of the last payment linked to them, in days from issue and from the due date.

    ``carry`` names further invoice columns to keep.
    """
    settled = links.groupBy("invoice_id").agg(F.max("payment_date").alias("settled_date"), F.count(F.lit(1)).alias("payment_count"))
    return invoices.filter("balance = 0").join(settled, "invoice_id").select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "due_date",
        "settled_date",
        F.date_diff("settled_date", "invoice_date").alias("days_to_pay"),
        F.date_diff("settled_date", "due_date").alias("days_late"),
        "payment_count",
        *carry,
    )


def unreconciled(invoices: DataFrame, links: DataFrame) -> DataFrame:
    """Invoices whose balance is not their amount less the payments applied.

    Invoices with a payment whose share is not known are left out.
    """
    applied = links.groupBy("invoice_id").agg(
        F.sum("applied_amount").alias("_applied"), F.bool_or(F.col("applied_amount").isNull()).alias("_unknown")
    )
    rows = invoices.join(applied, "invoice_id", "left").filter(~F.coalesce("_unknown", F.lit(False)))
    rows = rows.withColumn("applied_amount", F.coalesce("_applied", F.lit(0)).cast(SUM_MONEY))
    difference = F.col("balance") - (F.col("amount") - F.col("applied_amount"))
    return rows.select(
        "invoice_id", "customer_id", "amount", "applied_amount", "balance", difference.cast(SUM_MONEY).alias("difference")
    ).filter("difference <> 0")


def service_revenue(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, quantity and invoices per month and service, from the sales lines of known customers' invoices.

    ``invoices`` has one row per invoice, with its ``lines``. Lines are summed
    per customer before unknown customers are dropped, so a customer with many
    invoices is a few rows by the time of the join. An invoice counts at the
    first of its lines for a service, which needs no grouping by invoice.
    """

    def service(line):
        item = line["SalesItemLineDetail"]["ItemRef"]
        return F.struct(item["value"].alias("item_id"), item["name"].alias("item_name"))

    sales = F.filter("lines", lambda line: line["DetailType"] == "SalesItemLineDetail")
    services = invoices.select("customer_id", month_start(F.col("invoice_date")).alias("month"), sales.alias("lines")).withColumn(
        "services", F.transform("lines", service)
    )
    line = services.select("customer_id", "month", "services", F.posexplode("lines").alias("at", "line"))
    sold = line.select(
        "customer_id",
        "month",
        service(F.col("line")).alias("service"),
        F.coalesce(F.col("line.Amount").cast("decimal(18,2)"), F.lit(0)).alias("revenue"),
        F.coalesce(F.col("line.SalesItemLineDetail.Qty"), F.lit(0.0)).alias("quantity"),
        (F.array_position("services", service(F.col("line"))) == F.col("at") + 1).cast("long").alias("invoice_count"),
    ).select("customer_id", "month", "service.*", "revenue", "quantity", "invoice_count")
    keys = ["month", "item_id", "item_name"]
    sums = [F.sum(c).alias(c) for c in ("revenue", "quantity", "invoice_count")]
    per_customer = sold.groupBy("customer_id", *keys).agg(*sums)
    known = per_customer.join(customers.select("customer_id"), "customer_id", "left_semi")
    return known.groupBy(*keys).agg(*sums).withColumn("revenue", F.col("revenue").cast(SUM_MONEY))


def history_at_invoice(invoices: DataFrame, settled: DataFrame, payments: DataFrame) -> DataFrame:
    """The customer's payment history as it stood before each invoice's date.

    ``settled`` is the result of :func:`days_to_pay`. What happened is first
    summed per customer and day: an invoice counts on its date, a settlement
    on the day by which the invoice existed and was paid, a payment on its
    date. Running totals over these days give the history, so even a customer
    with a tenth of all invoices is one row a day there, and the invoices of
    one customer are spread by date when they look their day up.
    """
    kinds = [
        invoices.select("customer_id", F.col("invoice_date").alias("day"), F.lit(1).alias("issued")),
        settled.select(
            "customer_id",
            F.greatest("invoice_date", "settled_date").alias("day"),
            F.lit(1).alias("settled"),
            "days_to_pay",
            F.coalesce(F.col("days_late") > 0, F.lit(False)).cast("int").alias("late"),
        ),
        payments.select("customer_id", F.col("payment_date").alias("day"), F.col("payment_date").alias("paid_on")),
    ]
    happened = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kinds)
    totals = ["issued", "settled", "days_to_pay", "late"]
    daily = happened.groupBy("customer_id", "day").agg(*[F.sum(c).alias(c) for c in totals], F.max("paid_on").alias("paid_on"))
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    running = [*(F.sum(c).over(before).alias(c) for c in totals), F.max("paid_on").over(before).alias("paid_on")]
    known = daily.select("customer_id", F.col("day").alias("invoice_date"), *running)
    settled_before = F.nullif(F.col("settled"), F.lit(0))
    return invoices.join(known, ["customer_id", "invoice_date"]).select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        F.coalesce("issued", F.lit(0)).alias("prior_invoice_count"),
        F.coalesce("settled", F.lit(0)).alias("prior_settled_count"),
        (F.col("days_to_pay") / settled_before).alias("prior_avg_days_to_pay"),
        (F.col("late") / settled_before).alias("prior_late_share"),
        F.date_diff("invoice_date", "paid_on").alias("days_since_last_payment"),
    )


def rate_calendar(macro: DataFrame) -> DataFrame:
    """Each month's policy rate, and the sum of the rates of all days before the month.

    A month without a rate takes that of the latest month before it that has
    one, or the default. The calendar spans all four-digit years, so its size
    is fixed. The rates of any run of days add up from two of its rows,
    however long the run.
    """
    by_month = Window.orderBy("month")
    rates = known_by_month(macro, "bank_rate").select("month", F.coalesce("bank_rate", F.lit(MACRO_DEFAULTS["bank_rate"])).cast("decimal(5,4)").alias("rate"))
    earlier = F.sum(F.col("rate") * F.day(F.last_day("month"))).over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    return rates.select("month", "rate", F.coalesce(earlier, F.lit(0)).cast("decimal(18,4)").alias("rates_before"))


def late_payment_cost(invoices: DataFrame, settled: DataFrame, macro: DataFrame, as_of) -> DataFrame:
    """Late days of each customer's invoices, and what financing the money owed has cost on these days.

    Invoices paid late owed their amount from the day after the due date to
    the day they were settled; overdue ones have owed today's balance since.
    A day costs the sum owed times the policy rate of its month over 365.
    ``settled`` is the result of :func:`days_to_pay` with ``amount``.
    """
    owed = [
        settled.filter("days_late > 0").select("customer_id", "due_date", F.col("settled_date").alias("until"), F.col("amount").alias("owed")),
        invoices.filter("status = 'Overdue' AND balance > 0").select(
            "customer_id", "due_date", F.lit(as_of).cast("date").alias("until"), F.col("balance").alias("owed")
        ),
    ]
    late = owed[0].unionByName(owed[1])
    calendar = rate_calendar(macro)
    for day in ("due_date", "until"):
        rates = F.broadcast(calendar.select(F.col("month").alias("_month"), "rate", "rates_before"))
        through = (F.col("rates_before") + F.col("rate") * F.day(day)).alias(f"_{day}")
        late = late.join(rates, month_start(F.col(day)) == F.col("_month")).select(*late.columns, through)
    return late.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("late_invoice_count"),
        F.sum(F.date_diff("until", "due_date")).alias("late_days"),
        (F.sum(F.col("owed") * (F.col("_until") - F.col("_due_date"))).cast("double") / 365).alias("financing_cost"),
    )
