"""The ledger in one currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import month_start
from .macro import known_by_month
from .staging import SUM_MONEY


def restated_in_cad(invoices: DataFrame, macro: DataFrame, as_of) -> DataFrame:
    """Billed and owed money per invoice month and currency, also in Canadian dollars.

    ``invoices`` has ``currency``. Billing is converted at the rate of its
    month; what is owed at today's rate, and the gain is what this makes out
    against the rate of the invoice's month. Amounts are converted to cents one
    by one. A sum over any amount without a rate is NULL.
    """
    rates = known_by_month(macro, "usd_cad")
    today = rates.filter(F.col("month") == month_start(F.lit(as_of).cast("date"))).select("usd_cad").scalar()

    def rate(usd: Column) -> Column:
        return F.when(F.col("currency") == "CAD", F.lit(1).cast("decimal(8,4)")).when(F.col("currency") == "USD", usd)

    rows = (
        invoices.withColumn("month", month_start(F.col("invoice_date")))
        .join(F.broadcast(rates), "month", "left")
        .select("month", "currency", "amount", F.greatest("balance", F.lit(0)).alias("owed"), rate(F.col("usd_cad")).alias("then"), rate(today).alias("now"))
    )

    def cad(money: str, at: str) -> Column:
        return F.round(F.col(money) * F.col(at), 2).cast("decimal(20,2)")

    def cad_owed(at: str) -> Column:
        return F.when(F.col("owed") == 0, F.lit(0)).otherwise(cad("owed", at))

    def whole(value: str) -> Column:
        return F.when(F.count(value) == F.count(F.lit(1)), F.sum(value)).cast(SUM_MONEY)

    converted = rows.select(
        "month", "currency", "amount", "owed", cad("amount", "then").alias("billed_cad"), cad_owed("now").alias("owed_cad"), cad_owed("then").alias("owed_then")
    )
    return (
        converted.groupBy("month", "currency")
        .agg(
            F.sum("amount").cast(SUM_MONEY).alias("billed"),
            F.sum("owed").cast(SUM_MONEY).alias("owed"),
            *[whole(c).alias(c) for c in ("billed_cad", "owed_cad", "owed_then")],
        )
        .select("month", "currency", "billed", "owed", "billed_cad", "owed_cad", (F.col("owed_cad") - F.col("owed_then")).cast(SUM_MONEY).alias("exchange_gain"))
    )
