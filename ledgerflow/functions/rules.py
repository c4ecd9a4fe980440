"""Business rules as Spark ``Column`` expressions.

Thresholds are arguments whose defaults are the reporting rules; every rule is
a native expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

AGING_BUCKETS = ["Current", "1-30 Days", "31-60 Days", "61-90 Days", "90+ Days"]
"""Aging bucket labels, from not yet due to more than 90 days late."""

RISK_TIERS = ["Low", "Medium", "High"]


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, date):
        return F.lit(value)
    return F.to_date(F.lit(value))


def invoice_status(balance: Column, due_date: Column, as_of) -> Column:
    """'Paid' when nothing is owed; 'Open' until the due date; then 'Overdue'.

    A negative balance (a credit) is never Paid, and an invoice without a due
    date stays Open.
    """
    return (
        F.when(balance == 0, F.lit("Paid"))
        .when(due_date.isNull() | (due_date >= _date(as_of)), F.lit("Open"))
        .otherwise(F.lit("Overdue"))
    )


def days_past_due(due_date: Column, as_of) -> Column:
    """Days from the due date to ``as_of``; negative before it, NULL without one."""
    return F.datediff(_date(as_of), due_date)


def aging_bucket(days: Column) -> Column:
    """Bucket of days past due; NULL days (no due date) fall in the last bucket."""
    return (
        F.when(days <= 0, F.lit(AGING_BUCKETS[0]))
        .when(days <= 30, F.lit(AGING_BUCKETS[1]))
        .when(days <= 60, F.lit(AGING_BUCKETS[2]))
        .when(days <= 90, F.lit(AGING_BUCKETS[3]))
        .otherwise(F.lit(AGING_BUCKETS[4]))
    )


def risk_tier(p: Column, medium: float = 0.30, high: float = 0.60) -> Column:
    """[0, medium) Low, [medium, high) Medium, otherwise High."""
    return F.when(p < medium, F.lit("Low")).when(p < high, F.lit("Medium")).otherwise(F.lit("High"))


def estimated_delay_days(p: Column, threshold: float = 0.30, horizon_days: int = 60) -> Column:
    """Whole days of expected delay: floor(60 p) above the Medium threshold, else 0."""
    return F.when(p > threshold, F.floor(p * horizon_days)).otherwise(F.lit(0)).cast("int")


def financing_cost(balance: Column, annual_rate: Column) -> Column:
    """Daily cost of carrying the balance at the annual rate, half-even to cents."""
    daily = balance.cast("double") * annual_rate.cast("double") / F.lit(365.0)
    return F.bround(daily, 2).cast("decimal(10,2)")


def anomaly_reason(
    flagged: Column,
    amount: Column,
    overdue_rate: Column,
    terms: Column,
    amount_threshold: float = 20_000.0,
) -> Column:
    """Reason shown for a flagged invoice; NULL when it is not flagged."""
    return (
        F.when(~flagged, F.lit(None).cast("string"))
        .when(amount > amount_threshold, F.lit("Invoice amount significantly above customer average"))
        .when(overdue_rate > 0.5, F.lit("Customer overdue rate exceeds 50%"))
        .when(terms > 60, F.lit("Unusually extended payment terms"))
        .otherwise(F.lit("Statistical outlier across multiple dimensions"))
    )


def growth_flag(change: Column) -> Column:
    """'Growing' or 'Declining' by the sign of a change; NULL or 0 is 'Flat'."""
    return F.when(change > 0, F.lit("Growing")).when(change < 0, F.lit("Declining")).otherwise(F.lit("Flat"))


def trend_arrow(change: Column) -> Column:
    return F.when(change > 0, F.lit("▲")).when(change < 0, F.lit("▼")).otherwise(F.lit("—"))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")
