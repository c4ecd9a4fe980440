"""Report measures as aggregate ``Column``s, evaluated at any grain.

A measure is a function of a :class:`Slicers` mask that returns one
aggregate expression; :func:`kpis` evaluates any set of them in a single
``groupBy(*by).agg`` pass. Slicer semantics follow the report:

- the date slicer picks rows for every measure (it is applied as a filter);
- the status and risk-tier slicers are applied *inside* each aggregate, and a
  measure that has its own status condition ignores the status slicer (its
  own filter replaces it), so ``overdue_amount`` still sums Overdue invoices
  while the slicer shows only Paid ones.

Sums and counts over no rows are NULL, ``+``/``-`` treat one NULL side as 0,
and ratios with an empty or zero denominator are NULL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.nulls import blank_sub, count_where, ratio, sum_where

SUM_MONEY = "decimal(28,2)"


@dataclass(frozen=True)
class Slicers:
    """Report slicers: inclusive invoice-date range, statuses, risk tiers and forecast scenarios."""

    start: date | None = None
    end: date | None = None
    statuses: tuple[str, ...] | None = None
    tiers: tuple[str, ...] | None = None
    scenarios: tuple[str, ...] | None = None

    def date_filter(self, date_col: str = "invoice_date") -> Column:
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & (F.col(date_col) >= F.lit(self.start))
        if self.end is not None:
            cond = cond & (F.col(date_col) <= F.lit(self.end))
        return cond

    def status_mask(self) -> Column:
        return F.col("status").isin(*self.statuses) if self.statuses is not None else F.lit(True)

    def tier_mask(self) -> Column:
        return F.col("risk_tier").isin(*self.tiers) if self.tiers is not None else F.lit(True)

    def mask(self, own_status: bool = False) -> Column:
        m = self.tier_mask()
        return m if own_status else m & self.status_mask()


NO_SLICERS = Slicers()


def _money_sum(value: Column, cond: Column) -> Column:
    return sum_where(value, cond).cast(SUM_MONEY)


def _count(cond: Column) -> Column:
    return count_where(cond).cast("bigint")


# Base measures: each maps slicers to an aggregate Column.
def total_revenue(s: Slicers) -> Column:
    return _money_sum(F.col("amount"), s.mask())


def outstanding_ar(s: Slicers) -> Column:
    return _money_sum(F.col("balance"), s.mask() & (F.col("balance") > 0))


def overdue_amount(s: Slicers) -> Column:
    return _money_sum(F.col("balance"), s.mask(own_status=True) & (F.col("status") == "Overdue"))


def invoice_count(s: Slicers) -> Column:
    return _count(s.mask())


def paid_invoice_count(s: Slicers) -> Column:
    return _count(s.mask(own_status=True) & (F.col("status") == "Paid"))


def open_invoice_count(s: Slicers) -> Column:
    return _count(s.mask(own_status=True) & (F.col("status") == "Open"))


def overdue_invoice_count(s: Slicers) -> Column:
    return _count(s.mask(own_status=True) & (F.col("status") == "Overdue"))


def active_customers(s: Slicers) -> Column:
    n = F.count_distinct(F.when(s.mask(), F.col("customer_id")))
    return F.when(n > 0, n).cast("bigint")


def high_risk_invoice_count(s: Slicers) -> Column:
    return _count(s.mask() & (F.col("risk_tier") == "High"))


def medium_risk_invoice_count(s: Slicers) -> Column:
    return _count(s.mask() & (F.col("risk_tier") == "Medium"))


def value_at_risk(s: Slicers) -> Column:
    return _money_sum(F.col("balance"), s.mask() & (F.col("risk_tier") == "High"))


def daily_financing_cost(s: Slicers) -> Column:
    return sum_where(F.col("implicit_cost_at_current_rate"), s.mask() & (F.col("risk_tier") == "High")).cast(
        "decimal(20,2)"
    )


def high_risk_customer_count(s: Slicers) -> Column:
    n = F.count_distinct(F.when(s.mask() & (F.col("risk_tier") == "High"), F.col("customer_id")))
    return F.when(n > 0, n).cast("bigint")


BASE: dict[str, Callable[[Slicers], Column]] = {
    "total_revenue": total_revenue,
    "outstanding_ar": outstanding_ar,
    "overdue_amount": overdue_amount,
    "invoice_count": invoice_count,
    "paid_invoice_count": paid_invoice_count,
    "open_invoice_count": open_invoice_count,
    "overdue_invoice_count": overdue_invoice_count,
    "active_customers": active_customers,
    "high_risk_invoice_count": high_risk_invoice_count,
    "medium_risk_invoice_count": medium_risk_invoice_count,
    "value_at_risk": value_at_risk,
    "daily_financing_cost": daily_financing_cost,
    "high_risk_customer_count": high_risk_customer_count,
}

# Derived measures: expressions over base measure columns after aggregation.
DERIVED: dict[str, tuple[tuple[str, ...], Callable[[], Column]]] = {
    "collection_rate": (
        ("total_revenue", "outstanding_ar"),
        lambda: ratio(blank_sub(F.col("total_revenue"), F.col("outstanding_ar")), F.col("total_revenue")),
    ),
    "overdue_rate": (
        ("overdue_invoice_count", "invoice_count"),
        lambda: ratio(F.col("overdue_invoice_count"), F.col("invoice_count")),
    ),
    "dso": (
        ("outstanding_ar", "total_revenue"),
        lambda: ratio(F.col("outstanding_ar"), F.col("total_revenue")) * F.lit(365.0),
    ),
    "gross_margin_proxy": (
        ("total_revenue", "overdue_amount"),
        lambda: ratio(blank_sub(F.col("total_revenue"), F.col("overdue_amount")), F.col("total_revenue")),
    ),
    "collection_efficiency": (
        ("paid_invoice_count", "invoice_count"),
        lambda: ratio(F.col("paid_invoice_count"), F.col("invoice_count")),
    ),
    "average_invoice_value": (
        ("total_revenue", "invoice_count"),
        lambda: ratio(F.col("total_revenue"), F.col("invoice_count")),
    ),
    "revenue_per_customer": (
        ("total_revenue", "active_customers"),
        lambda: ratio(F.col("total_revenue"), F.col("active_customers")),
    ),
    "value_at_risk_pct": (
        ("value_at_risk", "outstanding_ar"),
        lambda: ratio(F.col("value_at_risk"), F.col("outstanding_ar")),
    ),
}

LEDGER_KPIS = [
    "total_revenue",
    "outstanding_ar",
    "collection_rate",
    "active_customers",
    "overdue_amount",
    "paid_invoice_count",
    "open_invoice_count",
    "overdue_invoice_count",
    "overdue_rate",
    "dso",
    "gross_margin_proxy",
    "collection_efficiency",
    "average_invoice_value",
    "revenue_per_customer",
]


def kpis(
    facts: DataFrame,
    measures: list[str],
    by: tuple[str | Column, ...] = (),
    slicers: Slicers = NO_SLICERS,
    date_col: str = "invoice_date",
) -> DataFrame:
    """Evaluate named measures per group in one aggregation pass."""
    needed: list[str] = []
    for m in measures:
        deps = DERIVED[m][0] if m in DERIVED else (m,)
        for d in deps:
            if d not in needed:
                needed.append(d)
    rows = facts.filter(slicers.date_filter(date_col)) if (slicers.start or slicers.end) else facts
    grouped = rows.groupBy(*by) if by else rows.groupBy()
    agg = grouped.agg(*[BASE[m](slicers).alias(m) for m in needed])
    out = agg
    for m in measures:
        if m in DERIVED:
            out = out.withColumn(m, DERIVED[m][1]())
    key_cols = [c for c in agg.columns if c not in needed]
    return out.select(*key_cols, *measures)
