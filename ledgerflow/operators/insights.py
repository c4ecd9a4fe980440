"""The report's verdict sentences, as rules over measure columns.

Banded verdicts compare with NULL treated as 0. Every sentence is a native
expression evaluated next to the measures it reads.
"""

from __future__ import annotations

from functools import reduce
from operator import ge, le, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import one_decimal_percent, whole_dollars, whole_percent


def _z(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def collection_rate_insight(c: str = "collection_rate") -> Column:
    v = _z(c)
    return (
        F.when(v >= 0.85, F.lit("✓ Healthy — above 85% benchmark"))
        .when(v >= 0.70, F.lit("⚠ Watch — below 85% benchmark"))
        .otherwise(F.lit("✗ Critical — below 70%, immediate action needed"))
    )


def portfolio_health_insight(c: str = "overdue_rate") -> Column:
    v = _z(c)
    p = whole_percent(F.col(c))
    return (
        F.when(v > 0.20, F.concat(F.lit("✗ "), p, F.lit("% overdue — above 20% threshold")))
        .when(v > 0.10, F.concat(F.lit("⚠ "), p, F.lit("% overdue — monitor")))
        .otherwise(F.concat(F.lit("✓ "), p, F.lit("% overdue — portfolio healthy")))
    )


def gross_margin_insight(c: str = "gross_margin_proxy") -> Column:
    v = _z(c)
    return (
        F.when(v >= 0.50, F.lit("✓ Strong — above 50% benchmark for professional services"))
        .when(v >= 0.35, F.lit("⚠ Acceptable — above 35% minimum benchmark"))
        .otherwise(F.lit("✗ Below benchmark — review cost structure"))
    )


def dso_insight(c: str = "dso") -> Column:
    v = _z(c)
    return (
        F.when(v <= 45, F.lit("✓ Healthy — under 45-day benchmark"))
        .when(v <= 60, F.lit("⚠ Slow — above 45-day benchmark"))
        .otherwise(F.lit("✗ Critical — over 60 days, cash flow at risk"))
    )


def collection_efficiency_insight(c: str = "collection_efficiency") -> Column:
    v = _z(c)
    return (
        F.when(v >= 0.85, F.lit("✓ Strong collections process"))
        .when(v >= 0.70, F.lit("⚠ Room to improve — target 85%"))
        .otherwise(F.lit("✗ Collections process needs attention"))
    )


#: Each banded measure: how it compares with its bounds, and the bounds of 'good' and 'watch'.
LEVELS = {
    "collection_rate": (ge, 0.85, 0.70),
    "collection_efficiency": (ge, 0.85, 0.70),
    "gross_margin_proxy": (ge, 0.50, 0.35),
    "model_accuracy": (ge, 0.80, 0.65),
    "dso": (le, 45.0, 60.0),
    "overdue_rate": (le, 0.10, 0.20),
    "value_at_risk_pct": (lt, 0.10, 0.20),
}


def level(measure: str) -> Column:
    """'good', 'watch' or 'bad' for a measure's column; NULL counts as 0."""
    holds, good, watch = LEVELS[measure]
    v = _z(measure)
    return F.when(holds(v, F.lit(good)), "good").when(holds(v, F.lit(watch)), "watch").otherwise("bad")


def scorecard(*cards: DataFrame) -> DataFrame:
    """One row per banded measure in the one-row ``cards``: its value and level."""
    rows = [
        card.select(F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"), level(m).alias("level"))
            for m in card.columns if m in LEVELS
        ])))
        for card in cards
    ]
    return reduce(DataFrame.unionByName, rows)


def kpi_insights(kpis: DataFrame) -> DataFrame:
    return kpis.select(
        collection_rate_insight().alias("collection_rate_insight"),
        portfolio_health_insight().alias("portfolio_health_insight"),
        gross_margin_insight().alias("gross_margin_insight"),
        dso_insight().alias("dso_insight"),
        collection_efficiency_insight().alias("collection_efficiency_insight"),
    )


def risk_insights(risk: DataFrame) -> DataFrame:
    n = F.coalesce(F.col("high_risk_invoice_count"), F.lit(0)).cast("bigint").cast("string")
    v = whole_dollars(F.col("value_at_risk"))
    pct = _z("value_at_risk_pct")
    return risk.select(
        F.concat(n, F.lit(" invoices at risk — "), v, F.lit(" exposed")).alias("risk_count_insight"),
        F.concat(n, F.lit(" high-risk invoices totalling "), v, F.lit(" — sorted by overdue probability")).alias(
            "collections_insight"
        ),
        F.when(pct >= 0.20, F.lit("✗ High exposure — over 20% of AR at risk"))
        .when(pct >= 0.10, F.lit("⚠ Moderate exposure — monitor closely"))
        .otherwise(F.lit("✓ Low exposure — under 10% of AR at risk"))
        .alias("risk_value_insight"),
    )


def revenue_trend_insight(c: str = "revenue_mom_pct") -> Column:
    v = F.col(c)
    return (
        F.when(v > 0.05, F.concat(F.lit("▲ Growing — up "), one_decimal_percent(F.abs(v)), F.lit(" vs last month")))
        .when(v < -0.05, F.concat(F.lit("▼ Declining — down "), one_decimal_percent(F.abs(v)), F.lit(" vs last month")))
        .otherwise(F.lit("→ Stable — revenue flat vs last month"))
    )


def model_accuracy_insight(c: str = "model_accuracy") -> Column:
    v = _z(c)
    return (
        F.when(v >= 0.80, F.lit("✓ High confidence — predictions are reliable"))
        .when(v >= 0.65, F.lit("⚠ Moderate confidence — use with judgement"))
        .otherwise(F.lit("✗ Low confidence — retrain model with more data"))
    )


def forecast_insights(forecast: DataFrame) -> DataFrame:
    """12-month Base total and the Upside minus Stress spread, as sentences."""
    def total(scenario: str) -> Column:
        return F.sum(F.when(F.col("scenario") == scenario, F.col("forecast_revenue")))

    agg = forecast.agg(
        total("Base").alias("_base"),
        (F.coalesce(total("Upside"), F.lit(0)) - F.coalesce(total("Stress"), F.lit(0))).alias("_spread"),
    )
    return agg.select(
        F.concat(F.lit("Base scenario projects "), whole_dollars(F.col("_base")), F.lit(" over 12 months")).alias(
            "forecast_insight"
        ),
        F.concat(F.lit("Stress vs Upside variance: "), whole_dollars(F.col("_spread"))).alias(
            "scenario_variance_insight"
        ),
    )
