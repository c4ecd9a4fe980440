"""Calendar time intelligence: to-date totals, prior periods, moving sums.

Facts are first aggregated to one row per (keys, period); everything after
that works on this small table, whose size is bounded by the calendar and the
number of keys rather than by the ledger. The aggregate is joined to a
gap-free spine of periods so that a period without invoices is still a period
(with NULL revenue), and windows use a period *index* with range frames, so
"the previous month" means the calendar month before, never the previous row.

Rules: a sum over no rows is NULL; in ``+`` and ``-`` one NULL side acts as 0;
ratios with an empty or zero denominator are NULL; a moving average divides
by the full window length (always 3 or 6). A date slicer may pick output
periods afterwards, but the look-back always uses the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.nulls import blank_add, blank_sub, ratio
from ..functions.rules import growth_flag, month_start, quarter_start, trend_arrow
from ..sources.store import work_root

SUM_MONEY = "decimal(28,2)"
CHANGE_MONEY = "decimal(29,2)"

_STEP = {"day": "1 day", "month": "1 month", "quarter": "3 months"}


def _period_start(d: Column, grain: str) -> Column:
    if grain == "day":
        return d
    if grain == "month":
        return month_start(d)
    if grain == "quarter":
        return quarter_start(d)
    raise ValueError(grain)


def _index(p: Column, grain: str) -> Column:
    """Consecutive integer per period, so range frames count calendar periods."""
    if grain == "day":
        return F.unix_date(p)
    if grain == "month":
        return F.year(p) * 12 + F.month(p) - 1
    return F.year(p) * 4 + F.quarter(p) - 1


def period_totals(
    facts: DataFrame,
    grain: str,
    values: dict[str, Column],
    by: tuple[str, ...] = (),
    date_col: str = "invoice_date",
) -> DataFrame:
    """Aggregates per (keys, period) on a gap-free spine from the first to the last period.

    The aggregate is checkpointed to the shared folder: it is small (keys x
    periods), and the spine bounds, the spine join and the windows all read
    it, so the facts behind it are scanned and shuffled once. Every key gets
    every period of the whole ledger's range.
    """
    start = _period_start(F.col(date_col), grain)
    work_root(facts.sparkSession)
    agg = facts.groupBy(*by, start.alias("period")).agg(*[v.alias(k) for k, v in values.items()]).checkpoint()
    lo = agg.agg(F.min("period")).scalar()
    hi = agg.agg(F.max("period")).scalar()
    seq = F.explode(F.sequence(lo, hi, F.expr(f"INTERVAL {_STEP[grain]}"))).alias("period")
    if by:
        # Keys compare null-safely: a NULL key (such as an unknown country) is its own series.
        spine = agg.select(*by).distinct().select(*by, seq).alias("_spine")
        cond = F.col("_spine.period") == F.col("_agg.period")
        for k in by:
            cond = cond & F.col(f"_spine.{k}").eqNullSafe(F.col(f"_agg.{k}"))
        joined = spine.join(agg.alias("_agg"), cond, "left").select(
            *[F.col(f"_spine.{k}").alias(k) for k in by],
            F.col("_spine.period").alias("period"),
            *[F.col(f"_agg.{c}").alias(c) for c in values],
        )
    else:
        spine = agg.sparkSession.range(1).select(seq)
        joined = spine.join(agg, ["period"], "left")
    return joined.withColumn("_idx", _index(F.col("period"), grain))


def _sum_over(col: str, w: Window) -> Column:
    return F.sum(col).over(w)


def month_trends(facts: DataFrame, by: tuple[str, ...] = (), value: Column | None = None) -> DataFrame:
    """Monthly revenue with prior periods, changes, moving sums and to-date totals."""
    value = value if value is not None else F.sum("amount")
    t = period_totals(facts, "month", {"revenue": value}, by)
    w = Window.partitionBy(*by).orderBy("_idx")
    quarter = Window.partitionBy(*by, F.year("period"), F.quarter("period")).orderBy("_idx").rowsBetween(
        Window.unboundedPreceding, 0
    )
    year = Window.partitionBy(*by, F.year("period")).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    # The whole previous calendar quarter: all months whose quarter index is one less.
    by_quarter = Window.partitionBy(*by).orderBy("_q").rangeBetween(-1, -1)
    t = t.withColumn("_q", F.year("period") * 4 + F.quarter("period") - 1).withColumn(
        "revenue_prior_quarter", F.sum("revenue").over(by_quarter)
    )
    out = t.select(
        *by,
        F.col("period").alias("month"),
        F.col("revenue").cast(SUM_MONEY).alias("revenue"),
        _sum_over("revenue", w.rangeBetween(-1, -1)).cast(SUM_MONEY).alias("revenue_prior_month"),
        F.col("revenue_prior_quarter").cast(SUM_MONEY).alias("revenue_prior_quarter"),
        _sum_over("revenue", w.rangeBetween(-12, -12)).cast(SUM_MONEY).alias("revenue_prior_year"),
        (_sum_over("revenue", w.rangeBetween(-2, 0)).cast("double") / 3.0).alias("revenue_ma3"),
        (_sum_over("revenue", w.rangeBetween(-5, 0)).cast("double") / 6.0).alias("revenue_ma6"),
        _sum_over("revenue", w.rangeBetween(-11, 0)).cast(SUM_MONEY).alias("revenue_rolling_12m"),
        _sum_over("revenue", quarter).cast(SUM_MONEY).alias("revenue_qtd"),
        _sum_over("revenue", year).cast(SUM_MONEY).alias("revenue_ytd"),
    )
    mom = blank_sub(F.col("revenue"), F.col("revenue_prior_month")).cast(CHANGE_MONEY)
    yoy = blank_sub(F.col("revenue"), F.col("revenue_prior_year")).cast(CHANGE_MONEY)
    return (
        out.withColumn("revenue_mom_change", mom)
        .withColumn("revenue_mom_pct", ratio(F.col("revenue_mom_change"), F.col("revenue_prior_month")))
        .withColumn("revenue_yoy_change", yoy)
        .withColumn("revenue_yoy_pct", ratio(F.col("revenue_yoy_change"), F.col("revenue_prior_year")))
        .withColumn("revenue_growth_flag", growth_flag(F.col("revenue_mom_change")))
        .withColumn("revenue_trend_arrow", trend_arrow(F.col("revenue_mom_change")))
    )


MONTH_TREND_COLUMNS = [
    "month",
    "revenue",
    "revenue_prior_month",
    "revenue_mom_change",
    "revenue_mom_pct",
    "revenue_prior_quarter",
    "revenue_prior_year",
    "revenue_yoy_change",
    "revenue_yoy_pct",
    "revenue_ma3",
    "revenue_ma6",
    "revenue_rolling_12m",
    "revenue_qtd",
    "revenue_ytd",
    "revenue_growth_flag",
    "revenue_trend_arrow",
]


def revenue_month_trends(facts: DataFrame) -> DataFrame:
    return month_trends(facts).select(*MONTH_TREND_COLUMNS)


def revenue_trends_by(facts: DataFrame, by: tuple[str, ...] = ("country",)) -> DataFrame:
    """Monthly trends per key; every key spans the whole ledger's month range."""
    return month_trends(facts, by).select(
        *by,
        "month",
        "revenue",
        "revenue_prior_month",
        "revenue_mom_change",
        "revenue_ma3",
        "revenue_rolling_12m",
        "revenue_ytd",
    )


def revenue_quarter_trends(facts: DataFrame) -> DataFrame:
    t = period_totals(facts, "quarter", {"revenue": F.sum("amount")})
    w = Window.orderBy("_idx")
    year = Window.partitionBy(F.year("period")).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    out = t.select(
        F.col("period").alias("quarter_start"),
        F.col("revenue").cast(SUM_MONEY).alias("revenue"),
        _sum_over("revenue", w.rangeBetween(-1, -1)).cast(SUM_MONEY).alias("revenue_prior_quarter"),
        _sum_over("revenue", w.rangeBetween(-4, -4)).cast(SUM_MONEY).alias("revenue_prior_year"),
        _sum_over("revenue", year).cast(SUM_MONEY).alias("revenue_ytd"),
    )
    qoq = blank_sub(F.col("revenue"), F.col("revenue_prior_quarter")).cast(CHANGE_MONEY)
    return out.withColumn("revenue_qoq_change", qoq).withColumn(
        "revenue_qoq_pct", ratio(F.col("revenue_qoq_change"), F.col("revenue_prior_quarter"))
    ).select(
        "quarter_start",
        "revenue",
        "revenue_prior_quarter",
        "revenue_qoq_change",
        "revenue_qoq_pct",
        "revenue_prior_year",
        "revenue_ytd",
    )


def _daily_to_date(facts: DataFrame, value: Column, name: str, short: str) -> DataFrame:
    """A daily sum as ``name``, with running month-, quarter- and year-to-date totals."""
    t = period_totals(facts, "day", {name: value})

    def running(*parts: Column) -> Window:
        return Window.partitionBy(*parts).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)

    y, q, m = F.year("period"), F.quarter("period"), F.month("period")
    return t.select(
        F.col("period").alias("day"),
        F.col(name).cast(SUM_MONEY).alias(name),
        _sum_over(name, running(y, m)).cast(SUM_MONEY).alias(f"{short}_mtd"),
        _sum_over(name, running(y, q)).cast(SUM_MONEY).alias(f"{short}_qtd"),
        _sum_over(name, running(y)).cast(SUM_MONEY).alias(f"{short}_ytd"),
    )


def revenue_daily_to_date(facts: DataFrame) -> DataFrame:
    """Daily revenue with its totals to date."""
    return _daily_to_date(facts, F.sum("amount"), "revenue", "revenue")


def ar_daily_to_date(facts: DataFrame) -> DataFrame:
    """Today's open balance by invoice day, with its totals to date."""
    return _daily_to_date(facts, F.sum(F.when(F.col("balance") > 0, F.col("balance"))), "outstanding_ar", "ar")


def revenue_prior_year_daily(facts: DataFrame) -> DataFrame:
    """Daily revenue against the same month and day a year earlier (29 Feb uses 28 Feb)."""
    t = period_totals(facts, "day", {"revenue": F.sum("amount")})
    prior = t.select(F.col("period").alias("_prior_day"), F.col("revenue").alias("revenue_prior_year"))
    joined = t.withColumn("_prior_day", F.add_months(F.col("period"), -12)).join(prior, "_prior_day", "left")
    out = joined.select(
        F.col("period").alias("day"),
        F.col("revenue").cast(SUM_MONEY).alias("revenue"),
        F.col("revenue_prior_year").cast(SUM_MONEY).alias("revenue_prior_year"),
    )
    change = blank_sub(F.col("revenue"), F.col("revenue_prior_year")).cast(CHANGE_MONEY)
    return out.withColumn("revenue_yoy_change", change).withColumn(
        "revenue_yoy_pct", ratio(F.col("revenue_yoy_change"), F.col("revenue_prior_year"))
    )


def ar_month_trends(facts: DataFrame) -> DataFrame:
    """Today's open balance grouped by invoice month, with prior periods and turnover."""
    t = period_totals(
        facts,
        "month",
        {
            "outstanding_ar": F.sum(F.when(F.col("balance") > 0, F.col("balance"))),
            "_revenue": F.sum("amount"),
        },
    )
    w = Window.orderBy("_idx")
    quarter = Window.partitionBy(F.year("period"), F.quarter("period")).orderBy("_idx").rowsBetween(
        Window.unboundedPreceding, 0
    )
    year = Window.partitionBy(F.year("period")).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    out = t.select(
        F.col("period").alias("month"),
        F.col("outstanding_ar").cast(SUM_MONEY).alias("outstanding_ar"),
        _sum_over("outstanding_ar", w.rangeBetween(-1, -1)).cast(SUM_MONEY).alias("ar_prior_month"),
        _sum_over("outstanding_ar", w.rangeBetween(-12, -12)).cast(SUM_MONEY).alias("ar_prior_year"),
        _sum_over("outstanding_ar", quarter).cast(SUM_MONEY).alias("ar_qtd"),
        _sum_over("outstanding_ar", year).cast(SUM_MONEY).alias("ar_ytd"),
        F.col("_revenue"),
    )
    average_ar = blank_add(F.col("outstanding_ar"), F.col("ar_prior_month")).cast("double") / 2.0
    return out.withColumn("ar_turnover", ratio(F.col("_revenue"), average_ar)).drop("_revenue")
