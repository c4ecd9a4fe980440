"""The report's date dimension: one row per day with its date attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _d(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def date_dimension(spark: SparkSession, start, end, as_of) -> DataFrame:
    """Days from ``start`` to ``end`` inclusive; flags are relative to ``as_of``.

    ``start`` and ``end`` may be dates or scalar-subquery Columns; the day
    count is bounded by the calendar range, not by the data volume.
    """
    days = spark.range(1).select(F.explode(F.sequence(_d(start), _d(end))).alias("date"))
    return with_date_attributes(days, "date", as_of)


def with_date_attributes(days: DataFrame, col: str, as_of) -> DataFrame:
    d = F.col(col)
    a = _d(as_of)
    prior_month = F.add_months(F.trunc(a, "month"), -1)
    return days.select(
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")).alias("quarter_label"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.date_format(d, "MMM yyyy").alias("month_year"),
        F.weekofyear(d).alias("week_number"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekday(d).isin(5, 6).alias("is_weekend"),
        (~F.weekday(d).isin(5, 6)).alias("is_weekday"),
        ((F.year(d) == F.year(a)) & (F.month(d) == F.month(a))).alias("is_current_month"),
        (F.year(d) == F.year(a)).alias("is_current_year"),
        ((F.year(d) == F.year(prior_month)) & (F.month(d) == F.month(prior_month))).alias("is_prior_month"),
        ((F.year(d) == F.year(a) - 1) & (F.month(d) == F.month(a))).alias("is_prior_year"),
        (F.year(d) * 100 + F.month(d)).alias("year_month_sort"),
    )
