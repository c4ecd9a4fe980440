"""Customer payment history and the model feature tables.

``customer_history`` defines its measures over every (invoice, payment) pair
of a customer, since payments are linked to customers and not to invoices.
Materialising the pairs costs n x m rows per customer (and the largest
customer holds a tenth of the ledger), so each measure uses its closed form
over two per-customer aggregates instead: the mean over pairs of
``payment_day - invoice_day`` is ``mean(payment_day) - mean(invoice_day)``,
and a pair count or pair sum of invoice values is the invoice figure times
``max(m, 1)`` (a left join keeps invoices without payments once). Both
aggregates combine map-side before the shuffle, so the hot customer never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import month_start

CLASSIFIER_FEATURES = [
    "amount",
    "payment_terms_days",
    "customer_avg_days_to_pay",
    "customer_historical_overdue_rate",
    "customer_invoice_count",
    "invoice_month",
    "invoice_quarter",
    "bank_rate",
    "cpi",
    "sector_index",
    "customer_current_balance",
    "days_since_last_payment",
]
"""The classifier's twelve features, in model order."""

ANOMALY_FEATURES = [
    "amount",
    "payment_terms_days",
    "customer_avg_days_to_pay",
    "customer_historical_overdue_rate",
    "invoice_month",
]

NO_PAYMENT_DAYS = 999
"""Days since last payment used for a customer that never paid."""


def _epoch_day(d: Column) -> Column:
    return F.unix_date(d).cast("double")


def customer_history(invoices: DataFrame, payments: DataFrame, as_of, mode: str = "pairs") -> DataFrame:
    """Per-customer history over all invoice-payment pairs of the customer.

    ``mode='pairs'`` reports the pair-inflated invoice count and balance
    (n x max(m, 1)); ``mode='corrected'`` reports the true n and balance.
    Customers with payments but no invoices are left out.
    """
    if mode not in ("pairs", "corrected"):
        raise ValueError(f"unknown mode {mode!r}")
    inv = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("balance").alias("_balance"),
        F.avg(_epoch_day(F.col("invoice_date"))).alias("_inv_day"),
        F.count_if(F.col("status") == "Overdue").alias("_overdue"),
    )
    pay = payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_m"),
        F.avg(_epoch_day(F.col("payment_date"))).alias("_pay_day"),
        F.max("payment_date").alias("_last_payment"),
    )
    joined = inv.join(pay, "customer_id", "left")
    fan = F.greatest(F.coalesce(F.col("_m"), F.lit(0)), F.lit(1)) if mode == "pairs" else F.lit(1)
    as_of_col = F.lit(as_of).cast("date")
    return joined.select(
        "customer_id",
        (F.col("_pay_day") - F.col("_inv_day")).alias("avg_days_to_pay"),
        (F.col("_overdue").cast("double") / F.col("_n").cast("double")).alias("historical_overdue_rate"),
        (F.col("_n") * fan).cast("bigint").alias("invoice_count"),
        (F.col("_balance") * fan).cast("decimal(38,2)" if mode == "pairs" else "decimal(28,2)").alias(
            "current_balance"
        ),
        F.datediff(as_of_col, F.col("_last_payment")).alias("days_since_last_payment"),
    )


def macro_for_months(macro: DataFrame) -> DataFrame:
    """The three model indicators keyed by month.

    The macro table has one row per month, so it is bounded by the calendar,
    not by the ledger, and is broadcast to every join that uses it.
    """
    return F.broadcast(macro.select(F.col("indicator_date").alias("_month"), "bank_rate", "cpi", "sector_index"))


def invoice_features(invoices: DataFrame, payments: DataFrame, macro: DataFrame, as_of) -> DataFrame:
    """Model features for every staged invoice (orphans kept).

    History comes from the pair-inflated customer history; missing values
    become 0, except days since last payment, which becomes 999. Terms stay
    NULL when there is no due date.
    """
    history = customer_history(invoices, payments, as_of, mode="pairs")
    base = invoices.select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "due_date",
        "amount",
        "balance",
        "status",
        F.datediff(F.col("due_date"), F.col("invoice_date")).alias("payment_terms_days"),
        F.month("invoice_date").alias("invoice_month"),
        F.quarter("invoice_date").alias("invoice_quarter"),
        month_start(F.col("invoice_date")).alias("_month"),
    )
    joined = base.join(history, "customer_id", "left").join(macro_for_months(macro), "_month", "left")
    return joined.select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "due_date",
        "amount",
        "balance",
        "status",
        "payment_terms_days",
        "invoice_month",
        "invoice_quarter",
        F.coalesce(F.col("avg_days_to_pay"), F.lit(0.0)).alias("customer_avg_days_to_pay"),
        F.coalesce(F.col("historical_overdue_rate"), F.lit(0.0)).alias("customer_historical_overdue_rate"),
        F.coalesce(F.col("invoice_count"), F.lit(0)).cast("bigint").alias("customer_invoice_count"),
        F.coalesce(F.col("current_balance"), F.lit(0)).cast("decimal(38,2)").alias("customer_current_balance"),
        F.coalesce(F.col("days_since_last_payment"), F.lit(NO_PAYMENT_DAYS)).alias("days_since_last_payment"),
        F.coalesce(F.col("bank_rate"), F.lit(0)).cast("decimal(5,4)").alias("bank_rate"),
        F.coalesce(F.col("cpi"), F.lit(0)).cast("decimal(6,2)").alias("cpi"),
        F.coalesce(F.col("sector_index"), F.lit(0)).cast("decimal(8,2)").alias("sector_index"),
    )


def revenue_series(invoices: DataFrame, customers: DataFrame, macro: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Monthly revenue ``(ds, y)`` with the month's rate, CPI and sector index.

    Invoices of unknown customers are left out; months without invoices are
    absent; missing macro values stay NULL. ``by`` names customer columns
    (such as ``country``) to build one series per key.
    """
    known = invoices.join(customers.select("customer_id", *by), "customer_id", "inner") if by else invoices.join(
        customers.select("customer_id"), "customer_id", "left_semi"
    )
    monthly = known.groupBy(*by, month_start(F.col("invoice_date")).alias("ds")).agg(
        F.sum("amount").cast("double").alias("y")
    )
    m = macro_for_months(macro)
    return monthly.join(m, monthly["ds"] == m["_month"], "left").select(
        *by,
        "ds",
        "y",
        F.col("bank_rate").cast("double").alias("bank_rate"),
        F.col("cpi").cast("double").alias("cpi"),
        F.col("sector_index").cast("double").alias("sector_index"),
    )


def _as_doubles(cols: list[str]) -> list[Column]:
    return [F.col(c).cast("double").alias(c) for c in cols]


def training_rows(features: DataFrame, as_of, lag_days: int = 90) -> DataFrame:
    """Labelled rows: Paid or Overdue invoices dated more than ``lag_days`` before ``as_of``.

    Label 1 means the invoice went overdue. History must be built over all
    invoices before this filter, which ``invoice_features`` does.
    """
    cutoff = F.date_sub(F.lit(as_of).cast("date"), lag_days)
    return features.filter((F.col("invoice_date") < cutoff) & F.col("status").isin("Paid", "Overdue")).select(
        "invoice_id",
        *_as_doubles(CLASSIFIER_FEATURES),
        F.when(F.col("status") == "Overdue", 1).otherwise(0).alias("label"),
    )


def training_readiness(features: DataFrame, as_of, minimum_rows: int = 50) -> DataFrame:
    rows = training_rows(features, as_of)
    return rows.agg(F.count(F.lit(1)).alias("eligible_rows")).select(
        "eligible_rows",
        F.lit(minimum_rows).cast("int").alias("minimum_rows"),
        (F.col("eligible_rows") >= minimum_rows).alias("ready"),
    )


def scoring_rows(features: DataFrame) -> DataFrame:
    """Invoices still to be collected: status Open or Overdue, orphans included."""
    return features.filter(F.col("status").isin("Open", "Overdue")).select(
        "invoice_id", "customer_id", "balance", *_as_doubles(CLASSIFIER_FEATURES)
    )


def recent_rows(features: DataFrame, as_of, days: int = 600) -> DataFrame:
    """Invoices dated on or after ``as_of - days`` (no upper bound)."""
    return features.filter(F.col("invoice_date") >= F.date_sub(F.lit(as_of).cast("date"), days))


def _invalid(c: str) -> Column:
    v = F.col(c).cast("double")
    return v.isNull() | F.isnan(v)


class FeatureValidationError(ValueError):
    pass


def feature_matrix(df: DataFrame, features: list[str] = CLASSIFIER_FEATURES, mode: str = "raise", key: str = "invoice_id") -> DataFrame:
    """Rows with the features as one ordered ``array<double>``.

    A missing feature column always raises. A row with a NULL or NaN feature
    is invalid: ``mode='drop'`` leaves it out; ``mode='raise'`` counts
    invalid values per column in one aggregate and raises naming them.
    """
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise FeatureValidationError(f"missing feature columns: {missing}")
    if mode == "raise":
        counts = df.agg(*[F.count_if(_invalid(c)).alias(c) for c in features]).first().asDict()
        bad = {c: n for c, n in counts.items() if n}
        if bad:
            raise FeatureValidationError(f"NULL or NaN feature values per column: {bad}")
    elif mode != "drop":
        raise ValueError(f"unknown mode {mode!r}")
    any_invalid = F.lit(False)
    for c in features:
        any_invalid = any_invalid | _invalid(c)
    return df.filter(~any_invalid).select(key, F.array(*[F.col(c).cast("double") for c in features]).alias("features"))


def anomaly_rows(features: DataFrame) -> DataFrame:
    """The five anomaly features as doubles, NULL or NaN becoming 0."""
    def zero_fill(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v).alias(c)

    return features.select("invoice_id", *[zero_fill(c) for c in ANOMALY_FEATURES])


def stratified_split(df: DataFrame, label: str = "label", key: str = "invoice_id", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded split that puts round(test x c) rows of each class in the test set.

    Rows are ordered within their class by a portable hash of (key, seed),
    ties broken by key, and the first round(test x c) are test rows. The
    rank is found without a global sort: rows are counted per 65,536 hash
    buckets of each class (a small table), the boundary bucket is found by a
    running count over that table, and exact ranks are needed only inside
    buckets, whose windows are small. The result does not depend on
    partitioning or row order.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    bucket_bits = 16
    hashed = df.select(key, label, h.alias("_h")).withColumn(
        "_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bucket_bits)
    )
    counts = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_in_bucket"))
    by_class = Window.partitionBy(label)
    running = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = counts.select(
        label,
        "_bucket",
        F.coalesce(F.sum("_in_bucket").over(running), F.lit(0)).alias("_before"),
        F.round(F.sum("_in_bucket").over(by_class) * F.lit(test), 0).cast("bigint").alias("_k"),
    )
    # Rows of one bucket share the hash's top bits (sign included), so signed
    # order of the hash inside a bucket is its unsigned order.
    in_bucket = Window.partitionBy(label, "_bucket").orderBy(F.col("_h"), F.col(key))
    ranked = hashed.withColumn("_rn", F.row_number().over(in_bucket)).join(plan, [label, "_bucket"], "inner")
    return ranked.select(key, F.col(label), ((F.col("_before") + F.col("_rn")) <= F.col("_k")).alias("is_test"))
