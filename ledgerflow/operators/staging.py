"""Staging: landed API records to typed, checked, keyed tables.

Each entity is reduced to its current version per id, projected to the staged
columns and checked against the staged contract: required values, text
widths, dates that parse and money that fits ``decimal(18,2)``. A record that
fails any check is quarantined with one row per failed check instead of being
staged, so ``staged`` and ``quarantine`` always partition the current records.

Text is copied unchanged (no trimming or case folding); absent and explicit
JSON nulls are treated alike.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import invoice_status
from ..sources.landing import current_versions, local_date

MONEY = "decimal(18,2)"
SUM_MONEY = "decimal(28,2)"

#: Landed fields that are staged only where they were read: the field, its value and the staged column.
OPTIONAL = {
    "Line": ("Line", "lines"),
    "CurrencyRef": ("CurrencyRef.value", "currency"),
    "UnappliedAmt": ("UnappliedAmt", "unapplied"),
}

INVOICE_COLUMNS = [
    "invoice_id",
    "customer_id",
    "invoice_date",
    "due_date",
    "amount",
    "balance",
    "status",
    "loaded_at",
]
CUSTOMER_COLUMNS = [
    "customer_id",
    "display_name",
    "email",
    "city",
    "country",
    "balance",
    "created_date",
    "loaded_at",
]
PAYMENT_COLUMNS = [
    "payment_id",
    "customer_id",
    "payment_date",
    "amount",
    "payment_method",
    "loaded_at",
]


@dataclass
class Staged:
    """Result of staging one entity: checked rows and quarantined ones."""

    rows: DataFrame
    quarantine: DataFrame


def _needed(records: DataFrame, entity: str) -> DataFrame:
    """Only the landed fields staging reads, so the version pick shuffles no more."""
    optional = [c for c in OPTIONAL if c in records.columns]
    if entity == "invoice":
        return records.select(
            "Id", "SyncToken", "TxnDate", "DueDate",
            F.struct(F.col("CustomerRef.value").alias("value")).alias("CustomerRef"),
            "TotalAmt", "Balance", *optional,
        )
    if entity == "customer":
        return records.select(
            "Id", "SyncToken",
            F.struct(F.col("MetaData.CreateTime").alias("CreateTime")).alias("MetaData"),
            "DisplayName", "PrimaryEmailAddr", "BillAddr", "Balance",
        )
    return records.select(
        "Id", "SyncToken", "TxnDate",
        F.struct(F.col("CustomerRef.value").alias("value")).alias("CustomerRef"),
        "TotalAmt",
        F.struct(F.col("PaymentMethodRef.name").alias("name")).alias("PaymentMethodRef"),
        *optional,
    )


def _run_time(loaded_at: datetime | None) -> Column:
    return F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()


def _money(value: Column) -> Column:
    """Money as decimal(18,2), half-up to cents; NULL when it does not fit."""
    return value.try_cast(MONEY)


def _ymd(text: Column) -> Column:
    return F.try_to_date(text, "yyyy-MM-dd")


def _too_long(text: Column, width: int) -> Column:
    return F.coalesce(F.length(text) > width, F.lit(False))


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Array of the reason codes whose condition holds (NULL conditions do not)."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]),
        lambda r: r.isNotNull(),
    )


def _optional(current: DataFrame) -> list[Column]:
    return [F.col(value).alias(name) for field, (value, name) in OPTIONAL.items() if field in current.columns]


def _split(typed: DataFrame, key_out: str, columns: list[str]) -> Staged:
    rows = typed.filter(F.size("_reasons") == 0).select(*columns, *(name for _, name in OPTIONAL.values() if name in typed.columns))
    quarantine = typed.filter(F.size("_reasons") > 0).select(
        F.col(key_out), F.explode("_reasons").alias("reason")
    )
    return Staged(rows, quarantine)


def invoice_fields(current: DataFrame, as_of, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed invoice columns and failed checks of current invoice records; ``carry`` names further columns to keep."""
    balance_raw = F.col("Balance")
    typed = current.select(
        F.col("Id").alias("invoice_id"),
        F.coalesce(F.col("CustomerRef.value"), F.lit("")).alias("customer_id"),
        _ymd(F.col("TxnDate")).alias("invoice_date"),
        _ymd(F.col("DueDate")).alias("due_date"),
        _money(F.col("TotalAmt")).alias("amount"),
        F.coalesce(_money(balance_raw), F.lit(0).cast(MONEY)).alias("balance"),
        F.col("TotalAmt").alias("_total_raw"),
        balance_raw.alias("_balance_raw"),
        F.col("DueDate").alias("_due_raw"),
        *_optional(current),
        *carry,
    )
    checks = [
        ("missing_invoice_date", F.col("invoice_date").isNull()),
        ("bad_due_date", F.col("_due_raw").isNotNull() & F.col("due_date").isNull()),
        ("id_too_long", _too_long(F.col("invoice_id"), 50) | _too_long(F.col("customer_id"), 50)),
        (
            "amount_overflow",
            (F.col("_total_raw").isNotNull() & F.col("amount").isNull())
            | (F.col("_balance_raw").isNotNull() & _money(F.col("_balance_raw")).isNull()),
        ),
        ("missing_amount", F.col("_total_raw").isNull()),
    ]
    return typed.withColumn("_reasons", _reasons(checks)).withColumn(
        "status", invoice_status(F.col("balance"), F.col("due_date"), as_of)
    )


def stage_invoices(records: DataFrame, as_of, loaded_at: datetime | None = None) -> Staged:
    """Current invoices as ``stg_invoices`` rows with a derived status."""
    typed = invoice_fields(current_versions(_needed(records, "invoice")), as_of).withColumn("loaded_at", _run_time(loaded_at))
    return _split(typed, "invoice_id", INVOICE_COLUMNS)


def invoice_contract_violations(records: DataFrame, as_of=None) -> DataFrame:
    """One row per current invoice record and contract check it fails."""
    typed = invoice_fields(current_versions(_needed(records, "invoice")), as_of or "1970-01-01")
    return typed.select("invoice_id", F.explode("_reasons").alias("reason"))


def customer_fields(current: DataFrame) -> DataFrame:
    typed = current.select(
        F.col("Id").alias("customer_id"),
        F.coalesce(F.col("DisplayName"), F.lit("")).alias("display_name"),
        F.col("PrimaryEmailAddr.Address").alias("email"),
        F.col("BillAddr.City").alias("city"),
        F.col("BillAddr.Country").alias("country"),
        F.coalesce(_money(F.col("Balance")), F.lit(0).cast(MONEY)).alias("balance"),
        local_date(F.col("MetaData.CreateTime")).alias("created_date"),
        F.col("Balance").alias("_balance_raw"),
    )
    checks = [
        ("id_too_long", _too_long(F.col("customer_id"), 50)),
        (
            "text_too_long",
            _too_long(F.col("display_name"), 200)
            | _too_long(F.col("email"), 200)
            | _too_long(F.col("city"), 100)
            | _too_long(F.col("country"), 100),
        ),
        ("amount_overflow", F.col("_balance_raw").isNotNull() & _money(F.col("_balance_raw")).isNull()),
    ]
    return typed.withColumn("_reasons", _reasons(checks))


def stage_customers(records: DataFrame, loaded_at: datetime | None = None) -> Staged:
    """Current customers as ``stg_customers`` rows."""
    typed = customer_fields(current_versions(_needed(records, "customer"))).withColumn("loaded_at", _run_time(loaded_at))
    return _split(typed, "customer_id", CUSTOMER_COLUMNS)


def payment_fields(current: DataFrame) -> DataFrame:
    typed = current.select(
        F.col("Id").alias("payment_id"),
        F.coalesce(F.col("CustomerRef.value"), F.lit("")).alias("customer_id"),
        _ymd(F.col("TxnDate")).alias("payment_date"),
        _money(F.col("TotalAmt")).alias("amount"),
        F.col("PaymentMethodRef.name").alias("payment_method"),
        F.col("TotalAmt").alias("_total_raw"),
        *_optional(current),
    )
    checks = [
        ("bad_payment_date", F.col("payment_date").isNull()),
        ("id_too_long", _too_long(F.col("payment_id"), 50) | _too_long(F.col("customer_id"), 50)),
        ("text_too_long", _too_long(F.col("payment_method"), 50)),
        ("amount_overflow", F.col("_total_raw").isNotNull() & F.col("amount").isNull()),
        ("missing_amount", F.col("_total_raw").isNull()),
    ]
    return typed.withColumn("_reasons", _reasons(checks))


def stage_payments(records: DataFrame, loaded_at: datetime | None = None) -> Staged:
    """Current payments as ``stg_payments`` rows (linked to customers only)."""
    typed = payment_fields(current_versions(_needed(records, "payment"))).withColumn("loaded_at", _run_time(loaded_at))
    return _split(typed, "payment_id", PAYMENT_COLUMNS)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once (empty for a valid keyed table)."""
    return df.groupBy(key).count().filter(F.col("count") > 1)
