"""What the macro and model output tables promise, declared once per table.

The checks, the stored types and the quarantine all follow from a table's
declaration.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableContract:
    """Key columns, columns without gaps, and the greatest size of numbers and texts."""

    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    numbers: dict[str, str] = field(default_factory=dict)
    widths: dict[str, int] = field(default_factory=dict)


_MONEY = "decimal(18,2)"
CONTRACTS = {
    "macro_indicators": TableContract(
        key=("indicator_date",),
        numbers={
            "bank_rate": "decimal(5,4)",
            "cpi": "decimal(6,2)",
            "gdp_growth": "decimal(6,4)",
            "usd_cad": "decimal(8,4)",
            "sector_index": "decimal(8,2)",
            "consumer_confidence": "decimal(6,2)",
        },
    ),
    "ml_invoice_predictions": TableContract(
        key=("invoice_id",),
        required=("customer_id", "overdue_probability", "risk_tier"),
        numbers={"overdue_probability": "decimal(5,4)", "implicit_cost_at_current_rate": "decimal(10,2)"},
        widths={"risk_tier": 10, "top_risk_factor": 200},
    ),
    "ml_revenue_forecast": TableContract(
        key=("forecast_month", "scenario"),
        required=("forecast_revenue", "lower_bound", "upper_bound"),
        numbers={"forecast_revenue": _MONEY, "lower_bound": _MONEY, "upper_bound": _MONEY},
        widths={"scenario": 20},
    ),
    "ml_anomaly_flags": TableContract(
        key=("invoice_id",),
        required=("anomaly_score", "is_anomaly"),
        numbers={"anomaly_score": "decimal(8,4)"},
        widths={"anomaly_reason": 500},
    ),
    "ml_model_metadata": TableContract(
        key=("model_name",),
        required=("trained_at",),
        numbers={"accuracy": "decimal(5,4)", "auc_roc": "decimal(5,4)"},
        widths={"model_name": 100, "engine_version": 20},
    ),
}


def with_failures(rows: DataFrame, contract: TableContract) -> DataFrame:
    """Adds ``_failed``, the names of the checks that a row fails.

    All rows of a repeated key fail; a key with a NULL in it is a missing
    value. Declared columns that the rows do not have are not checked.
    """
    key = list(contract.key)
    has = set(rows.columns)
    repeated = rows.groupBy(*key).count().filter("count > 1").select(*key, F.lit(True).alias("_repeated"))
    missing = [F.col(c).isNull() for c in (*key, *contract.required) if c in has]
    overflow = [F.col(c).isNotNull() & F.col(c).try_cast(t).isNull() for c, t in contract.numbers.items() if c in has]
    long = [F.coalesce(F.length(c) > width, F.lit(False)) for c, width in contract.widths.items() if c in has]

    def failed(name: str, conditions: list) -> Column:
        return F.when(F.exists(F.array(F.lit(False), *conditions), lambda c: c), F.lit(name))

    checks = [
        F.when(F.col("_repeated"), F.lit("duplicate_key")),
        failed("missing_value", missing),
        failed("number_overflow", overflow),
        failed("text_too_long", long),
    ]
    return rows.join(repeated, key, "left").select(*rows.columns, F.array_compact(F.array(*checks)).alias("_failed"))


def passed(flagged: DataFrame, contract: TableContract) -> DataFrame:
    """Rows that fail no check, with numbers in their declared types (half up)."""
    columns = [F.col(c).try_cast(contract.numbers[c]).alias(c) if c in contract.numbers else F.col(c) for c in flagged.columns if c != "_failed"]
    return flagged.filter(F.size("_failed") == 0).select(*columns)


def rejected(flagged: DataFrame, name: str, contract: TableContract) -> DataFrame:
    """Rows held back, counted per key and failed check."""
    key = F.concat_ws(" ", *[F.col(c).cast("string") for c in contract.key])
    return (
        flagged.select(key.alias("record_key"), F.explode("_failed").alias("reason"))
        .groupBy("record_key", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
        .select(F.lit(name).alias("table_name"), "record_key", "reason", "rejected_rows")
    )
