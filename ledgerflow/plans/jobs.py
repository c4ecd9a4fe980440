"""Write-side jobs: daily ingest, macro upserts, incremental and streaming staging.

Each job writes into a :class:`TableStore` (by default under the session's
shared folder, keyed by the landing folder) and returns a small report or the
table it maintains.
"""

from __future__ import annotations

import hashlib
import logging
import time
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..operators import accounts, macro, settlements, staging, versions
from ..sources.landing import utc_date
from ..sources.macro import rate_observations
from ..sources.store import TableStore, work_root
from ..streaming import cash as cash_stream
from ..streaming import invoices as invoice_stream
from ..streaming.record_log import RecordLog
from .ledger import Ledger

log = logging.getLogger(__name__)

ENTITY_TABLES = {"stg_customers": "customer_id", "stg_invoices": "invoice_id", "stg_payments": "payment_id"}


def warehouse(spark: SparkSession, landing: str, name: str = "warehouse") -> TableStore:
    key = hashlib.sha1(landing.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, f"{work_root(spark)}/ledgerflow/{key}/{name}")


class ContractError(ValueError):
    pass


def by_date(df: DataFrame, date_col: str, key: str) -> DataFrame:
    """Range-partition by date and sort within files, for date skipping on read."""
    return df.repartitionByRange(F.col(date_col), F.col(key)).sortWithinPartitions(date_col, key)


def month_rate(payloads: DataFrame, as_of, series: str = "POLICY_RATE") -> DataFrame:
    """The as_of month's rate from its latest valid fetch on or before as_of (0 or 1 row)."""
    obs = rate_observations(payloads.filter(F.col("series") == series))
    as_of_col = F.lit(as_of).cast("date")
    valid = obs.filter(
        F.col("bank_rate").isNotNull()
        & (F.col("indicator_date") == F.trunc(as_of_col, "month"))
        & (utc_date(F.col("fetched_at")) <= as_of_col)
    )
    return macro.latest_rate_per_month(valid)


def upsert_macro(spark: SparkSession, store: TableStore, landed: DataFrame, source: DataFrame, loaded_at=None) -> DataFrame:
    """Lay the policy rates of this run and of earlier ones over the landed macro table.

    The rates are kept in a table of their own, so months and indicators that
    land later appear on the next run. Both tables switch together.
    """
    rates = source.select("indicator_date", "bank_rate")
    if store.exists("policy_rates"):
        saved = store.read("policy_rates").withColumnRenamed("bank_rate", "_saved")
        rates = rates.join(saved, "indicator_date", "full_outer").select(
            "indicator_date", F.coalesce("bank_rate", "_saved").alias("bank_rate")
        )
    merged = macro.merge_keep_existing(landed, rates, loaded_at=loaded_at)
    store.replace_many({"policy_rates": rates, "macro_indicators": merged})
    return store.read("macro_indicators")


def run_ingest(spark: SparkSession, landing: str, as_of=DEFAULT_AS_OF, store: TableStore | None = None, loaded_at: datetime | None = None) -> DataFrame:
    """Stage customers, invoices and payments together, then upsert the month's rate.

    All three entity tables are written as new versions and switched
    together only after every one is checked (no duplicate keys); an empty
    entity keeps its old table. What staging rejects is written beside them,
    with reasons, and switches with them. A failure of the rate step is logged
    and reported as 0 rows.
    """
    start = time.monotonic()
    store = store or warehouse(spark, landing)
    led = Ledger(spark, landing, as_of, loaded_at or datetime.now())
    # Invoices and payments are laid out by date (range-partitioned, sorted in
    # each file), so the Parquet min/max statistics let date-sliced reports
    # skip whole files and row groups.
    frames = {
        "stg_customers": led.customers,
        "stg_invoices": by_date(led.invoices, "invoice_date", "invoice_id"),
        "stg_payments": by_date(led.payments, "payment_date", "payment_id"),
    }

    def unique(name: str, key: str):
        def check(written: DataFrame) -> None:
            if not staging.duplicate_keys(written, key).isEmpty():
                raise ContractError(f"{name} has duplicate {key} values")

        return check

    rejected = {
        "quarantine_customers": led.staged_customers.quarantine,
        "quarantine_invoices": led.staged_invoices.quarantine,
        "quarantine_payments": led.staged_payments.quarantine,
    }
    checks = {name: unique(name, key) for name, key in ENTITY_TABLES.items()}
    counts = store.replace_many(frames | rejected, checks, may_be_empty=tuple(rejected))
    try:
        source = month_rate(led.rate_payloads, led.as_of)
        merged_rows = source.count()
        upsert_macro(spark, store, led.macro, source, led.loaded_at)
    except Exception:  # the rate feed is optional for the ingest
        log.exception("rate upsert failed")
        merged_rows = 0
    rows = [(name, int(counts[name])) for name in ENTITY_TABLES] + [("macro_indicators", int(min(merged_rows, 1)))]
    log.info("ingest finished in %.1fs: %s", time.monotonic() - start, rows)
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def stage_payment_links(spark: SparkSession, landing: str, store: TableStore | None = None) -> DataFrame:
    """Replace the table of payments' invoice links; without any link the old table stays."""
    store = store or warehouse(spark, landing, "payment_links")
    links = settlements.payment_links(Ledger(spark, landing).payments_with_lines)
    store.replace("stg_payment_links", links)
    return store.read("stg_payment_links") if store.exists("stg_payment_links") else links


def keep_invoice_history(spark: SparkSession, landing: str, store: TableStore | None = None) -> DataFrame:
    """Add the records that landed since the last run to the log, and read every version's time in force from it."""
    log_of_invoices = RecordLog(store or warehouse(spark, landing, "record_log"), "invoice_records")
    log_of_invoices.append(Ledger(spark, landing).records("invoice"))
    held = log_of_invoices.read()
    return versions.invoice_history(Ledger(spark, landing).records("invoice") if held is None else held)


def save_rejected(spark: SparkSession, landing: str, as_of=DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Replace the quarantine tables by what staging rejects now, and list it.

    One row per table, record and failed check, with the rows it rejects.
    """
    store = store or warehouse(spark, landing, "quarantine")
    led = Ledger(spark, landing, as_of)
    rejected = {
        "stg_customers": led.staged_customers.quarantine.withColumnRenamed("customer_id", "record_id"),
        "stg_invoices": led.staged_invoices.quarantine.withColumnRenamed("invoice_id", "record_id"),
        "stg_payments": led.staged_payments.quarantine.withColumnRenamed("payment_id", "record_id"),
        "coa_mapping": accounts.load_account_map(led.account_export).rejected.withColumnRenamed("gl_account", "record_id"),
    }
    counted = {
        f"quarantine_{name}": rows.groupBy("record_id", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
        .select(F.lit(name).alias("table_name"), "record_id", "reason", "rejected_rows")
        for name, rows in rejected.items()
    }
    store.replace_many(counted, may_be_empty=tuple(counted))
    return reduce(DataFrame.unionByName, [store.read(name) for name in counted])


def merge_macro_indicators(spark: SparkSession, landing: str, store: TableStore | None = None) -> DataFrame:
    """Upsert each month's latest valid policy rate into the macro table (a new version)."""
    store = store or warehouse(spark, landing, "macro")
    led = Ledger(spark, landing)
    source = macro.latest_rate_per_month(rate_observations(led.rate_payloads))
    return upsert_macro(spark, store, led.macro, source).drop("loaded_at")


def incremental_invoices(spark: SparkSession, landing: str, as_of=DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Staged invoices maintained by quarterly landing batches (resumable)."""
    store = store or warehouse(spark, landing, "incremental")
    records = Ledger(spark, landing, as_of).records("invoice")
    bounds = invoice_stream.batch_boundaries(records)
    return invoice_stream.incremental_invoice_upsert(spark, records, store, as_of, bounds)


def streamed_invoices(spark: SparkSession, landing: str, as_of=DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    store = store or warehouse(spark, landing, "invoice_stream")
    return invoice_stream.stream_invoice_changes(spark, landing, store, f"{store.root}/_checkpoint", as_of)


def streamed_daily_cash(spark: SparkSession, landing: str, store: TableStore | None = None) -> DataFrame:
    store = store or warehouse(spark, landing, "cash_stream")
    return cash_stream.stream_daily_cash(spark, landing, store, f"{store.root}/_checkpoint")
