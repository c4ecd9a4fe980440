"""Daily jobs that depend on each other: ingest, then score; and the tables behind the report."""

from __future__ import annotations

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..operators import accounts, calendar, features, macro, marts, quality, risk
from ..operators.measures import Slicers
from ..sources.landing import utc_date
from ..sources.store import TableStore
from . import jobs, modeling
from .ledger import Ledger

log = logging.getLogger(__name__)

#: The tables that the daily job keeps, with the column that tells when a row was written.
REFRESHED = {
    "stg_customers": "loaded_at",
    "stg_invoices": "loaded_at",
    "stg_payments": "loaded_at",
    "macro_indicators": "loaded_at",
    "ml_invoice_predictions": "scored_at",
    "ml_revenue_forecast": "generated_at",
    "ml_anomaly_flags": "flagged_at",
}

#: First and last day of the report's calendar.
CALENDAR = (date(2022, 1, 1), date(2027, 12, 31))

#: How report tables are linked: table, its column, and the table and column it must be found in.
LINKS = [
    ("vw_ar_aging", "invoice_id", "vw_invoice_detail", "invoice_id"),
    ("ml_invoice_predictions", "invoice_id", "vw_invoice_detail", "invoice_id"),
    ("vw_invoice_detail", "invoice_date", "Date", "date"),
    ("vw_cash_received", "payment_month", "Date", "date"),
    ("vw_sales_summary", "revenue_month", "Date", "date"),
    ("ml_revenue_forecast", "forecast_month", "Date", "date"),
]


#: The report page that collectors open: a year and a half of unpaid invoices at risk, under stress.
AT_RISK = Slicers(date(2024, 7, 1), date(2025, 12, 31), statuses=("Open", "Overdue"), tiers=("High", "Medium"), scenarios=("Stress",))


def with_models(spark: SparkSession, landing: str, as_of, inputs: modeling.Inputs) -> None:
    """Train the models of which none is saved yet."""
    saved = modeling.model_store(spark, landing, as_of).latest()
    if not all(saved.current_path(name) for name in modeling.MODELS):
        modeling.run_training(spark, landing, as_of, inputs=inputs)


def run_daily_refresh(
    spark: SparkSession, landing: str, as_of=DEFAULT_AS_OF, store: TableStore | None = None, run_time: datetime | None = None
) -> DataFrame:
    """Ingest the ledger and the month's policy rate, score with both, and report the state of every table.

    Scoring reads the tables just written. It starts only after they have
    switched, and its own tables switch together. If it fails, the ingested
    tables are new and the model tables keep their rows and times; the report,
    read back from the stored tables, shows these as not current. The run time
    defaults to 05:00 UTC on the ``as_of`` date.
    """
    store = store or jobs.warehouse(spark, landing, "daily")
    day = date.fromisoformat(str(as_of))
    run_time = run_time or datetime(day.year, day.month, day.day, 5, tzinfo=timezone.utc)
    jobs.run_ingest(spark, landing, day, store, run_time)
    try:
        inputs = modeling.Inputs(Ledger(spark, landing, day, staged=store)).derived_once()
        with_models(spark, landing, day, inputs)
        modeling.run_scoring(spark, landing, day, inputs, store, run_time)
    except Exception:  # reported as tables that are not current
        log.exception("scoring failed; the model tables stay as they were")
    stored = store.manifest()
    state = quality.table_freshness({name: (store.read(name), at) for name, at in REFRESHED.items() if name in stored})
    is_current = F.coalesce(utc_date(F.col("latest_load")) == F.lit(day), F.lit(False))
    return state.select("table_name", "row_count", F.col("latest_load").alias("last_loaded"), is_current.alias("is_current"))


def publish_report_model(spark: SparkSession, landing: str, as_of=DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Write every table that the report imports from one state of the ledger, and count broken links.

    Each record set is staged once for all tables. Readers of the store see
    all old tables or all new ones. Rows whose link finds nothing are
    published all the same: predictions for invoices of unknown customers are
    the usual case.
    """
    store = store or jobs.warehouse(spark, landing, "report_model")
    led = Ledger(spark, landing, as_of).stage_once("customers", "invoices", "payments")
    inputs = modeling.Inputs(led).derived_once()
    with_models(spark, landing, led.as_of, inputs)
    models = modeling.model_store(spark, landing, led.as_of).latest()
    chart = accounts.load_account_map(led.account_export).rows
    tables = {
        "vw_invoice_detail": marts.invoice_detail(led.invoices, led.customers, led.as_of),
        "vw_ar_aging": marts.ar_aging(led.invoices, led.customers, led.as_of),
        "vw_cash_received": marts.cash_received(led.payments),
        "vw_sales_summary": marts.sales_summary(led.invoices, led.customers),
        "vw_pl_structure": accounts.pl_structure(chart),
        "vw_bs_structure": accounts.bs_structure(chart),
        "ml_invoice_predictions": modeling.predictions(inputs, models),
        "ml_revenue_forecast": modeling.outlook(led, models),
        "ml_model_metadata": models.metadata(),
        "Date": calendar.date_dimension(spark, *CALENDAR, led.as_of),
    }
    counts = store.replace_many(tables, may_be_empty=tuple(tables))
    unmatched = dict.fromkeys(tables, 0)
    for name, column, target, key in LINKS:
        linked = store.read(target).select(F.col(key).alias(column))
        unmatched[name] += store.read(name).join(linked, column, "left_anti").count()
    rows = [(name, counts[name], unmatched[name]) for name in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, unmatched_rows bigint")


def sliced_report_tables(spark: SparkSession, landing: str, as_of=DEFAULT_AS_OF, slicers: Slicers = AT_RISK) -> DataFrame:
    """What remains of every report table under the report's slicers, with stand-in scores for the risk tiers."""
    led = Ledger(spark, landing, as_of).stage_once("customers", "invoices", "payments")
    detail = marts.invoice_detail(led.invoices, led.customers, led.as_of)
    to_score = features.scoring_rows(modeling.Inputs(led).features)
    scored = to_score.select("invoice_id", "customer_id", "balance", risk.stand_in_probability(F.col("invoice_id")).alias("p"))
    scores = risk.predictions(scored, macro.latest_macro(led.macro).select("bank_rate").scalar())
    facts = risk.invoice_facts(detail, scores).select("invoice_id", "invoice_date", "status", "risk_tier", "balance").checkpoint()
    by_invoice = {"invoice_detail": detail, "ar_aging": marts.ar_aging(led.invoices, led.customers, led.as_of), "invoice_predictions": scores}
    by_month = {
        "cash_received": (marts.cash_received(led.payments), "payment_month", "total_received"),
        "sales_summary": (marts.sales_summary(led.invoices, led.customers), "revenue_month", "total_revenue"),
        "revenue_forecast": (modeling.scenario_forecast(spark, landing, as_of), "forecast_month", "forecast_revenue"),
    }
    return risk.sliced_tables(facts, by_invoice, by_month, slicers)
