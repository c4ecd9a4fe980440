"""Report queries over a landing folder.

Each function takes a SparkSession and the landing folder (plus optional
``as_of``) and returns a lazy DataFrame; it stages what it needs on the fly,
so the whole report is one Catalyst plan from Parquet scan to result. Given
``staged`` (the store the daily ingest job writes), it reads the staged
entity tables from there instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from datetime import date

from ..operators import (
    accounts, calendar, companies, currency, features, history, insights, macro, marts, measures,
    periods, quality, risk, settlements, staging, statements, versions,
)
from ..sources.macro import rate_observations
from ..sources.landing import RECORD_TABLES, records_path
from ..sources.store import TableStore
from .ledger import Ledger


# -- staging ---------------------------------------------------------------


def staged_invoices(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return Ledger(spark, root, as_of, staged=staged).invoices


def staged_customers(spark: SparkSession, root: str, staged: TableStore | None = None) -> DataFrame:
    return Ledger(spark, root, staged=staged).customers


def staged_payments(spark: SparkSession, root: str, staged: TableStore | None = None) -> DataFrame:
    return Ledger(spark, root, staged=staged).payments


def invoice_violations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return staging.invoice_contract_violations(Ledger(spark, root, as_of, staged=staged).records("invoice"), as_of)


# -- marts -----------------------------------------------------------------


def receivables_aging(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    return marts.ar_aging(led.invoices, led.customers, led.as_of)


def receivables_by_bucket(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return marts.aging_summary(receivables_aging(spark, root, as_of, staged=staged))


def invoice_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    return marts.invoice_detail(led.invoices, led.customers, led.as_of)


def monthly_sales(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    return marts.sales_summary(led.invoices, led.customers)


def first_sales_months(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return marts.earliest_sales_months(monthly_sales(spark, root, as_of, staged=staged))


def monthly_cash(spark: SparkSession, root: str, staged: TableStore | None = None) -> DataFrame:
    return marts.cash_received(Ledger(spark, root, staged=staged).payments)


def rolled_up_customer_balances(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    return marts.customer_balances(led.customers, led.invoices)


def invoice_status_mix(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return marts.status_mix(Ledger(spark, root, as_of, staged=staged).invoices)


def most_overdue_receivables(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return marts.most_overdue(receivables_aging(spark, root, as_of, staged=staged))


def largest_debtors_by_bucket(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return marts.top_debtors_by_bucket(receivables_aging(spark, root, as_of, staged=staged))


def receivables_concentration(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return marts.ar_concentration(receivables_aging(spark, root, as_of, staged=staged))


# -- accounts --------------------------------------------------------------


def account_table(spark: SparkSession, root: str, staged: TableStore | None = None) -> DataFrame:
    return accounts.load_account_map(Ledger(spark, root, staged=staged).account_export).rows


def income_statement_structure(spark: SparkSession, root: str, staged: TableStore | None = None) -> DataFrame:
    return accounts.pl_structure(account_table(spark, root, staged=staged))


def balance_sheet_structure(spark: SparkSession, root: str, staged: TableStore | None = None) -> DataFrame:
    return accounts.bs_structure(account_table(spark, root, staged=staged))


def account_hierarchy_counts(spark: SparkSession, root: str, staged: TableStore | None = None) -> DataFrame:
    return accounts.statement_rollup(account_table(spark, root, staged=staged))


def accounts_per_statement(spark: SparkSession, root: str, staged: TableStore | None = None) -> DataFrame:
    return accounts.account_coverage(account_table(spark, root, staged=staged))


# -- verification ----------------------------------------------------------


def staged_row_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    return quality.row_counts(
        {
            "stg_customers": led.customers,
            "stg_invoices": led.invoices,
            "stg_payments": led.payments,
            "coa_mapping": accounts.load_account_map(led.account_export).rows,
            "macro_indicators": led.macro,
        }
    )


def staged_null_checks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    return quality.null_checks(led.customers, led.invoices, led.payments)


def staged_invoice_dates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return quality.invoice_date_range(Ledger(spark, root, as_of, staged=staged).invoices)


def _landed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    # Full rows as landed: the duplicate report compares every column.
    return {RECORD_TABLES[e]: spark.read.parquet(records_path(root, e)) for e in ("customer", "invoice", "payment")}


def landing_freshness(spark: SparkSession, root: str, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, staged=staged)
    return quality.landing_freshness({RECORD_TABLES[e]: led.records(e) for e in ("customer", "invoice", "payment")})


def landing_duplicates(spark: SparkSession, root: str, staged: TableStore | None = None) -> DataFrame:
    return quality.landing_duplicate_report(_landed(spark, root))


# -- features --------------------------------------------------------------


def payment_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    return features.customer_history(led.invoices, led.payments, led.as_of, mode="pairs")


def payment_history_corrected(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    return features.customer_history(led.invoices, led.payments, led.as_of, mode="corrected")


def model_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    return features.invoice_features(led.invoices, led.payments, led.macro, led.as_of)


def monthly_revenue_series(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    return features.revenue_series(led.invoices, led.customers, led.macro)


def classifier_readiness(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return features.training_readiness(model_features(spark, root, as_of, staged=staged), as_of)


def labelled_invoices(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return features.training_rows(model_features(spark, root, as_of, staged=staged), as_of)


def invoices_to_score(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return features.scoring_rows(model_features(spark, root, as_of, staged=staged))


def validated_classifier_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return features.feature_matrix(model_features(spark, root, as_of, staged=staged), mode="drop")


def recent_anomaly_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return features.anomaly_rows(features.recent_rows(model_features(spark, root, as_of, staged=staged), as_of))


def train_test_split(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return features.stratified_split(labelled_invoices(spark, root, as_of, staged=staged))


# -- calendar and measures -------------------------------------------------


def report_calendar(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    inv = Ledger(spark, root, as_of, staged=staged).invoices
    start = inv.agg(F.min("invoice_date")).scalar()
    end = inv.agg(F.max("invoice_date")).scalar()
    return calendar.date_dimension(spark, start, end, as_of)


def headline_kpis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return measures.kpis(invoice_report(spark, root, as_of, staged=staged), measures.LEDGER_KPIS)


def kpis_per_country_month(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    detail = invoice_report(spark, root, as_of, staged=staged)
    return measures.kpis(detail, measures.LEDGER_KPIS, by=(F.col("country"), F.trunc("invoice_date", "month").alias("month")))


def kpis_per_customer(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    """Measures per customer, computed before the names are joined, so the largest customer is one row there."""
    led = Ledger(spark, root, as_of, staged=staged)
    names = ["total_revenue", "outstanding_ar", "overdue_amount", "invoice_count", "overdue_rate", "dso", "collection_rate"]
    found = measures.kpis(led.invoices, names, by=("customer_id",))
    known = led.customers.select("customer_id", F.col("display_name").alias("customer_name"))
    return found.join(known, "customer_id").select("customer_id", "customer_name", *names)


REPORT_SLICERS = measures.Slicers(start=date(2024, 1, 1), end=date(2024, 12, 31), statuses=("Paid",))


def kpis_under_slicers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, slicers: measures.Slicers = REPORT_SLICERS, staged: TableStore | None = None) -> DataFrame:
    return measures.kpis(
        invoice_report(spark, root, as_of, staged=staged),
        ["total_revenue", "outstanding_ar", "overdue_amount", "paid_invoice_count", "overdue_invoice_count", "overdue_rate"],
        slicers=slicers,
    )


def kpi_verdicts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return insights.kpi_insights(headline_kpis(spark, root, as_of, staged=staged))


def distinct_customers_per_month(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    """Approximate distinct invoiced customers per month from mergeable HLL sketches."""
    detail = invoice_report(spark, root, as_of, staged=staged)
    return detail.groupBy(F.trunc("invoice_date", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", 14)).alias("active_customers_approx")
    )


# -- time intelligence -----------------------------------------------------


def revenue_by_month(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return periods.revenue_month_trends(invoice_report(spark, root, as_of, staged=staged))


def revenue_by_quarter(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return periods.revenue_quarter_trends(invoice_report(spark, root, as_of, staged=staged))


def revenue_to_date_daily(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return periods.revenue_daily_to_date(invoice_report(spark, root, as_of, staged=staged))


def revenue_vs_prior_year_daily(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return periods.revenue_prior_year_daily(invoice_report(spark, root, as_of, staged=staged))


def receivables_to_date_daily(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return periods.ar_daily_to_date(invoice_report(spark, root, as_of, staged=staged))


def receivables_by_month(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return periods.ar_month_trends(invoice_report(spark, root, as_of, staged=staged))


def revenue_by_country_month(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return periods.revenue_trends_by(invoice_report(spark, root, as_of, staged=staged), ("country",))


def revenue_trend_sentences(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    t = revenue_by_month(spark, root, as_of, staged=staged)
    return t.select("month", "revenue_mom_pct", insights.revenue_trend_insight().alias("insight"))


# -- macro -----------------------------------------------------------------


def current_macro(spark: SparkSession, root: str, staged: TableStore | None = None) -> DataFrame:
    return macro.latest_macro(Ledger(spark, root, staged=staged).macro)


def shocked_macro_scenarios(spark: SparkSession, root: str, staged: TableStore | None = None) -> DataFrame:
    return macro.macro_scenarios(current_macro(spark, root, staged=staged))


def parsed_rate_payloads(spark: SparkSession, root: str, staged: TableStore | None = None) -> DataFrame:
    return rate_observations(Ledger(spark, root, staged=staged).rate_payloads).drop("fetched_at")


# -- risk on stand-in scores -----------------------------------------------


def _current_rate(led: Ledger):
    return macro.latest_macro(led.macro).select("bank_rate").scalar()


def stand_in_predictions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    cand = features.scoring_rows(features.invoice_features(led.invoices, led.payments, led.macro, led.as_of))
    scored = cand.select("invoice_id", "customer_id", "balance", risk.stand_in_probability(F.col("invoice_id")).alias("p"))
    return risk.predictions(scored, _current_rate(led))


def stand_in_invoice_facts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return risk.invoice_facts(invoice_report(spark, root, as_of, staged=staged), stand_in_predictions(spark, root, as_of, staged=staged))


REPORT_RISK_SLICERS = measures.Slicers(
    start=date(2024, 7, 1), end=date(2025, 6, 30), statuses=("Open", "Overdue"), tiers=("High", "Medium")
)


def sliced_stand_in_facts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, slicers: measures.Slicers = REPORT_RISK_SLICERS, staged: TableStore | None = None) -> DataFrame:
    facts = risk.apply_slicers(stand_in_invoice_facts(spark, root, as_of, staged=staged), slicers)
    return facts.select("invoice_id", "status", "balance", "risk_tier", "overdue_probability")


def stand_in_risk_kpis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return measures.kpis(
        stand_in_invoice_facts(spark, root, as_of, staged=staged),
        [
            "high_risk_invoice_count",
            "medium_risk_invoice_count",
            "value_at_risk",
            "daily_financing_cost",
            "value_at_risk_pct",
            "high_risk_customer_count",
        ],
    )


def stand_in_risk_sentences(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return insights.risk_insights(stand_in_risk_kpis(spark, root, as_of, staged=staged))


def stand_in_collections_list(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return risk.collections_priority(stand_in_invoice_facts(spark, root, as_of, staged=staged))


def stand_in_classifier_metrics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    rows = labelled_invoices(spark, root, as_of, staged=staged)
    scored = rows.select("label", risk.stand_in_probability(F.col("invoice_id")).alias("p"))
    return risk.threshold_metrics(scored, "p", "label")


def receivables_by_country_bucket(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return marts.aging_by_key(receivables_aging(spark, root, as_of, staged=staged), "country")


def monthly_payment_method_mix(spark: SparkSession, root: str, staged: TableStore | None = None) -> DataFrame:
    return marts.payment_method_mix(Ledger(spark, root, staged=staged).payments)


def receivables_at_month_ends(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    return history.aging_history(led.records("invoice"), led.customers, led.as_of)


def collections_effectiveness_by_month(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    snapshots = history.aging_history(led.records("invoice"), led.customers, led.as_of)
    detail = marts.invoice_detail(led.invoices, led.customers, led.as_of).filter(F.col("invoice_date") <= F.lit(led.as_of))
    return history.collections_effectiveness(snapshots, detail)


def countback_dso_by_month(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    snapshots = history.aging_history(led.records("invoice"), led.customers, led.as_of)
    detail = marts.invoice_detail(led.invoices, led.customers, led.as_of).filter(F.col("invoice_date") <= F.lit(led.as_of))
    return history.countback_dso(snapshots, detail)


def receivables_at_month_ends_by_country(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    return history.aging_history(led.records("invoice"), led.customers, led.as_of, by=("country",))


def next_month_collections(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    snaps = history.receivable_snapshots(led.records("invoice"), led.customers, led.as_of)
    return history.expected_collections(snaps, led.as_of)


def kpi_levels(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    """Every banded card of the report with the level that colours it."""
    accuracy = stand_in_classifier_metrics(spark, root, as_of, staged=staged).withColumnRenamed("auc_roc", "model_accuracy")
    return insights.scorecard(
        headline_kpis(spark, root, as_of, staged=staged),
        stand_in_risk_kpis(spark, root, as_of, staged=staged),
        accuracy.select("model_accuracy"),
    )


# -- settlements -----------------------------------------------------------


def invoice_payment_links(spark: SparkSession, root: str) -> DataFrame:
    return settlements.payment_links(Ledger(spark, root).payments_with_lines)


def invoice_days_to_pay(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return settlements.days_to_pay(Ledger(spark, root, as_of, staged=staged).invoices, invoice_payment_links(spark, root))


def unreconciled_invoices(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    return settlements.unreconciled(Ledger(spark, root, as_of, staged=staged).invoices, invoice_payment_links(spark, root))


def monthly_service_revenue(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    return settlements.service_revenue(led.invoices_with_lines, led.customers)


def payment_history_at_invoice(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    """Each invoice with its customer's payment history before that day, free of anything learned later."""
    led = Ledger(spark, root, as_of, staged=staged)
    settled = settlements.days_to_pay(led.invoices, settlements.payment_links(led.payments_with_lines))
    return settlements.history_at_invoice(led.invoices, settled, led.payments)


def late_payment_cost(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    """What each customer's late payments have cost in financing, with the fetched policy rates laid over the macro table."""
    led = Ledger(spark, root, as_of, staged=staged)
    rates = macro.merge_keep_existing(led.macro, macro.latest_rate_per_month(rate_observations(led.rate_payloads)))
    settled = settlements.days_to_pay(led.invoices, invoice_payment_links(spark, root), carry=("amount",))
    return settlements.late_payment_cost(led.invoices, settled, rates, led.as_of)


# -- versions, statements and companies ------------------------------------


def revenue_restatements(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How each month's revenue changed after it was first reported."""
    return versions.revenue_restatements(versions.invoice_history(Ledger(spark, root).records("invoice")), as_of)


def customer_statements(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    led = Ledger(spark, root, as_of, staged=staged)
    return statements.customer_statements(led.customers, led.invoices, led.payments, led.as_of)


def credit_applied_to_invoices(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    """Money paid on account, matched to the customer's open invoices."""
    led = Ledger(spark, root, as_of, staged=staged)
    return statements.apply_credit(led.payments_with_credit, led.invoices)


def ledger_in_cad(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    led = Ledger(spark, root, as_of)
    return currency.restated_in_cad(led.invoices_with_currency, led.macro, led.as_of)


def companies_by_customer(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, staged: TableStore | None = None) -> DataFrame:
    """Each customer's company, found by shared names and emails, and what the company owes."""
    led = Ledger(spark, root, as_of, staged=staged)
    return companies.customer_groups(led.customers, marts.customer_balances(led.customers, led.invoices))
