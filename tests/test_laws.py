"""Laws of the queries that have no single right answer."""

from pyspark.sql import functions as F

from ledgerflow.operators.features import stratified_split
from ledgerflow.plans import reports

from .conftest import data_dir


def test_split_keeps_class_shares_and_ignores_layout(spark):
    rows = reports.labelled_invoices(spark, data_dir("sf0.01")).select("invoice_id", "label").cache()
    a = stratified_split(rows)
    b = stratified_split(rows.repartition(3).orderBy(F.rand(1)))
    assert {tuple(r) for r in a.collect()} == {tuple(r) for r in b.collect()}
    for r in a.groupBy("label").agg(F.count(F.lit(1)).alias("c"), F.count_if("is_test").alias("t")).collect():
        assert abs(r["t"] - 0.2 * r["c"]) <= 1
    other = stratified_split(rows, seed=7)
    assert {tuple(r) for r in other.collect()} != {tuple(r) for r in a.collect()}


def test_approximate_distinct_customers(spark):
    detail = reports.invoice_report(spark, data_dir("sf0.01"))
    exact = {r[0]: r[1] for r in detail.groupBy(F.trunc("invoice_date", "month")).agg(F.count_distinct("customer_id")).collect()}
    approx = {r[0]: r[1] for r in reports.distinct_customers_per_month(spark, data_dir("sf0.01")).collect()}
    assert exact.keys() == approx.keys()
    for m, n in exact.items():
        if n <= 100:
            assert approx[m] == n
        else:
            assert abs(approx[m] - n) <= 0.05 * n


def test_reads_prune_columns_and_push_filters(spark):
    plan = reports.receivables_aging(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Line" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_history_never_joins_invoice_rows_to_payment_rows(spark):
    plan = reports.payment_history(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # Both sides of the only join are per-customer aggregates.
    join_at = plan.index("Join")
    assert plan.count("Join") == 1
    assert plan[join_at:].count("Aggregate") >= 2
