from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import features, measures, risk
from ledgerflow.operators.features import FeatureValidationError

FACTS = (
    "invoice_id string, customer_id string, invoice_date date, status string, amount decimal(18,2), "
    "balance decimal(18,2), risk_tier string, implicit_cost_at_current_rate decimal(10,2)"
)


def test_measures_over_no_rows_are_null(spark):
    empty = spark.createDataFrame([], FACTS)
    row = measures.kpis(empty, measures.LEDGER_KPIS + ["high_risk_invoice_count", "value_at_risk_pct"]).first()
    assert all(v is None for v in row.asDict().values())


def test_zero_revenue_gives_null_ratios(spark):
    rows = [("1", "A", date(2024, 1, 1), "Paid", D(0), D(0), None, None)]
    df = spark.createDataFrame(rows, FACTS)
    row = measures.kpis(df, ["total_revenue", "collection_rate", "dso", "average_invoice_value"]).first()
    assert float(row["total_revenue"]) == 0
    assert row["collection_rate"] is None and row["dso"] is None
    assert row["average_invoice_value"] == 0.0


def test_tier_slicer_drops_unscored_rows(spark):
    rows = [
        ("1", "A", date(2024, 7, 1), "Open", D(10), D(10), "High", D(1)),
        ("2", "A", date(2024, 7, 2), "Open", D(10), D(10), None, None),
        ("3", "B", date(2024, 7, 3), "Paid", D(10), D(0), None, None),
        ("4", "B", date(2024, 6, 30), "Overdue", D(10), D(10), "Medium", D(1)),
    ]
    df = spark.createDataFrame(rows, FACTS)
    s = measures.Slicers(start=date(2024, 7, 1), end=date(2025, 6, 30), statuses=("Open", "Overdue"), tiers=("High", "Medium"))
    assert [r["invoice_id"] for r in risk.apply_slicers(df, s).collect()] == ["1"]


def test_global_rank_is_exact_across_partitions(spark):
    rows = [(f"{i:04d}", float((i * 37) % 100) / 100) for i in range(500)]
    df = spark.createDataFrame(rows, "invoice_id string, p double").repartition(7)
    ranked = risk.global_rank(df, [F.col("p").desc(), F.col("invoice_id").asc()], "r").collect()
    want = sorted(rows, key=lambda t: (-t[1], t[0]))
    got = sorted(ranked, key=lambda r: r["r"])
    assert [r["r"] for r in got] == list(range(1, 501))
    assert [r["invoice_id"] for r in got] == [t[0] for t in want]


def test_feature_matrix_modes(spark):
    cols = features.CLASSIFIER_FEATURES
    good = tuple(float(i) for i in range(len(cols)))
    bad = (None,) + good[1:]
    nan = (float("nan"),) + good[1:]
    schema = "invoice_id string, " + ", ".join(f"{c} double" for c in cols)
    df = spark.createDataFrame([("ok", *good), ("null", *bad), ("nan", *nan)], schema)
    assert [r["invoice_id"] for r in features.feature_matrix(df, mode="drop").collect()] == ["ok"]
    with pytest.raises(FeatureValidationError, match="amount': 2"):
        features.feature_matrix(df, mode="raise")
    with pytest.raises(FeatureValidationError, match="missing"):
        features.feature_matrix(df.drop("cpi"), mode="drop")


def test_threshold_metrics_ties_count_half(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.9, 1), (0.1, 0)], "p double, label int")
    r = risk.threshold_metrics(df).first()
    # pairs (pos, neg): (0.5,0.5) tie=0.5, (0.5,0.1)=1, (0.9,0.5)=1, (0.9,0.1)=1 -> 3.5/4
    assert r["auc_roc"] == pytest.approx(0.875)
    assert r["accuracy"] == pytest.approx(0.75)
    one_class = spark.createDataFrame([(0.5, 1)], "p double, label int")
    assert risk.threshold_metrics(one_class).first()["auc_roc"] is None


def test_date_slicer_reaches_cash_but_status_does_not(spark):
    cash = spark.createDataFrame(
        [(date(2024, 6, 1), "Cheque", D(5)), (date(2024, 7, 1), "Cheque", D(7))],
        "payment_month date, payment_method string, total_received decimal(28,2)",
    )
    s = measures.Slicers(start=date(2024, 7, 1), end=date(2025, 6, 30), statuses=("Paid",), tiers=("High",))
    kept = risk.apply_slicers(cash, s, date_col="payment_month").collect()
    assert [r["payment_month"] for r in kept] == [date(2024, 7, 1)]


def test_countback_dso_walks_back_through_billing(spark):
    from ledgerflow.operators.history import countback_dso

    # Made-up billing: Jan 100, Feb 50, Mar 200 (one invoice each); closing receivables per month end.
    detail = spark.createDataFrame(
        [(date(2024, 1, 10), D(100)), (date(2024, 2, 10), D(50)), (date(2024, 3, 10), D(200))],
        "invoice_date date, amount decimal(18,2)",
    )
    snaps = spark.createDataFrame(
        [(date(2024, 1, 31), D(40)), (date(2024, 2, 29), D(120)), (date(2024, 3, 31), D(1000))],
        "month_end date, total_balance decimal(28,2)",
    )
    got = {r["month_end"]: r["dso_countback"] for r in countback_dso(snaps, detail).collect()}
    assert got[date(2024, 1, 31)] == pytest.approx(31 * 40 / 100)
    assert got[date(2024, 2, 29)] == pytest.approx(29 + 31 * 70 / 100)
    assert got[date(2024, 3, 31)] is None  # 350 of billing cannot cover 1,000
