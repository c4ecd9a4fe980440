from datetime import date

import pytest

from ledgerflow.operators import features, marts, measures, periods, staging

from .ledger_builders import edge_ledger

AS_OF = date(2024, 12, 31)


@pytest.fixture(scope="module")
def ledger(spark):
    cust, inv, pay = edge_ledger(spark)
    return (
        staging.stage_customers(cust).rows,
        staging.stage_invoices(inv, AS_OF).rows,
        staging.stage_payments(pay).rows,
    )


def test_status_days_and_buckets(ledger):
    customers, invoices, _ = ledger
    detail = {r["invoice_id"]: r for r in marts.invoice_detail(invoices, customers, AS_OF).collect()}
    assert set(detail) == {"1", "2", "3", "4", "5", "6"}
    expected = {
        "1": ("Paid", 61, "Current"),
        "2": ("Overdue", 30, "1-30 Days"),
        "3": ("Open", 0, "Current"),
        "4": ("Overdue", 91, "90+ Days"),
        "5": ("Open", None, "90+ Days"),
        "6": ("Overdue", 31, "31-60 Days"),
    }
    for k, (status, days, bucket) in expected.items():
        assert (detail[k]["status"], detail[k]["days_past_due"], detail[k]["aging_bucket"]) == (status, days, bucket)
    aging = {r["invoice_id"] for r in marts.ar_aging(invoices, customers, AS_OF).collect()}
    assert aging == {"2", "3", "4", "5"}


def test_headline_measures(ledger):
    customers, invoices, _ = ledger
    detail = marts.invoice_detail(invoices, customers, AS_OF)
    k = measures.kpis(detail, measures.LEDGER_KPIS).first()
    assert float(k["total_revenue"]) == 2100
    assert float(k["outstanding_ar"]) == 1250
    assert float(k["overdue_amount"]) == 550
    assert k["collection_rate"] == pytest.approx(0.404762, abs=1e-6)
    assert k["overdue_rate"] == pytest.approx(0.5)
    assert k["dso"] == pytest.approx(217.261905, abs=1e-6)
    assert k["gross_margin_proxy"] == pytest.approx(0.738095, abs=1e-6)
    assert k["collection_efficiency"] == pytest.approx(0.166667, abs=1e-6)
    assert k["active_customers"] == 2


def test_status_slicer_is_replaced_by_own_filter(ledger):
    customers, invoices, _ = ledger
    detail = marts.invoice_detail(invoices, customers, AS_OF)
    k = measures.kpis(detail, ["total_revenue", "overdue_amount"], slicers=measures.Slicers(statuses=("Paid",))).first()
    assert float(k["total_revenue"]) == 100
    assert float(k["overdue_amount"]) == 550


def test_customer_balances(ledger):
    customers, invoices, _ = ledger
    got = {r["customer_id"]: float(r["balance"]) for r in marts.customer_balances(customers, invoices).collect()}
    assert got == {"A": 350.0, "B": 900.0, "C": 0.0}


def test_history_pairs_and_corrected(ledger):
    _, invoices, payments = ledger
    ref = {r["customer_id"]: r for r in features.customer_history(invoices, payments, AS_OF).collect()}
    assert ref["A"]["avg_days_to_pay"] == pytest.approx(14.833333, abs=1e-6)
    assert ref["A"]["historical_overdue_rate"] == pytest.approx(1 / 3)
    assert (ref["A"]["invoice_count"], float(ref["A"]["current_balance"]), ref["A"]["days_since_last_payment"]) == (6, 700.0, 20)
    assert ref["B"]["avg_days_to_pay"] is None and ref["B"]["days_since_last_payment"] is None
    assert (ref["B"]["invoice_count"], float(ref["B"]["current_balance"])) == (3, 850.0)
    assert (ref["Z"]["invoice_count"], float(ref["Z"]["current_balance"])) == (1, 700.0)
    cor = {r["customer_id"]: r for r in features.customer_history(invoices, payments, AS_OF, "corrected").collect()}
    assert (cor["A"]["invoice_count"], float(cor["A"]["current_balance"])) == (3, 350.0)


def test_features_fill_rules(ledger, spark):
    _, invoices, payments = ledger
    macro = spark.createDataFrame([], "indicator_date date, bank_rate decimal(5,4), cpi decimal(6,2), sector_index decimal(8,2)")
    f = {r["invoice_id"]: r for r in features.invoice_features(invoices, payments, macro, AS_OF).collect()}
    assert f["4"]["customer_avg_days_to_pay"] == 0.0 and f["4"]["days_since_last_payment"] == 999
    assert f["5"]["payment_terms_days"] is None
    assert "7" in f  # orphans keep their features
    assert float(f["7"]["bank_rate"]) == 0.0


def test_month_trends_with_empty_month(ledger):
    customers, invoices, _ = ledger
    detail = marts.invoice_detail(invoices, customers, AS_OF)
    rows = {r["month"].month: r for r in periods.revenue_month_trends(detail).collect()}
    assert sorted(rows) == [8, 9, 10, 11, 12]
    exp = {
        8: (400, 400, None, "Growing", 133.333333, 400),
        9: (None, -400, -1.0, "Declining", 133.333333, 400),
        10: (700, 700, None, "Growing", 366.666667, 1100),
        11: (200, -500, -0.714286, "Declining", 300.0, 1300),
        12: (800, 600, 3.0, "Growing", 566.666667, 2100),
    }
    for m, (rev, chg, pct, flag, ma3, ytd) in exp.items():
        r = rows[m]
        assert (None if r["revenue"] is None else float(r["revenue"])) == rev
        assert float(r["revenue_mom_change"]) == chg
        assert (r["revenue_mom_pct"] is None) == (pct is None)
        if pct is not None:
            assert r["revenue_mom_pct"] == pytest.approx(pct, abs=1e-6)
        assert r["revenue_growth_flag"] == flag
        assert r["revenue_ma3"] == pytest.approx(ma3, abs=1e-5)
        assert float(r["revenue_ytd"]) == ytd
