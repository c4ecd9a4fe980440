"""Payments linked to invoices, risk drivers and levels, on rows made up for the tests."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions.explain import risk_factor_phrase, top_features
from ledgerflow.operators import accounts, insights, risk, settlements
from ledgerflow.operators.measures import Slicers
from ledgerflow.sources.accounts import ACCOUNT_COLUMNS

LINES = "array<struct<Amount: double, LinkedTxn: array<struct<TxnId: string, TxnType: string>>>>"


def _links(spark):
    def to(*ids):
        return [(i, "Invoice") for i in ids]

    rows = [
        ("P1", date(2024, 1, 20), [(10.0, to("1")), (5.005, to("1"))]),
        ("P2", date(2024, 1, 5), [(7.0, to("1", "2"))]),  # the split between the two is unknown
        ("P3", date(2024, 2, 1), [(None, to("3")), (3.0, to("3", "3"))]),
        ("P4", date(2024, 2, 1), [(4.0, [("1", "CreditMemo"), (None, "Invoice")]), (4.0, None)]),
        ("P5", date(2024, 2, 1), None),
        ("P6", date(2024, 3, 1), [(40.0, to("4")), (60.0, to("5"))]),
    ]
    payments = spark.createDataFrame(rows, f"payment_id string, payment_date date, lines {LINES}")
    return settlements.payment_links(payments)


def test_payment_links(spark):
    found = {(r.payment_id, r.invoice_id): r.applied_amount for r in _links(spark).collect()}
    assert found == {
        ("P1", "1"): Decimal("15.01"),
        ("P2", "1"): None,
        ("P2", "2"): None,
        ("P3", "3"): None,
        ("P6", "4"): Decimal("40.00"),
        ("P6", "5"): Decimal("60.00"),
    }


def test_settled_and_unreconciled_invoices(spark):
    invoices = spark.createDataFrame(
        [
            ("1", "A", date(2024, 1, 10), date(2024, 1, 25), Decimal(22), Decimal(0)),
            ("4", "A", date(2024, 3, 5), None, Decimal(40), Decimal(0)),  # paid in advance
            ("5", "B", date(2024, 2, 1), None, Decimal(100), Decimal(50)),
            ("6", "B", date(2024, 2, 1), None, Decimal(9), Decimal(9)),
            ("7", "B", date(2024, 2, 1), None, Decimal(9), Decimal(0)),
        ],
        "invoice_id string, customer_id string, invoice_date date, due_date date, amount decimal(18,2), balance decimal(18,2)",
    )
    links = _links(spark)
    paid = {r.invoice_id: (r.days_to_pay, r.days_late, r.payment_count) for r in settlements.days_to_pay(invoices, links).collect()}
    assert paid == {"1": (10, -5, 2), "4": (-4, None, 1)}
    open_questions = {r.invoice_id: r.difference for r in settlements.unreconciled(invoices, links).collect()}
    assert open_questions == {"5": Decimal(10), "7": Decimal(-9)}


def test_strongest_drivers_come_first_and_later_ones_win_ties(spark):
    row = spark.createDataFrame([([0.5, -2.0, 2.0, 0.5],)], "c array<double>")
    names = ["amount", "cpi", "bank_rate", "late_fee"]
    top = row.select(top_features(F.col("c"), names, 3).alias("top")).select("top", F.transform("top", risk_factor_phrase).alias("said")).first()
    assert top.top == ["bank_rate", "cpi", "late_fee"]
    assert top.said == ["Rising interest rate environment", "Elevated inflation environment", "Late Fee"]


def test_levels_at_their_bounds(spark):
    card = spark.createDataFrame(
        [(0.85, 45.0, 0.10, 0.10), (0.70, 60.0, 0.20, 0.20), (0.69, 60.1, 0.21, 0.05), (None, None, None, None)],
        "collection_rate double, dso double, overdue_rate double, value_at_risk_pct double",
    )
    got = [tuple(r) for r in card.select(*[insights.level(c) for c in card.columns]).collect()]
    assert got == [
        ("good", "good", "good", "watch"),
        ("watch", "watch", "watch", "bad"),
        ("bad", "bad", "bad", "good"),
        ("bad", "good", "good", "good"),
    ]


def test_rejected_accounts_name_each_failed_check(spark):
    def account(code, **other):
        row = dict.fromkeys(ACCOUNT_COLUMNS, "x") | {"gl_account": code, "display_order": "1"}
        row |= dict.fromkeys(accounts.BOOLEAN_FLAGS, "no" if code == "flag" else "true")
        return tuple((row | other)[c] for c in ACCOUNT_COLUMNS)

    export = spark.createDataFrame(
        [account("1"), account("2"), account(" 2", sign=None), account("3", section="\t"), account("flag")],
        ", ".join(f"{c} string" for c in ACCOUNT_COLUMNS),
    )
    loaded = accounts.load_account_map(export)
    assert [r.gl_account for r in loaded.rows.collect()] == ["1"]
    assert sorted((r.gl_account, r.reason) for r in loaded.rejected.collect()) == [
        ("2", "duplicate_account"),
        ("2", "duplicate_account"),
        ("2", "missing_value"),
        ("3", "missing_value"),
        ("flag", "missing_value"),
    ]


def test_scenario_slicer_reaches_forecasts_only(spark):
    rows = spark.createDataFrame([(date(2025, 7, 1), s) for s in ("Base", "Stress", "Upside")], "forecast_month date, scenario string")
    chosen = Slicers(scenarios=("Base", "Stress"))
    assert {r.scenario for r in risk.apply_slicers(rows, chosen, "forecast_month").collect()} == {"Base", "Stress"}
    assert risk.apply_slicers(rows.drop("scenario"), chosen, "forecast_month").count() == 3


def test_history_knows_nothing_of_the_day_itself_or_later(spark):
    invoices = [
        ("1", "A", date(2024, 1, 1), date(2024, 1, 31)),
        ("2", "A", date(2024, 1, 10), None),
        ("3", "A", date(2024, 2, 10), date(2024, 3, 1)),
        ("4", "A", date(2024, 2, 11), date(2024, 3, 1)),
        ("5", "B", date(2024, 2, 11), date(2024, 3, 1)),
        ("6", "A", date(2024, 3, 1), date(2024, 3, 2)),
    ]
    settled = [
        ("A", date(2024, 1, 1), date(2024, 2, 10), 40, 10),
        ("A", date(2024, 1, 10), date(2024, 1, 5), -5, None),  # paid in advance
    ]
    paid = [("A", date(2024, 2, 10)), ("A", date(2024, 1, 5)), ("A", date(2023, 1, 5))]

    def history(rows):
        found = settlements.history_at_invoice(
            spark.createDataFrame(rows, "invoice_id string, customer_id string, invoice_date date, due_date date"),
            spark.createDataFrame(settled, "customer_id string, invoice_date date, settled_date date, days_to_pay int, days_late int"),
            spark.createDataFrame(paid, "customer_id string, payment_date date"),
        )
        return {r.invoice_id: tuple(r)[3:] for r in found.collect()}

    all_rows = history(invoices)
    assert all_rows == {
        "1": (0, 0, None, None, 361),
        "2": (1, 0, None, None, 5),
        "3": (2, 1, -5.0, 0.0, 36),
        "4": (3, 2, 17.5, 0.5, 1),
        "5": (0, 0, None, None, None),
        "6": (4, 2, 17.5, 0.5, 20),
    }
    earlier = history(invoices[:-1])
    assert earlier == {k: v for k, v in all_rows.items() if k != "6"}


def test_late_cost_follows_the_rate_of_every_day(spark):
    macro = spark.createDataFrame(
        [(date(2024, 2, 1), Decimal("0.0400")), (date(2024, 3, 1), None), (date(2024, 5, 1), Decimal("0.0200"))],
        "indicator_date date, bank_rate decimal(5,4)",
    )
    settled = spark.createDataFrame(
        [
            ("A", date(2024, 1, 30), date(2024, 2, 2), 3, Decimal(365)),  # a day before any rate, two days at 4%
            ("A", date(2024, 4, 29), date(2024, 5, 1), 2, Decimal(730)),  # April has no rate of its own
            ("A", date(2024, 4, 29), date(2024, 4, 29), 0, Decimal(730)),
        ],
        "customer_id string, due_date date, settled_date date, days_late int, amount decimal(18,2)",
    )
    invoices = spark.createDataFrame(
        [("B", date(2024, 6, 28), "Overdue", Decimal(365)), ("B", date(2024, 6, 28), "Overdue", Decimal(-9)), ("C", date(2024, 7, 1), "Open", Decimal(9))],
        "customer_id string, due_date date, status string, balance decimal(18,2)",
    )
    cost = {r.customer_id: (r.late_invoice_count, r.late_days, round(r.financing_cost, 9)) for r in settlements.late_payment_cost(invoices, settled, macro, "2024-06-30").collect()}
    assert cost == {"A": (2, 5, round(0.05 + 2 * 0.04 + 2 * (0.04 + 0.02), 9)), "B": (1, 2, 0.04)}
