"""Version history, the record log, statements, credit matching and company groups, on rows made up for the tests."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from ledgerflow.operators import companies, statements, versions
from ledgerflow.sources.store import TableStore, work_root
from ledgerflow.streaming.record_log import RecordLog

from .ledger_builders import invoices


def _at(month, day=15):
    return datetime(2024, month, day, tzinfo=timezone.utc)


def _records(spark):
    return invoices(
        spark,
        [
            ("1", "A", "2024-01-10", None, 100.0, 100.0, "0", _at(1)),
            ("1", "A", "2024-01-10", None, 120.0, 0.0, "2", _at(3)),
            ("1", "A", "2024-01-10", None, 110.0, 0.0, "1", _at(4)),  # lands after a greater version
            ("2", "B", "2024-01-20", None, 50.0, 50.0, "0", _at(2)),
            ("2", "B", "2024-02-20", None, 50.0, 50.0, "1", _at(4)),  # moves to February
            ("3", "C", "2024-01-01", None, 7.0, 7.0, "0", _at(1)),
            ("3", "C", None, None, 7.0, 7.0, "1", _at(2)),  # breaks the contract, yet ends its predecessor
        ],
    )


def test_versions_are_in_force_until_a_greater_one_lands(spark):
    rows = versions.invoice_history(_records(spark)).collect()
    found = {(r.invoice_id, r.version): r.in_force_to and r.in_force_to.month for r in rows}
    assert found == {("1", 0): 3, ("1", 2): None, ("2", 0): 4, ("2", 1): None, ("3", 0): 2}


def test_restated_months_do_not_change_with_later_records(spark):
    def reported(records):
        rows = versions.revenue_restatements(versions.invoice_history(records), "2024-05-31").collect()
        return {(r.month.month, r.reported_on.month): (float(r.revenue), r.invoice_count, r.change and float(r.change)) for r in rows}

    found = reported(_records(spark))
    assert found == {
        (1, 1): (107.0, 2, None),
        (1, 2): (150.0, 2, 43.0),
        (1, 3): (170.0, 2, 20.0),
        (1, 4): (120.0, 1, -50.0),
        (1, 5): (120.0, 1, 0.0),
        (2, 4): (50.0, 1, None),
        (2, 5): (50.0, 1, 0.0),
    }
    early = reported(_records(spark).filter("extracted_at < '2024-03-01'"))
    assert {k: v for k, v in early.items() if k[1] <= 2} == {k: v for k, v in found.items() if k[1] <= 2}


def test_a_batch_adds_only_its_own_records(spark):
    log = RecordLog(TableStore(spark, f"{work_root(spark)}/record-log-test"), "invoices", fold_at=3)
    records = _records(spark)
    first, rest = records.filter("extracted_at < '2024-03-01'"), records.filter("extracted_at >= '2024-02-01'")
    assert log.read() is None
    assert log.append(first) == 4
    part = log.parts()[0]
    assert log.append(first) == 0 and log.parts() == [part]  # a replay
    assert log.append(rest) == 3 and log.parts()[0] == part  # overlaps the first batch
    assert log.append(records.limit(0)) == 0
    before = sorted(map(str, versions.invoice_history(log.read()).collect()))
    assert before == sorted(map(str, versions.invoice_history(records).collect()))
    log.fold()
    assert len(log.parts()) == 1 and log.read().count() == 7
    assert sorted(map(str, versions.invoice_history(log.read()).collect())) == before


def test_credit_settles_the_oldest_invoices_first(spark, monkeypatch):
    """Against one pass over each customer's payments and invoices, with stretches of money much smaller than usual."""
    monkeypatch.setattr(statements, "STRETCH", 40)
    draw = random.Random(5)
    start = date(2024, 1, 1)
    credit = [(c, f"P{i}", start + timedelta(draw.randrange(9)), draw.choice([0.0, 5.0, 20.005, 90.0, None])) for i in range(60) for c in ("A", "B", "")]
    credit = [(c, p + c, d, a) for c, p, d, a in credit]
    owed = [(c, f"{i}{c}", draw.choice([None, start + timedelta(draw.randrange(9))]), Decimal(draw.choice([-3, 0, 5, 25, 70]))) for i in range(50) for c in ("A", "B", "C", "")]
    found = statements.apply_credit(
        spark.createDataFrame(credit, "customer_id string, payment_id string, payment_date date, unapplied double"),
        spark.createDataFrame(owed, "customer_id string, invoice_id string, due_date date, balance decimal(18,2)"),
    ).collect()
    expected = {}
    for customer in "ABC":
        bills = sorted((d or date.max, i, b) for c, i, d, b in owed if c == customer and b > 0)
        bills = [[i, b] for _, i, b in bills]
        for _, payment, amount in sorted((d, p, a) for c, p, d, a in credit if c == customer and a):
            left = Decimal(str(amount)).quantize(Decimal("0.01"), "ROUND_HALF_UP")
            while left and bills:
                applied = min(left, bills[0][1])
                left -= applied
                bills[0][1] -= applied
                expected[payment, bills[0][0]] = (applied, bills[0][1])
                if not bills[0][1]:
                    bills.pop(0)
    assert {(r.payment_id, r.invoice_id): (r.applied_amount, r.open_after) for r in found} == expected
    assert len(found) == len(expected) > 50


def test_companies_are_found_through_long_chains(spark):
    n = 70
    order = list(range(n))
    random.Random(3).shuffle(order)
    # Neighbours in the chain share a name or an email in turn; case and spaces differ.
    rows = [(f"{order[i]:03}", f"  Name  {i // 2}" if i % 2 else f"NAME {i // 2} ", f"e{(i + 1) // 2}@x") for i in range(n)]
    rows += [("900", "", None), ("901", " ", ""), ("902", "Own", "Name 1")]
    customers = spark.createDataFrame(rows, "customer_id string, display_name string, email string")
    balances = customers.selectExpr("customer_id", "cast(2 as decimal(28,2)) as balance")
    found = {r.customer_id: (r.group_id, r.group_size, int(r.group_balance)) for r in companies.customer_groups(customers, balances).collect()}
    assert found == {f"{i:03}": ("000", n, 2 * n) for i in range(n)} | {c: (c, 1, 2) for c in ("900", "901", "902")}
