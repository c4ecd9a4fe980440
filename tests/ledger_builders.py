"""Small hand-made landing tables for tests.

Every record below is made up for the tests: ids, names, amounts and dates
are invented to hit rule boundaries (bucket edges, NULL due dates, credits,
orphans, empty months).
"""

from __future__ import annotations

from datetime import datetime, timezone

from ledgerflow.sources.landing import CUSTOMER_SCHEMA, INVOICE_SCHEMA, PAYMENT_SCHEMA

LANDED = datetime(2025, 1, 1, tzinfo=timezone.utc)
META = ("2024-01-01T09:00:00-07:00", "2024-01-01T09:00:00-07:00")


def customers(spark, rows):
    """rows: (id, name, country[, sync])"""
    data = []
    for r in rows:
        cid, name, country = r[:3]
        sync = r[3] if len(r) > 3 else "0"
        data.append((cid, sync, META, name, None, (None, country), None, LANDED))
    return spark.createDataFrame(data, CUSTOMER_SCHEMA)


def invoices(spark, rows):
    """rows: (id, customer, txn_date, due_date, total, balance[, sync[, extracted_at]])"""
    data = []
    for r in rows:
        iid, cust, txn, due, total, bal = r[:6]
        sync = r[6] if len(r) > 6 else "0"
        landed = r[7] if len(r) > 7 else LANDED
        data.append((iid, sync, META, txn, due, (cust, None) if cust is not None else None, total, bal, landed))
    return spark.createDataFrame(data, INVOICE_SCHEMA)


def payments(spark, rows):
    """rows: (id, customer, date, amount, method)"""
    data = [
        (pid, "0", META, d, (cust, None), amt, (None, method) if method else None, LANDED)
        for pid, cust, d, amt, method in rows
    ]
    return spark.createDataFrame(data, PAYMENT_SCHEMA)


def edge_ledger(spark):
    """The golden edge ledger: as of 2024-12-31, customers A, B, C; Z is unknown."""
    cust = customers(spark, [("A", "Alpha", "Canada"), ("B", "Beta", "USA"), ("C", "Gamma", None)])
    inv = invoices(
        spark,
        [
            ("1", "A", "2024-10-01", "2024-10-31", 100.0, 0.0),
            ("2", "A", "2024-11-01", "2024-12-01", 200.0, 200.0),
            ("3", "A", "2024-12-01", "2024-12-31", 300.0, 150.0),
            ("4", "B", "2024-08-15", "2024-10-01", 400.0, 400.0),
            ("5", "B", "2024-12-10", None, 500.0, 500.0),
            ("6", "B", "2024-10-31", "2024-11-30", 600.0, -50.0),
            ("7", "Z", "2024-12-05", "2025-01-04", 700.0, 700.0),
        ],
    )
    pay = payments(spark, [("P1", "A", "2024-10-21", 100.0, "Cheque"), ("P2", "A", "2024-12-11", 150.0, None)])
    return cust, inv, pay
