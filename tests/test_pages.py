"""API response pages feed the same staging as landed record tables."""

import json
from datetime import date

from ledgerflow.operators import staging
from ledgerflow.sources.landing import read_entity_pages


def _write(folder, name, payload):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(json.dumps(payload))


def test_pages_are_concatenated_and_staged(spark, tmp_path):
    pages = tmp_path / "invoices"
    # Made-up response pages: two with records, one without the list, one without the envelope.
    _write(pages, "p1.json", {"QueryResponse": {"Invoice": [
        {"Id": "1", "SyncToken": "0", "TxnDate": "2024-01-05", "DueDate": "2024-02-04",
         "CustomerRef": {"value": "7"}, "TotalAmt": 120, "Balance": 120.5,
         "Line": [{"Amount": 120, "DetailType": "SalesItemLineDetail"}]},
        {"Id": "2", "SyncToken": "1", "TxnDate": "2024-01-06", "TotalAmt": 99.99},
    ], "startPosition": 1, "maxResults": 2}, "time": "2024-03-01T10:00:00.000-08:00"})
    _write(pages, "p2.json", {"QueryResponse": {"Invoice": [
        {"Id": "1", "SyncToken": "1", "TxnDate": "2024-01-05", "DueDate": "2024-02-04",
         "CustomerRef": {"value": "7"}, "TotalAmt": 120, "Balance": 0},
    ]}, "time": "2024-03-02T10:00:00-08:00"})
    _write(pages, "p3.json", {"QueryResponse": {"startPosition": 1, "maxResults": 0}, "time": "2024-03-03T10:00:00-08:00"})
    _write(pages, "p4.json", {"Fault": {"Error": [{"Message": "made-up error page"}]}})
    records = read_entity_pages(spark, str(pages), "invoice")
    assert records.count() == 3
    staged = {r["invoice_id"]: r for r in staging.stage_invoices(records, date(2024, 3, 1)).rows.collect()}
    assert staged["1"]["status"] == "Paid"
    assert staged["2"]["customer_id"] == "" and float(staged["2"]["balance"]) == 0.0
    assert staged["2"]["status"] == "Paid" and staged["2"]["due_date"] is None
