"""The overdue backtest counts the invoices that the ledger says each quarter had."""

import pytest

from ledgerflow.models.classifier import BoostingParams
from ledgerflow.plans import modeling
from ledgerflow.plans.sql import staged_ledger

from .compare import duckdb_rows
from .conftest import data_dir

COUNTS = """
, settled AS (
    SELECT i.invoice_id, max(l.payment_date) - any_value(i.due_date) AS days_late
    FROM stg_invoices i JOIN payment_links l ON l.invoice_id = i.invoice_id WHERE i.balance = 0 GROUP BY i.invoice_id
),
labelled AS (
    SELECT i.*, CASE WHEN s.days_late > 0 OR i.status = 'Overdue' THEN 1 WHEN s.days_late <= 0 THEN 0 END AS label
    FROM stg_invoices i LEFT JOIN settled s ON s.invoice_id = i.invoice_id
)
SELECT CAST(q AS DATE) AS quarter_start,
       count(*) FILTER (invoice_date < q AND due_date < q) AS training_rows,
       count(*) FILTER (invoice_date >= q AND invoice_date < q + INTERVAL 3 MONTH) AS test_rows,
       avg(label) FILTER (invoice_date >= q AND invoice_date < q + INTERVAL 3 MONTH) AS late_share
FROM range(DATE '2024-04-01', DATE '2025-04-01', INTERVAL 3 MONTH) AS r(q), labelled WHERE label IS NOT NULL GROUP BY q ORDER BY q
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_and_late_share_of_every_quarter(spark, folder):
    root = data_dir(folder)
    _, expected = duckdb_rows(root, staged_ledger() + COUNTS)
    found = modeling.backtest_classifier(spark, root, params=BoostingParams(trees=3)).orderBy("quarter_start").collect()
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert [r.late_share for r in found] == pytest.approx([r[3] for r in expected])
    assert all(r.accuracy is None if r.training_rows < 50 else 0 <= r.accuracy <= 1 for r in found)
