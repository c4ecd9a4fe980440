"""Incremental staging: any batching, stops, restarts and replays give the batch result."""

from datetime import date, datetime, timezone

from ledgerflow.operators import staging
from ledgerflow.sources.store import TableStore
from ledgerflow.streaming.invoices import STAGED, incremental_invoice_upsert

from .ledger_builders import invoices

AS_OF = date(2024, 12, 31)


def _t(month):
    return datetime(2024, month, 15, tzinfo=timezone.utc)


def _records(spark):
    # Made-up versions of three invoices landing out of order, repeated and late.
    return invoices(
        spark,
        [
            ("1", "A", "2024-01-10", "2024-02-09", 100.0, 100.0, "0", _t(1)),
            ("1", "A", "2024-01-10", "2024-02-09", 100.0, 0.0, "1", _t(3)),
            ("1", "A", "2024-01-10", "2024-02-09", 100.0, 100.0, "0", _t(5)),  # late old version
            ("2", "B", "2024-02-01", None, 50.0, 50.0, "0", _t(2)),
            ("2", "B", "2024-02-01", None, 50.0, 50.0, "0", _t(2)),  # exact repeat
            ("3", "C", None, "2024-04-01", 10.0, 10.0, "2", _t(4)),  # current version quarantined
            ("3", "C", "2024-03-01", "2024-04-01", 10.0, 10.0, "1", _t(6)),  # late older valid version
        ],
    )


def _bounds(months):
    return [datetime(2024, m, 1, tzinfo=timezone.utc) for m in months]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*STAGED).collect())


def test_any_batching_equals_full_staging(spark, tmp_path):
    recs = _records(spark)
    want = _rows(staging.stage_invoices(recs, AS_OF).rows)
    for i, months in enumerate([[12], [2, 4, 6, 12], [3, 7, 12]]):
        store = TableStore(spark, str(tmp_path / f"s{i}"))
        assert _rows(incremental_invoice_upsert(spark, recs, store, AS_OF, _bounds(months))) == want


def test_stop_restart_and_replay(spark, tmp_path):
    recs = _records(spark)
    want = _rows(staging.stage_invoices(recs, AS_OF).rows)
    store = TableStore(spark, str(tmp_path / "s"))
    bounds = _bounds([2, 3, 4, 5, 6, 12])
    incremental_invoice_upsert(spark, recs, store, AS_OF, bounds, stop_after=2)
    incremental_invoice_upsert(spark, recs, store, AS_OF, bounds, stop_after=1)
    got = incremental_invoice_upsert(spark, recs, store, AS_OF, bounds)
    assert _rows(got) == want
    again = incremental_invoice_upsert(spark, recs, store, AS_OF, bounds)
    assert _rows(again) == want
    assert {r[0] for r in want} == {"1", "2"}


def test_reports_read_the_ingested_tables(spark, tmp_path):
    from ledgerflow.operators import marts
    from ledgerflow.plans import jobs
    from ledgerflow.plans.ledger import Ledger

    from .conftest import data_dir

    root = data_dir("sf0.001")
    store = TableStore(spark, str(tmp_path / "wh"))
    report = {r["table_name"]: r["rows_written"] for r in jobs.run_ingest(spark, root, store=store).collect()}
    assert report["stg_invoices"] > 0 and report["macro_indicators"] in (0, 1)
    fresh = Ledger(spark, root)
    stored = Ledger(spark, root, staged=store)
    a = marts.aging_summary(marts.ar_aging(fresh.invoices, fresh.customers, fresh.as_of))
    b = marts.aging_summary(marts.ar_aging(stored.invoices, stored.customers, stored.as_of))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    # A second run with the same inputs writes the same tables.
    jobs.run_ingest(spark, root, store=store)
    assert store.read("stg_invoices").count() == report["stg_invoices"]


def test_date_filters_reach_the_staged_scan(spark, tmp_path):
    from datetime import date as d

    from ledgerflow.operators import marts, measures
    from ledgerflow.plans import jobs
    from ledgerflow.plans.ledger import Ledger

    from .conftest import data_dir

    root = data_dir("sf0.001")
    store = TableStore(spark, str(tmp_path / "wh"))
    jobs.run_ingest(spark, root, store=store)
    led = Ledger(spark, root, staged=store)
    detail = marts.invoice_detail(led.invoices, led.customers, led.as_of)
    sliced = measures.kpis(detail, ["total_revenue"], slicers=measures.Slicers(start=d(2024, 1, 1), end=d(2024, 12, 31)))
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(invoice_date,2024-01-01)" in plan
    fresh = Ledger(spark, root)
    want = measures.kpis(marts.invoice_detail(fresh.invoices, fresh.customers, fresh.as_of), ["total_revenue"], slicers=measures.Slicers(start=d(2024, 1, 1), end=d(2024, 12, 31)))
    assert sliced.first()[0] == want.first()[0]


def test_report_functions_read_a_given_store(spark, tmp_path):
    from ledgerflow.plans import jobs, reports

    from .conftest import data_dir

    root = data_dir("sf0.001")
    store = TableStore(spark, str(tmp_path / "wh"))
    jobs.run_ingest(spark, root, store=store)
    a = sorted(map(tuple, reports.receivables_by_bucket(spark, root).collect()))
    b = sorted(map(tuple, reports.receivables_by_bucket(spark, root, staged=store).collect()))
    assert a == b
    files = reports.receivables_by_bucket(spark, root, staged=store).inputFiles()
    assert files and all("/wh/stg_" in f for f in files), files
