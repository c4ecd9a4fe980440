"""What written tables and upserts promise: nothing is lost, and tables switch together."""

from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.text import one_decimal_percent, whole_percent
from ledgerflow.models.forecast import fit_series, predict_series
from ledgerflow.operators import accounts, staging
from ledgerflow.plans import jobs
from ledgerflow.plans.ledger import Ledger
from ledgerflow.sources import store as stores
from ledgerflow.sources.store import TableStore
from ledgerflow.streaming.invoices import STAGED, batch_boundaries, incremental_invoice_upsert

from .conftest import data_dir
from .ledger_builders import invoices

AS_OF = date(2024, 12, 31)


def _at(month, day):
    return datetime(2024, month, day, tzinfo=timezone.utc)


def test_records_that_land_after_a_run_are_merged(spark, tmp_path):
    # Made-up invoices: the second landing is in the same quarter, and one of its records has an older time.
    first = [("1", "A", "2024-01-10", None, 100.0, 100.0, "0", _at(7, 1)), ("2", "B", "2024-02-01", None, 50.0, 50.0, "0", _at(7, 10))]
    later = [("3", "C", "2024-03-01", None, 10.0, 10.0, "0", _at(7, 20)), ("1", "A", "2024-01-10", None, 100.0, 0.0, "1", _at(6, 30))]
    store = TableStore(spark, str(tmp_path / "s"))
    for landed in (first, first + later, first + later):
        records = invoices(spark, landed)
        got = incremental_invoice_upsert(spark, records, store, AS_OF, batch_boundaries(records))
        want = staging.stage_invoices(records, AS_OF).rows
        assert sorted(map(tuple, got.select(*STAGED).collect())) == sorted(map(tuple, want.select(*STAGED).collect()))


def test_macro_months_that_land_later_appear_with_saved_rates(spark, tmp_path):
    columns = "indicator_date date, bank_rate decimal(5,4), cpi decimal(6,2), gdp_growth decimal(6,4), usd_cad decimal(8,4), sector_index decimal(8,2), consumer_confidence decimal(6,2), loaded_at timestamp"

    def landed(months):
        return spark.createDataFrame([(date(2024, m, 1), None, None, None, None, None, None, None) for m in months], columns)

    def rates(month, rate):
        return spark.createDataFrame([(date(2024, month, 1), rate)], "indicator_date date, bank_rate double")

    store = TableStore(spark, str(tmp_path / "s"))
    jobs.upsert_macro(spark, store, landed([1, 2]), rates(2, 0.05))
    for _ in range(2):
        merged = jobs.upsert_macro(spark, store, landed([1, 2, 3]), rates(3, 0.04))
        found = {r.indicator_date.month: r.bank_rate and float(r.bank_rate) for r in merged.collect()}
        assert found == {1: None, 2: 0.05, 3: 0.04}
    assert Ledger(spark, "unused", staged=store).macro.count() == 3


def test_a_stop_during_a_commit_leaves_the_old_tables(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "s"))
    store.replace_many({"a": spark.range(1), "b": spark.range(1)})

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(stores, "write_text_atomic", stopped)
        with pytest.raises(KeyboardInterrupt):
            store.replace_many({"a": spark.range(2), "b": spark.range(2)})
    assert (store.read("a").count(), store.read("b").count()) == (1, 1)
    store.replace_many({"a": spark.range(3), "b": spark.range(3)})
    assert (store.read("a").count(), store.read("b").count()) == (3, 3)
    stores.write_text_atomic(spark, str(tmp_path / "x"), "one")
    stores.write_text_atomic(spark, str(tmp_path / "x"), "two")
    assert stores.read_text(spark, str(tmp_path / "x")) == "two"


def test_staged_and_rejected_ids_are_all_ids(spark, tmp_path):
    root, store = data_dir("sf0.001"), TableStore(spark, str(tmp_path / "s"))
    jobs.run_ingest(spark, root, store=store)
    for entity, key in (("invoice", "invoice_id"), ("customer", "customer_id"), ("payment", "payment_id")):
        every = {r[0] for r in Ledger(spark, root).records(entity).select("Id").distinct().collect()}
        staged = {r[0] for r in store.read(f"stg_{entity}s").select(key).collect()}
        rejected = {r[0] for r in store.read(f"quarantine_{entity}s").select(key).collect()}
        assert staged | rejected == every and not staged & rejected


@pytest.mark.parametrize("months", [6, 12, 24, 42])
def test_the_band_holds_four_in_five_months(months):
    rng = np.random.default_rng(months)
    days = np.array([(date(2018 + i // 12, i % 12 + 1, 1) - date(1970, 1, 1)).days for i in range(months + 12)], float)
    held = []
    for _ in range(150):
        y = 1000 + 100 * rng.standard_normal(months + 12)
        _, low, high = predict_series(fit_series(days[:months], y[:months]), days[months:])
        held.append(np.mean((y[months:] >= low) & (y[months:] <= high)))
    assert 0.75 < np.mean(held) < 0.9


def test_percentages_round_half_up(spark):
    rows = spark.createDataFrame([(0.145, 0.0125), (0.375, 0.1234), (None, None)], "a double, b double")
    found = [tuple(r) for r in rows.select(whole_percent(F.col("a")), one_decimal_percent(F.col("b"))).collect()]
    assert found == [("15", "1.3%"), ("38", "12.3%"), ("0", None)]


def test_account_fields_lose_white_space_of_any_kind(spark):
    export = spark.read.parquet(f"{data_dir('sf0.001')}/account_map.parquet")
    padded = export.select(*[F.concat(F.lit("\t\n "), F.col(c), F.lit("\r\n")).alias(c) for c in export.columns])
    assert sorted(map(tuple, accounts.load_account_map(padded).rows.collect()), key=str) == sorted(
        map(tuple, accounts.load_account_map(export).rows.collect()), key=str
    )
