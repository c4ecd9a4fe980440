"""Streaming jobs over records landing in several files, with a restart."""

import os
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from ledgerflow.operators import staging
from ledgerflow.sources.landing import INVOICE_SCHEMA, PAYMENT_SCHEMA, read_records
from ledgerflow.sources.store import TableStore
from ledgerflow.streaming.cash import daily_cash, stream_daily_cash
from ledgerflow.streaming.invoices import STAGED, stream_invoice_changes

from .conftest import data_dir

AS_OF = date(2025, 6, 30)


def _land_in_parts(spark, entity, table, target, parts=4):
    """Copy a record set into ``parts`` files written in landing order."""
    rows = spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet"))
    folder = os.path.join(target, f"{table}.parquet")  # a folder of files, as a landing zone keeps it
    cuts = rows.select(F.percentile_approx("extracted_at", [i / parts for i in range(1, parts)])).first()[0]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = rows
        if lo is not None:
            part = part.filter(F.col("extracted_at") > F.lit(lo))
        if hi is not None:
            part = part.filter(F.col("extracted_at") <= F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(folder)
    return target


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_invoice_stream_equals_batch_staging_after_restart(spark, tmp_path):
    landing = _land_in_parts(spark, "invoice", "invoice_records", str(tmp_path / "landing"))
    store = TableStore(spark, str(tmp_path / "store"))
    ckpt = str(tmp_path / "ckpt")
    want = _rows(staging.stage_invoices(read_records(spark, landing, "invoice"), AS_OF).rows, STAGED)
    first = _rows(stream_invoice_changes(spark, landing, store, ckpt, AS_OF), STAGED)
    assert first == want
    again = _rows(stream_invoice_changes(spark, landing, store, ckpt, AS_OF), STAGED)
    assert again == want


def test_cash_stream_retracts_superseded_versions(spark, tmp_path):
    landing = _land_in_parts(spark, "payment", "payment_records", str(tmp_path / "landing"))
    store = TableStore(spark, str(tmp_path / "store"))
    ckpt = str(tmp_path / "ckpt")
    cols = ["payment_date", "payment_method", "total_received", "payment_count"]
    want = _rows(daily_cash(staging.stage_payments(read_records(spark, landing, "payment")).rows), cols)
    assert _rows(stream_daily_cash(spark, landing, store, ckpt), cols) == want
    assert _rows(stream_daily_cash(spark, landing, store, ckpt), cols) == want


def test_superseded_payment_leaves_its_old_group(spark, tmp_path):
    meta = ("2024-01-01T09:00:00-07:00", "2024-01-01T09:00:00-07:00")

    def pay(pid, sync, day, amount, method, landed):
        return (pid, sync, meta, day, ("C1", None), amount, (None, method), landed)

    t1 = datetime(2024, 1, 2, tzinfo=timezone.utc)
    t2 = datetime(2024, 1, 3, tzinfo=timezone.utc)
    folder = tmp_path / "landing" / "payment_records.parquet"
    # Made-up payments: P1 is corrected in a later file (new day and method); P2 lands twice.
    first = [pay("P1", "0", "2024-01-01", 100.0, "Cheque", t1), pay("P2", "0", "2024-01-01", 50.0, "Cheque", t1)]
    second = [pay("P1", "1", "2024-01-05", 100.0, "Credit Card", t2), pay("P2", "0", "2024-01-01", 50.0, "Cheque", t2)]
    spark.createDataFrame(first, PAYMENT_SCHEMA).coalesce(1).write.parquet(str(folder))
    store = TableStore(spark, str(tmp_path / "store"))
    ckpt = str(tmp_path / "ckpt")
    cols = ["payment_date", "payment_method", "total_received", "payment_count"]
    before = _rows(stream_daily_cash(spark, str(tmp_path / "landing"), store, ckpt), cols)
    assert [(str(r[0]), r[1], float(r[2]), r[3]) for r in before] == [("2024-01-01", "Cheque", 150.0, 2)]
    spark.createDataFrame(second, PAYMENT_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))
    after = _rows(stream_daily_cash(spark, str(tmp_path / "landing"), store, ckpt), cols)
    assert [(str(r[0]), r[1], float(r[2]), r[3]) for r in after] == [
        ("2024-01-01", "Cheque", 50.0, 1),
        ("2024-01-05", "Credit Card", 100.0, 1),
    ]


META = ("2024-01-01T09:00:00-07:00", "2024-01-01T09:00:00-07:00")


def _land_files(spark, table, schema, files, target):
    """Write each list of made-up records as one more landed file."""
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(target, f"{table}.parquet"))
    return target


def _batches(checkpoint):
    return len([f for f in os.listdir(os.path.join(checkpoint, "commits")) if not f.startswith(".")])


def test_many_small_batches_rewrite_the_state_only_a_few_times(spark, tmp_path):
    def pay(i, sync="0", day=1):
        return (f"P{i}", sync, META, f"2024-01-0{day}", ("C1", None), 10.0, (None, "Cheque"), datetime(2024, 1, 9, tzinfo=timezone.utc))

    # The last file moves the first payment to another day.
    files = [[pay(i)] for i in range(8)] + [[pay(8), pay(0, "1", 5)]]
    landing = _land_files(spark, "payment_records", PAYMENT_SCHEMA, files, str(tmp_path / "landing"))
    store, ckpt = TableStore(spark, str(tmp_path / "store")), str(tmp_path / "ckpt")
    got = stream_daily_cash(spark, landing, store, ckpt, max_files_per_trigger=1)
    assert [(str(r[0]), float(r[1]), r[2]) for r in _rows(got, ["payment_date", "total_received", "payment_count"])] == [
        ("2024-01-01", 80.0, 8),
        ("2024-01-05", 10.0, 1),
    ]
    assert _batches(ckpt) == 9
    assert len(os.listdir(tmp_path / "store" / "daily_cash")) <= 5  # one version for each rewrite of the state


def test_small_files_are_streamed_together(spark, tmp_path):
    def invoice(i):
        landed = datetime(2024, 1, 9, tzinfo=timezone.utc)
        return (f"I{i}", "0", META, "2024-01-01", "2024-01-31", ("C1", None), 10.0, 0.0, landed)

    landing = _land_files(spark, "invoice_records", INVOICE_SCHEMA, [[invoice(i)] for i in range(4)], str(tmp_path / "landing"))
    ckpt = str(tmp_path / "ckpt")
    got = stream_invoice_changes(spark, landing, TableStore(spark, str(tmp_path / "store")), ckpt, AS_OF)
    assert [r[0] for r in _rows(got, ["invoice_id"])] == ["I0", "I1", "I2", "I3"]
    assert _batches(ckpt) == 1
