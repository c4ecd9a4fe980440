"""Keep the staged invoice table current as invoice records land.

Two jobs share one merge (:class:`CurrentState`):

- :func:`incremental_invoice_upsert` processes landed records in batches cut
  at ``extracted_at`` boundaries, in order, and records the newest landing time
  it has merged. A later run resumes there, and first takes in records that
  landed since with an older time;
- :func:`stream_invoice_changes` reads the records as a Structured Streaming
  source and takes in every micro-batch in ``foreachBatch`` with its batch id
  as the commit tag; the stream checkpoint and the tag make restarts exactly
  once. No watermark is set: late rows are never dropped, and the state is
  one row per invoice, like the staged table itself.

Either way the staged rows are derived from the current records exactly as
the batch staging job derives them, quarantine included.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import INVOICE_COLUMNS, invoice_fields
from ..sources.landing import read_record_stream
from ..sources.store import TableStore
from .current_state import CurrentState

STAGED = [c for c in INVOICE_COLUMNS if c != "loaded_at"]


def staged_from_current(current: DataFrame, as_of) -> DataFrame:
    typed = invoice_fields(current, as_of)
    return typed.filter(F.size("_reasons") == 0).select(*STAGED)


def batch_boundaries(records: DataFrame, months: int = 3) -> list[datetime]:
    """Boundaries every ``months`` months over the landing times (one small aggregate)."""
    lo, hi = records.agg(F.min("extracted_at"), F.max("extracted_at")).first()
    if lo is None:
        return []
    bounds = []
    year, month = lo.year, lo.month
    while True:
        month += months
        year, month = year + (month - 1) // 12, (month - 1) % 12 + 1
        b = datetime(year, month, 1, tzinfo=lo.tzinfo)
        bounds.append(b)
        if b > hi:
            return bounds


def incremental_invoice_upsert(
    spark: SparkSession,
    records: DataFrame,
    store: TableStore,
    as_of,
    boundaries: list[datetime],
    stop_after: int | None = None,
) -> DataFrame:
    """Merge landed records batch by batch: rows with ``prev < extracted_at <= boundary``.

    The last committed time is that of the newest merged record, never a later
    one. A run that finds such a time first merges the records up to it whose
    version the state lacks, however late they came in. ``stop_after`` ends the
    run after that many committed batches (to exercise restarts).
    """
    state = CurrentState(spark, store, "invoice_versions")
    landed = F.unix_micros("extracted_at")
    prev = (state.last_commit() or {}).get("tag")
    if prev is not None:
        state.merge_late(records.filter(landed <= prev))
    newest = records.agg(F.max(landed)).first()[0]
    ends = sorted({min(int(b.timestamp() * 1_000_000), newest) for b in boundaries}) if newest is not None else []
    done = 0
    for end in ends:
        if prev is not None and end <= prev:
            continue
        batch = records.filter(landed <= end)
        state.merge(batch if prev is None else batch.filter(landed > prev), end)
        prev = end
        done += 1
        if stop_after is not None and done >= stop_after:
            break
    current = state.read()
    if current is None:
        return spark.createDataFrame([], "invoice_id string, customer_id string, invoice_date date, due_date date, amount decimal(18,2), balance decimal(18,2), status string")
    return staged_from_current(current.drop("_v"), as_of)


def stream_invoice_changes(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, as_of, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the invoice stream until all landed files are processed; return the staged rows."""
    state = CurrentState(spark, store, "invoice_stream_current")
    source = read_record_stream(spark, landing, "invoice", max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        state.append(batch, batch_id)

    query = (
        source.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state.fold_waiting()
    current = state.read()
    if current is None:
        return spark.createDataFrame([], "invoice_id string, customer_id string, invoice_date date, due_date date, amount decimal(18,2), balance decimal(18,2), status string")
    return staged_from_current(current.drop("_v"), as_of)
