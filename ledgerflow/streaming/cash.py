"""Streaming cash monitor: payments per payment day and method, kept current.

Payment records stream in landing order and may be late, repeated or
superseded. Micro-batches fold into the current-version state (see
:class:`CurrentState`), several at a time when they are small beside it; then
only the (payment day, method) groups touched by them, under their old or new
values, are recomputed from the new state and swapped into the aggregate table. A superseded version therefore
drops out of its old group (its amount is retracted) and counts in its new
one. The aggregate version is committed in the same commit file as the
state, and the stream's checkpoint plus the batch-id tag make restarts
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import payment_fields
from ..sources.landing import read_record_stream
from ..sources.store import TableStore
from .current_state import CurrentState

KEYS = ["payment_date", "payment_method"]
CASH_SCHEMA = "payment_date date, payment_method string, total_received decimal(28,2), payment_count bigint"


def _staged(state: DataFrame) -> DataFrame:
    typed = payment_fields(state)
    return typed.filter(F.size("_reasons") == 0).select("payment_id", "payment_date", "amount", "payment_method")


def daily_cash(payments: DataFrame) -> DataFrame:
    return payments.groupBy(*KEYS).agg(
        F.sum("amount").cast("decimal(28,2)").alias("total_received"),
        F.count(F.lit(1)).alias("payment_count"),
    )


def _null_safe(a: str, b: str):
    cond = None
    for k in KEYS:
        c = F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def stream_daily_cash(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    state = CurrentState(spark, store, "payment_stream_current")

    def derive(old_state, new_state, changed_ids, commit) -> dict:
        new_staged = _staged(new_state)
        touched = new_staged.join(changed_ids.withColumnRenamed("Id", "payment_id"), "payment_id", "left_semi").select(*KEYS)
        if old_state is not None:
            old_touched = _staged(old_state).join(
                changed_ids.withColumnRenamed("Id", "payment_id"), "payment_id", "left_semi"
            ).select(*KEYS)
            touched = touched.unionByName(old_touched)
        touched = touched.distinct().alias("_t")
        fresh = new_staged.alias("_n").join(touched, _null_safe("_n", "_t"), "left_semi")
        recomputed = daily_cash(fresh)
        if commit.get("cash_version"):
            old_cash = spark.read.parquet(f"{store.root}/daily_cash/{commit['cash_version']}").alias("_c")
            kept = old_cash.join(touched, _null_safe("_c", "_t"), "left_anti")
            cash = kept.unionByName(recomputed)
        else:
            cash = recomputed
        return {"cash_version": store.stage("daily_cash", cash)}

    def upsert(batch: DataFrame, batch_id: int) -> None:
        state.append(batch, batch_id, derive)

    source = read_record_stream(spark, landing, "payment", max_files_per_trigger)
    query = (
        source.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state.fold_waiting(derive)
    commit = state.last_commit()
    if not commit.get("cash_version"):
        return spark.createDataFrame([], CASH_SCHEMA)
    return spark.read.parquet(f"{store.root}/daily_cash/{commit['cash_version']}")
