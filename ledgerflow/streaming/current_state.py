"""Keep the current version of every record as new records land.

The state is a versioned table in a :class:`TableStore` holding, per record
id, the landed row with the greatest ``SyncToken`` (as an integer). A batch
of newly landed rows is folded in with a version check: an incoming row
replaces the stored one only when its version is greater, so late, repeated
or older rows can never roll a record back, and replaying a batch changes
nothing. Each merge writes a new table version and then switches a commit
file naming that version and the batch it covers, in one atomic rename, so a
stop at any point leaves either the old state or the new one.

A merge rewrites the whole state. Streams of many small batches therefore
:meth:`~CurrentState.append` them: a batch is written once beside the state, and
the waiting batches are folded in together when they outnumber it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.landing import current_versions, sync_version
from ..sources.store import TableStore, read_text, write_text_atomic


class CurrentState:
    def __init__(self, spark: SparkSession, store: TableStore, name: str):
        self.spark = spark
        self.store = store
        self.name = name

    @property
    def _commit_path(self) -> str:
        return f"{self.store.root}/{self.name}/_COMMIT.json"

    def last_commit(self) -> dict:
        text = read_text(self.spark, self._commit_path)
        return json.loads(text) if text else {}

    def read(self) -> DataFrame | None:
        commit = self.last_commit()
        if not commit.get("version"):
            return None
        return self.spark.read.parquet(f"{self.store.root}/{self.name}/{commit['version']}")

    def merge(self, landed: DataFrame, tag, derive=None) -> DataFrame:
        """Fold ``landed`` rows into the state and commit under ``tag``.

        ``tag`` identifies the batch (a boundary or a stream batch id); a tag
        at or before the last committed one is skipped, which makes replays
        and restarts idempotent. ``derive(old_state, new_state, changed_ids)``
        may write tables kept in step with the state; the versions it
        returns are committed in the same commit file, so state and derived
        tables always switch together.
        """
        commit = self.last_commit()
        if commit and tag <= commit["tag"]:
            return self.read()
        return self._fold(landed, tag, commit, derive)

    def append(self, landed: DataFrame, tag, derive=None) -> None:
        """Take in ``landed`` rows under ``tag``, and fold them in once as many rows wait as the state holds.

        The state at least doubles its intake from one fold to the next, so all
        folds together rewrite a small multiple of the landed rows, however
        many batches bring them. :meth:`fold_waiting` brings the state up to date.
        """
        commit = self.last_commit()
        if commit and tag <= commit["tag"]:
            return
        part = self.store.stage(self.name, landed)
        waiting = commit.get("waiting", []) + [part]
        rows = commit.get("waiting_rows", 0) + self._parts([part]).count()
        write_text_atomic(self.spark, self._commit_path, json.dumps({**commit, "tag": tag, "waiting": waiting, "waiting_rows": rows}))
        if rows >= commit.get("rows", 0):
            self.fold_waiting(derive)

    def fold_waiting(self, derive=None) -> None:
        """Fold all appended batches that still wait into the state."""
        commit = self.last_commit()
        if commit.get("waiting"):
            self._fold(self._parts(commit["waiting"]), commit["tag"], commit, derive)

    def _parts(self, versions: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.store.root}/{self.name}/{v}" for v in versions])

    def merge_late(self, landed: DataFrame) -> None:
        """Fold in rows of batches that are already committed, if the state lacks their versions."""
        commit, state = self.last_commit(), self.read()
        known = state.select(F.col("Id").alias("_known"), F.col("_v").alias("_known_v"))
        fresh = landed.join(known, (F.col("Id") == F.col("_known")) & (F.col("_known_v") >= sync_version()), "left_anti")
        if not fresh.isEmpty():
            self._fold(fresh, commit["tag"], commit)

    def _fold(self, landed: DataFrame, tag, commit: dict, derive=None) -> DataFrame:
        incoming = current_versions(landed).withColumn("_v", sync_version())
        state = self.read()
        if state is None:
            merged = incoming
        else:
            inc = incoming.alias("_i")
            old = state.alias("_o")
            joined = old.join(inc, F.col("_o.Id") == F.col("_i.Id"), "full_outer")
            take_new = F.col("_o.Id").isNull() | (F.col("_i.Id").isNotNull() & (F.col("_i._v") > F.col("_o._v")))
            cols = [c for c in incoming.columns]
            merged = joined.select(
                *[F.when(take_new, F.col(f"_i.{c}")).otherwise(F.col(f"_o.{c}")).alias(c) for c in cols]
            )
        version = self.store.stage(self.name, merged)
        new_state = self._parts([version])
        extras = {} if derive is None else derive(state, new_state, incoming.select("Id"), commit)
        write_text_atomic(self.spark, self._commit_path, json.dumps({"tag": tag, "version": version, "rows": new_state.count(), **extras}))
        return self.read()
