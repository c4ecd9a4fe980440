"""Landed records kept as they came, in a log that batches only add to.

A batch writes its own new records and nothing else. Readers see all parts of
the log; the manifest of the table store names them, so a batch appears whole
or not at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import TableStore

#: What makes a landed record; later landings of the same version are records of their own.
RECORD_KEY = ["Id", "SyncToken", "extracted_at"]


@dataclass
class RecordLog:
    """One record set's log, as parts under ``name`` in a table store."""

    store: TableStore
    name: str
    fold_at: int = 32

    def parts(self) -> list[str]:
        current = self.store.current_version(self.name)
        return current.split(",") if current else []

    def read(self) -> DataFrame | None:
        """All records of the log, or None before the first batch."""
        parts = self.parts()
        return self.store.spark.read.parquet(*[f"{self.store.root}/{self.name}/{p}" for p in parts]) if parts else None

    def append(self, records: DataFrame) -> int:
        """Add the records that the log does not hold yet; returns how many.

        Only the part of the log that landed in the batch's own time is
        compared. A replayed batch adds nothing.
        """
        new = records.dropDuplicates(RECORD_KEY)
        held = self.read()
        if held is not None:
            first, last = records.agg(F.min("extracted_at"), F.max("extracted_at")).first()
            same_time = held.filter(F.col("extracted_at").between(F.lit(first), F.lit(last))).select(*RECORD_KEY)
            new = new.join(same_time, RECORD_KEY, "left_anti")
        part = self.store.stage(self.name, new)
        rows = self.store.spark.read.parquet(f"{self.store.root}/{self.name}/{part}").count()
        if rows:
            self.store.switch({self.name: ",".join([*self.parts(), part])})
            if len(self.parts()) >= self.fold_at:
                self.fold()
        return rows

    def fold(self) -> None:
        """Write all parts as one, ordered by landing time; readers see the same records before and after."""
        records = self.read()
        if records is not None:
            self.store.switch({self.name: self.store.stage(self.name, records.repartitionByRange("extracted_at", "Id").sortWithinPartitions("extracted_at"))})
