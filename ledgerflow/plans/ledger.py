"""A landing folder seen as a staged ledger.

``Ledger`` wires the readers to the staging operators for one landing folder
and one ``as_of`` date. Every property is a lazy DataFrame: nothing runs until
an action, and Catalyst prunes each plan to the columns and rows it needs.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .. import DEFAULT_AS_OF
from ..operators import staging
from ..sources import accounts as account_source
from ..sources import landing, macro as macro_source
from ..sources.store import TableStore, work_root


class Ledger:
    """Staged tables of one landing folder.

    By default the tables are staged on the fly from the landed records.
    Given ``staged`` (the store the daily ingest job writes), the entity
    tables are read from it instead, so reports scan the compact staged
    Parquet rather than re-deriving the current versions; statuses are then
    the ones fixed at load time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: date | str = DEFAULT_AS_OF,
        loaded_at: datetime | None = None,
        staged: TableStore | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of if isinstance(as_of, date) else date.fromisoformat(str(as_of))
        self.loaded_at = loaded_at
        self.staged = staged
        self._once: dict[str, DataFrame] = {}

    def stage_once(self, *tables: str) -> Ledger:
        """Write these staged tables to the checkpoint folder now, for reports that read them several times."""
        work_root(self.spark)
        for name in tables:
            if self._stored(f"stg_{name}") is None:
                self._once[name] = getattr(self, name).checkpoint()
        return self

    def _stored(self, name: str) -> DataFrame | None:
        if self.staged is not None and self.staged.exists(name):
            return self.staged.read(name)
        return None

    def records(self, entity: str) -> DataFrame:
        return landing.read_records(self.spark, self.root, entity)

    @cached_property
    def staged_invoices(self) -> staging.Staged:
        return staging.stage_invoices(self.records("invoice"), self.as_of, self.loaded_at)

    @cached_property
    def staged_customers(self) -> staging.Staged:
        return staging.stage_customers(self.records("customer"), self.loaded_at)

    @cached_property
    def staged_payments(self) -> staging.Staged:
        return staging.stage_payments(self.records("payment"), self.loaded_at)

    @property
    def invoices_with_lines(self) -> DataFrame:
        """Staged invoices and the ``lines`` of their current records."""
        records = landing.read_records(self.spark, self.root, "invoice", lines=True)
        return staging.stage_invoices(records, self.as_of, self.loaded_at).rows

    @property
    def payments_with_lines(self) -> DataFrame:
        """Staged payments and the ``lines`` of their current records."""
        return staging.stage_payments(landing.read_records(self.spark, self.root, "payment", lines=True), self.loaded_at).rows

    @property
    def invoices_with_currency(self) -> DataFrame:
        """Staged invoices and the ``currency`` of their current records."""
        records = landing.read_records(self.spark, self.root, "invoice", also=("CurrencyRef",))
        return staging.stage_invoices(records, self.as_of, self.loaded_at).rows

    @property
    def payments_with_credit(self) -> DataFrame:
        """Staged payments and the ``unapplied`` part of their current records."""
        return staging.stage_payments(landing.read_records(self.spark, self.root, "payment", also=("UnappliedAmt",)), self.loaded_at).rows

    @property
    def invoices(self) -> DataFrame:
        stored = self._stored("stg_invoices")
        return stored if stored is not None else self._once.get("invoices", self.staged_invoices.rows)

    @property
    def customers(self) -> DataFrame:
        stored = self._stored("stg_customers")
        return stored if stored is not None else self._once.get("customers", self.staged_customers.rows)

    @property
    def payments(self) -> DataFrame:
        stored = self._stored("stg_payments")
        return stored if stored is not None else self._once.get("payments", self.staged_payments.rows)

    @property
    def macro(self) -> DataFrame:
        stored = self._stored("macro_indicators")
        if stored is not None:
            return stored
        return macro_source.read_macro(self.spark, f"{self.root}/macro_monthly.parquet")

    @property
    def rate_payloads(self) -> DataFrame:
        return macro_source.read_rate_payloads(self.spark, f"{self.root}/rate_payloads.parquet")

    @property
    def account_export(self) -> DataFrame:
        return account_source.read_account_export(self.spark, f"{self.root}/account_map.parquet")
