"""Where trained models, their metadata and the model registry live.

Models pass from the weekly training job to the daily scoring job through a
shared folder. Each save goes to a new version folder and then moves a
pointer, so a scoring run never reads a half-written model. Metadata is a
small Parquet table keyed by model name (replaced whole per model on every
run); the registry keeps each model's latest free-form metadata as a map.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.contracts import CONTRACTS, with_failures
from ..sources.store import TableStore, folder_fingerprint, path_exists, read_text, work_root, write_text_atomic

MODEL_INPUTS = ["invoice_records", "customer_records", "payment_records", "macro_monthly"]
"""Landed record sets the models are trained from."""

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("auc_roc", T.DoubleType()),
        T.StructField("training_rows", T.IntegerType()),
        T.StructField("feature_count", T.IntegerType()),
        T.StructField("engine_version", T.StringType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("info", T.MapType(T.StringType(), T.StringType())),
    ]
)


LATEST = "latest"


class ModelStore:
    """Saved models and model tables under one folder.

    Tables (metadata, registry, model outputs) live under ``root`` and
    persist across training runs. Saved models live under a ``tag`` that
    names the data they were trained on, so a model is only reused for the
    same landed data and date. The tag ``LATEST`` holds whatever was saved last,
    for jobs that score new data with the models of an earlier training.
    """

    def __init__(self, spark: SparkSession, root: str, tag: str = "default"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tag = tag
        self.tables = TableStore(spark, f"{self.root}/tables")

    @classmethod
    def for_ledger(cls, spark: SparkSession, landing: str, as_of) -> ModelStore:
        """The store of a landing folder; models tagged by the input files' fingerprint and date.

        Only the record sets the models read are fingerprinted (file names,
        sizes and times), so unrelated files in the landing folder neither
        cost a listing nor invalidate saved models.
        """
        folder = hashlib.sha1(landing.rstrip("/").encode()).hexdigest()[:16]
        root = landing.rstrip("/")
        landed = "|".join(folder_fingerprint(spark, f"{root}/{name}.parquet") for name in MODEL_INPUTS)
        tag = hashlib.sha1(f"{as_of}|{landed}".encode()).hexdigest()[:16]
        return cls(spark, f"{work_root(spark)}/ledgerflow/{folder}/models", tag)

    def latest(self) -> ModelStore:
        """The same store, with the models that were saved last for any data."""
        return ModelStore(self.spark, self.root, LATEST)

    def _pointer(self, name: str, tag: str | None = None) -> str:
        return f"{self.root}/saved/{tag or self.tag}/{name}/_CURRENT"

    def new_model_path(self, name: str) -> str:
        return f"{self.root}/saved/{self.tag}/{name}/v-{uuid.uuid4().hex}"

    def publish(self, name: str, path: str, info: dict | None = None) -> None:
        """Make a saved model current; ``info`` is stored beside it as JSON."""
        if info is not None:
            write_text_atomic(self.spark, f"{path}/_INFO.json", json.dumps(info, sort_keys=True, default=str))
        for tag in {self.tag, LATEST}:
            write_text_atomic(self.spark, self._pointer(name, tag), path)

    def current_path(self, name: str) -> str | None:
        text = read_text(self.spark, self._pointer(name))
        return text.strip() if text and path_exists(self.spark, text.strip()) else None

    def info(self, name: str) -> dict:
        path = self.current_path(name)
        text = read_text(self.spark, f"{path}/_INFO.json") if path else None
        return json.loads(text) if text else {}

    # -- metadata and registry ---------------------------------------------

    def metadata(self) -> DataFrame:
        if self.tables.exists("ml_model_metadata"):
            return self.tables.read("ml_model_metadata")
        return self.spark.createDataFrame([], METADATA_SCHEMA)

    def upsert_metadata(self, row: dict) -> None:
        """Replace the model's metadata row whole (metrics rounded to 4 places); it is dated now unless it says when."""
        full = {"trained_at": datetime.now()} | {f.name: row.get(f.name) for f in METADATA_SCHEMA.fields if f.name in row or f.name != "trained_at"}
        for k in ("accuracy", "auc_roc"):
            if full[k] is not None:
                full[k] = round(float(full[k]), 4)
        new = self.spark.createDataFrame([full], METADATA_SCHEMA)
        failed = with_failures(new, CONTRACTS["ml_model_metadata"]).first()["_failed"]
        if failed:
            raise ValueError(f"metadata of {full['model_name']!r} breaks its contract: {', '.join(failed)}")
        old = self.metadata()
        merged = old.join(new.select("model_name"), "model_name", "left_anti").unionByName(new)
        self.tables.replace("ml_model_metadata", merged)

    def registry(self) -> DataFrame:
        if self.tables.exists("model_registry"):
            return self.tables.read("model_registry")
        return self.spark.createDataFrame([], REGISTRY_SCHEMA)

    def register(self, model_name: str, info: dict, at: datetime | None = None) -> None:
        """Append a registry entry; readers keep the latest per model name."""
        at = at or datetime.now()
        entry = self.spark.createDataFrame(
            [(model_name, at, {k: str(v) for k, v in info.items()})], REGISTRY_SCHEMA
        )
        self.tables.replace("model_registry", latest_registry(self.registry().unionByName(entry)))


def latest_registry(entries: DataFrame) -> DataFrame:
    """The newest entry per model name."""
    return entries.groupBy("model_name").agg(
        F.max_by(F.struct("updated_at", "info"), F.col("updated_at")).alias("_e")
    ).select("model_name", "_e.updated_at", "_e.info")
