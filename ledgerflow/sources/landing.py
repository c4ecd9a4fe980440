"""Landed accounting-API records.

Each extract appends one row per returned record, so a record can land several
times: unchanged (an exact repeat) or as a newer edit. ``(Id, SyncToken)``
identifies a version and the current state of a record is the version with the
greatest ``SyncToken`` read as an integer.

Reads always use an explicit schema that names only the fields the staging
jobs need, so the Parquet scan prunes the large unread columns (invoice lines,
memos, notes) instead of decoding them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_META = T.StructType(
    [
        T.StructField("CreateTime", T.StringType()),
        T.StructField("LastUpdatedTime", T.StringType()),
    ]
)
_REF = T.StructType([T.StructField("value", T.StringType()), T.StructField("name", T.StringType())])

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.StringType()),
        T.StructField("SyncToken", T.StringType()),
        T.StructField("MetaData", _META),
        T.StructField("DisplayName", T.StringType()),
        T.StructField("PrimaryEmailAddr", T.StructType([T.StructField("Address", T.StringType())])),
        T.StructField(
            "BillAddr",
            T.StructType([T.StructField("City", T.StringType()), T.StructField("Country", T.StringType())]),
        ),
        T.StructField("Balance", T.DoubleType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.StringType()),
        T.StructField("SyncToken", T.StringType()),
        T.StructField("MetaData", _META),
        T.StructField("TxnDate", T.StringType()),
        T.StructField("DueDate", T.StringType()),
        T.StructField("CustomerRef", _REF),
        T.StructField("TotalAmt", T.DoubleType()),
        T.StructField("Balance", T.DoubleType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.StringType()),
        T.StructField("SyncToken", T.StringType()),
        T.StructField("MetaData", _META),
        T.StructField("TxnDate", T.StringType()),
        T.StructField("CustomerRef", _REF),
        T.StructField("TotalAmt", T.DoubleType()),
        T.StructField("PaymentMethodRef", _REF),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

#: Lines of invoices and payments; read only where a job asks for them.
LINE_TYPES = {
    "invoice": "array<struct<Amount: double, DetailType: string, "
    "SalesItemLineDetail: struct<ItemRef: struct<value: string, name: string>, Qty: double>>>",
    "payment": "array<struct<Amount: double, LinkedTxn: array<struct<TxnId: string, TxnType: string>>>>",
}

#: Other fields that only some jobs read.
OTHER_TYPES = {"CurrencyRef": "struct<value: string>", "UnappliedAmt": "double"}

SCHEMAS = {
    "customer": CUSTOMER_SCHEMA,
    "invoice": INVOICE_SCHEMA,
    "payment": PAYMENT_SCHEMA,
}

RECORD_TABLES = {
    "customer": "customer_records",
    "invoice": "invoice_records",
    "payment": "payment_records",
}


def records_path(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/{RECORD_TABLES[entity]}.parquet"


def read_records(spark: SparkSession, root: str, entity: str, lines: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """All landed rows of one entity ('customer', 'invoice' or 'payment'), with their ``Line`` lists or other fields if asked for."""
    schema = T.StructType([*SCHEMAS[entity].fields])
    if lines:
        schema.add("Line", T.DataType.fromDDL(LINE_TYPES[entity]))
    for name in also:
        schema.add(name, T.DataType.fromDDL(OTHER_TYPES[name]))
    return spark.read.schema(schema).parquet(records_path(root, entity))


ENTITY_NAMES = {"customer": "Customer", "invoice": "Invoice", "payment": "Payment"}


def page_schema(entity: str) -> T.StructType:
    """Schema of one API response page: an envelope around a list of records."""
    record = T.StructType([f for f in SCHEMAS[entity].fields if f.name != "extracted_at"])
    return T.StructType(
        [
            T.StructField(
                "QueryResponse",
                T.StructType(
                    [
                        T.StructField(ENTITY_NAMES[entity], T.ArrayType(record)),
                        T.StructField("startPosition", T.LongType()),
                        T.StructField("maxResults", T.LongType()),
                    ]
                ),
            ),
            T.StructField("time", T.StringType()),
        ]
    )


def read_entity_pages(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Records of every API response page under ``path`` (JSON, one page per file).

    Each page is parsed with an explicit schema and its record list exploded;
    a page without the envelope or the list contributes no rows. The page's
    ``time`` becomes ``extracted_at``, so pages feed the same staging as
    landed record tables.
    """
    pages = spark.read.schema(page_schema(entity)).option("multiLine", True).json(path)
    records = pages.select(
        F.explode(F.col(f"QueryResponse.{ENTITY_NAMES[entity]}")).alias("r"),
        F.try_to_timestamp(F.col("time"), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX")).alias("extracted_at"),
    )
    return records.select("r.*", "extracted_at")


#: Landed files are streamed in micro-batches of about this size, however small the files are.
BYTES_PER_BATCH = 512 * 1024 * 1024


def read_record_stream(spark: SparkSession, root: str, entity: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The entity's landed records as a streaming source, oldest files first.

    A micro-batch takes ``max_files_per_trigger`` files or, unless that is
    given, files of :data:`BYTES_PER_BATCH` together.

    A record set is either a folder of files or a single file; a single file
    is read through its folder with a file-name filter, since a file stream
    source watches folders.
    """
    path = records_path(root, entity)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    reader = spark.readStream.schema(SCHEMAS[entity]).option(*limit)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def sync_version(col: str = "SyncToken") -> Column:
    """Edit counter as an integer; text that is not a number ranks lowest."""
    return F.coalesce(F.col(col).try_cast("bigint"), F.lit(-1).cast("bigint"))


def current_versions(records: DataFrame, key: str = "Id") -> DataFrame:
    """One row per record id: the version with the greatest SyncToken.

    ``(Id, SyncToken)`` determines the whole row, so versions that tie are
    exact copies and either one may be kept. The aggregation shuffles on the
    record id, which is unique per record and therefore free of the
    customer-level skew of the ledger; map-side partial aggregation folds
    repeats that land in the same input split before the shuffle.
    """
    cols = [c for c in records.columns]
    return (
        records.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c != key]), sync_version()).alias("_row"))
        .select(key, "_row.*")
    )


def local_date(iso_timestamp: Column) -> Column:
    """Date written in an ISO timestamp, in the timestamp's own offset.

    ``2026-05-21T18:48:43-07:00`` gives 2026-05-21; converting to UTC first
    would give the next day.
    """
    return F.try_to_date(F.substring(iso_timestamp, 1, 10), "yyyy-MM-dd")


def instant(iso_timestamp: Column) -> Column:
    """The instant an ISO timestamp with offset denotes."""
    return F.try_to_timestamp(iso_timestamp, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

