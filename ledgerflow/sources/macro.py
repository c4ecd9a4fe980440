"""Monthly macro indicators and the central-bank rate feed.

Rate-feed payloads are JSON text as fetched, one row per fetch. A good body is
``{"observations": [{"d": "yyyy-MM-dd", "<SERIES>": {"v": "4.75"}}, ...]}`` in
date order with ``v`` in percent. Error pages, truncated JSON, empty lists and
values such as ``NA`` are tolerated: they give a NULL rate, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .landing import utc_date

MACRO_SCHEMA = T.StructType(
    [
        T.StructField("indicator_date", T.DateType()),
        T.StructField("bank_rate", T.DecimalType(5, 4)),
        T.StructField("cpi", T.DecimalType(6, 2)),
        T.StructField("gdp_growth", T.DecimalType(6, 4)),
        T.StructField("usd_cad", T.DecimalType(8, 4)),
        T.StructField("sector_index", T.DecimalType(8, 2)),
        T.StructField("consumer_confidence", T.DecimalType(6, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
INDICATORS = ["bank_rate", "cpi", "gdp_growth", "usd_cad", "sector_index", "consumer_confidence"]

RATE_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("series", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def read_macro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MACRO_SCHEMA).parquet(path)


def read_rate_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RATE_PAYLOAD_SCHEMA).parquet(path)


def rate_observations(payloads: DataFrame, series: str | None = None) -> DataFrame:
    """Rate of each fetch, dated the first of the fetch month (UTC).

    The rate is the ``v`` of the last observation under the payload's own
    ``series`` key (or the ``series`` argument) divided by 100, as
    ``decimal(5,4)``. Observations are parsed as maps, so any series name
    works; anything unparsable gives NULL.
    """
    obs_schema = T.StructType(
        [T.StructField("observations", T.ArrayType(T.MapType(T.StringType(), T.StringType())))]
    )
    parsed = F.from_json(F.col("body"), obs_schema, {"mode": "PERMISSIVE"})
    last = F.try_element_at(parsed["observations"], F.lit(-1))
    key = F.lit(series) if series is not None else F.col("series")
    value = F.get_json_object(F.try_element_at(last, key), "$.v").try_cast("decimal(12,6)")
    rate = (value / F.lit(100)).try_cast("decimal(5,4)")
    return payloads.select(
        "fetch_id",
        F.trunc(utc_date(F.col("fetched_at")), "month").alias("indicator_date"),
        rate.alias("bank_rate"),
        "fetched_at",
    )
