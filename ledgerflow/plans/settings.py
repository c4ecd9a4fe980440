"""Session settings sized to the ledger.

Shuffle partitions and input split size are derived from the landed bytes and
the cores available, so that each task handles roughly a target amount of
data whatever the scale; adaptive execution then coalesces small partitions
and splits skewed ones (one customer can hold a tenth of all invoices, which
lands in one partition of any customer-keyed shuffle).
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def landed_bytes(spark: SparkSession, root: str) -> int:
    """Total size of the files under the landing folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def sized_settings(input_bytes: int, cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings for a job over ``input_bytes`` of landed data on ``cores`` cores."""
    by_size = math.ceil(input_bytes / target_bytes)
    partitions = max(cores, by_size)
    # Round up to a multiple of the cores so the last wave is full.
    partitions = int(math.ceil(partitions / cores) * cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_bytes),
    }


def apply_sized_settings(spark: SparkSession, root: str, cores: int | None = None) -> dict[str, str]:
    """Size the session's runtime settings to the landing folder; returns what was set."""
    cores = cores or spark.sparkContext.defaultParallelism
    settings = sized_settings(landed_bytes(spark, root), cores)
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings
