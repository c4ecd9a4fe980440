"""Raw documents to training-ready token ids, in stages that each write a table.

A stage is a function of (spark, docs, sf_dir). All but the last return the
columns of documents; a stage that fails can be run again from the table its
predecessor wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import byte_bpe, decontamination, quality_model, queries, repeated_text, simhash
from ledgerflow.llm.chunks import vocabulary_file
from ledgerflow.llm.files import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = queries.trained_quality_model(docs, queries.table(spark, sf_dir, "labels"))
    scored = docs.withColumn("_score", quality_model.score_column(docs, model))
    return scored.filter(F.col("_score") >= queries.GOOD).drop("_score")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, once if its row is repeated."""
    groups = simhash.near_duplicates(docs)
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long strings that the corpus holds more than once.

    A cut can fall inside a character; what is left of that character goes too.
    """
    kept = repeated_text.remove_repeats(docs, carry=("lang", "source"))
    text = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    return kept.select("doc_id", text.alias("text"), "lang", "source").select("*", F.length("text").cast("long").alias("n_chars"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.contaminated(docs, queries.table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("_leaked"))
    return docs.join(leaks, F.col("doc_id") == F.col("_leaked"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    ids = byte_bpe.encode_column(spark, "text", vocabulary_file("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).select("*", F.expr("octet_length(token_ids) div 4").alias("n_tokens"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_text", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a data folder; returns the last stage's table."""
    folder = new_folder(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
