"""Corpus queries over a data folder: each reads whole tables and returns one row per document or page.

The operators return texts, ids, spans and files; these queries add digests of
them, so that results can be compared without moving the content.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_bpe,
    decontamination,
    hard_negatives,
    html_text,
    quality_model,
    quality_rules,
    repeated_text,
    simhash,
    source_divergence,
    token_counts,
    token_store,
    top_k,
    warc,
)
from .chunks import vocabulary_file
from .files import new_folder
from .labelled_pages import labelled_pages

#: A document scores as good from here on.
GOOD = 0.7
#: Longest documents, in tokens, that need no split for training.
TOKEN_LIMIT = 2048


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def reference_sql(name: str) -> str:
    """DuckDB SQL that states, the literal way, what the query function of this name returns."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()


def held_out(key: str) -> Column:
    """A quarter of the documents, whose labels training never sees."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2


def trained_quality_model(documents: DataFrame, labels: DataFrame) -> quality_model.AdditiveModel:
    """Fit on the labelled documents that are not held out."""
    return quality_model.train(documents, labels.filter(~held_out("doc_id")))


def text_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that the corpus holds more than once."""
    kept = repeated_text.remove_repeats(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text they decode to."""
    both = byte_bpe.round_trip_column(spark, "text", vocabulary_file("byte_bpe_50k.tiktoken"))
    return (
        table(spark, sf_dir, "documents")
        .select("doc_id", both.alias("both"))
        .select(
            "doc_id",
            F.expr("octet_length(both.ids) div 4").alias("n_tokens"),
            F.sha2("both.ids", 256).alias("ids_sha256"),
            F.sha2(F.col("both.text").cast("binary"), 256).alias("decoded_sha256"),
        )
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, then read the records back from the archives."""
    listing = warc.write_archives(table(spark, sf_dir, "pages"), new_folder(spark, "warc"))
    return warc.read_archives(listing).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    weights = html_text.train(labelled_pages())
    texts = table(spark, sf_dir, "pages").select("page_id", "url", html_text.text_column(spark, "html", weights).alias("text"))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of every document to a store, then look every document up in it."""
    documents = table(spark, sf_dir, "documents")
    shards = token_store.write_store(documents, new_folder(spark, "token-ids"), vocabulary_file("word_bpe_49k.json"))
    found = token_store.look_up(shards, documents)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other values: one row for each pair."""
    return decontamination.contaminated(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the quality rules for every document."""
    rows = quality_rules.ledger(table(spark, sf_dir, "documents").select("doc_id", "text"))
    measured = [F.col(f"measured.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return rows.select(
        "doc_id", *measured, (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"), "failures"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document from the additive model."""
    documents = table(spark, sf_dir, "documents")
    model = trained_quality_model(documents, table(spark, sf_dir, "labels"))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), quality_model.score_column(documents, model).alias("score"))
    return scored.select("*", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    counts = table(spark, sf_dir, "documents").select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_counts.count_column(spark, "text", vocabulary_file("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counts.select("*", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector.

    Every seventh vector gets the next label first, so that rows which look
    alike also stand under different labels.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(table(spark, sf_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)


def source_word_use(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set a source apart."""
    return source_divergence.source_divergence(table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return top_k.nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
