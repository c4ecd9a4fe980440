"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, bit by bit, the majority of the hashes of a text's word
runs, so similar texts differ in few bits. Pairs within the allowed distance
are found through an index of fingerprint parts with one bit left out. Parts
can then be long: with three parts for a distance of four, a place in the
index is shared by about one in a million unrelated fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import checkpointed, connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_hashes(text: Column | str, words: int) -> Column:
    """XXH64 (seed 42) of every run of ``words`` words, repeats included, as an array.

    Words are separated by ASCII white space and A-Z count as a-z. A shorter
    text is one run; a text without words, or null, has none.
    """
    content = F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), UPPER, LOWER)
    found = F.filter(F.split(content, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def runs(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - words + 1, F.lit(1)))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.concat_ws(" ", F.slice(w, i, words))))
        return F.when(F.size(w) > 0, hashes).otherwise(F.array().cast("array<bigint>"))

    # The one-element array makes the words a variable, so that they are split once.
    return F.transform(F.array(found), runs)[0]


def majority_bits(hashes: np.ndarray) -> int:
    """Each bit that is set in over half of the hashes."""
    if not len(hashes):
        return 0
    bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = np.ascontiguousarray(hashes[start : start + (1 << 16)]).astype(">i8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4) -> DataFrame:
    """Columns ``key`` and ``fingerprint``: the 64-bit SimHash of every whole text as a long, 0 without words."""
    kind = documents.schema[key].dataType.simpleString()

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(1)
            values, ends = hashes.values.to_numpy(), hashes.offsets.to_numpy()
            found = [majority_bits(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["key", "fingerprint"])

    hashed = documents.select(F.col(key).alias("key"), shingle_hashes(text, words).alias("hashes"))
    return hashed.mapInArrow(combine, f"key {kind}, fingerprint long")


def segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, bits) of the fewest parts, two at least, of which one differs in one bit at most if all differ in ``distance``."""
    n = max(2, distance // 2 + 1)
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def close_pairs(distinct: DataFrame, distance: int, fingerprint: str = "fingerprint", key: str = "key") -> DataFrame:
    """Links (a, b) between rows whose distinct fingerprints differ in ``distance`` bits or fewer.

    Each part of a fingerprint is indexed once for each of its bits, with that
    bit left out. Two parts that differ in one bit are equal where just that
    bit is left out, so an equality join finds them, and its condition
    verifies the whole fingerprints. A pair that meets in several places is
    kept at the first: the lowest part that differs in one bit at most, with
    the differing bit left out (its first bit if there is none).
    """
    parts = segments(distance)

    def part(value: Column, first: int, bits: int) -> Column:
        return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << bits) - 1))

    variants = F.array(
        *(
            F.struct(F.lit(64 * number + bit).alias("place"), part(F.col(fingerprint), first, bits).bitwiseAND(F.lit(~(1 << bit))).alias("rest"))
            for number, (first, bits) in enumerate(parts)
            for bit in range(bits)
        )
    )
    indexed = distinct.select(F.col(key).alias("id"), F.col(fingerprint).alias("bits"), F.explode(variants).alias("at")).select("id", "bits", "at.*")
    a, b = indexed.alias("a"), indexed.alias("b")
    differing = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    first_place = F.lit(None)
    for number, (first, bits) in reversed(list(enumerate(parts))):
        own = part(differing, first, bits)
        # The position of a single set bit is the number of bits below it.
        place = F.when(own == 0, 0).otherwise(F.bit_count(own - 1)) + 64 * number
        first_place = F.when(F.bit_count(own) <= 1, place).otherwise(first_place)
    near = (
        (F.col("a.place") == F.col("b.place"))
        & (F.col("a.rest") == F.col("b.rest"))
        & (F.col("a.id") < F.col("b.id"))
        & (F.bit_count(differing) <= distance)
        & (F.col("a.place") == first_place)
    )
    return a.join(b, near).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """Columns ``key``, ``fingerprint`` and ``component_id`` for every document.

    Two documents are linked if their fingerprints differ in ``distance`` bits
    or fewer, and ``component_id`` is the smallest key that a document reaches
    over links, its own included. Documents without words all have the
    fingerprint 0. Copies share a fingerprint and enter the search once.
    """
    marked = checkpointed(fingerprints(documents, key, text, words))
    classes = checkpointed(marked.groupBy("fingerprint").agg(F.min("key").alias("first")))
    stars = connected_components(close_pairs(classes, distance, key="first"))
    reached = classes.join(stars, F.col("first") == F.col("node"), "left").select(
        F.col("fingerprint").alias("class"), F.coalesce("component", "first").alias("component_id")
    )
    return marked.join(reached, F.col("fingerprint") == F.col("class")).select(F.col("key").alias(key), "fingerprint", "component_id")
