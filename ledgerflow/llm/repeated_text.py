"""Removal of long strings that the corpus holds more than once.

A suffix array of all texts would be many times their size. Most of a corpus
does not repeat, though, and most of what repeats lies in whole copies or long
passages, so little is left to sort:

1. Each possible start of a repeated string belongs to an anchor, the place in
   the string whose short piece has the smallest hash. Equal strings have equal
   anchors at equal distances. An anchor whose piece occurs once cannot lie in
   a repeat; anchors whose whole surroundings are equal repeat throughout.
2. The starts around the other anchors are suffix-sorted, bucket by bucket of
   equal anchor pieces, with a difference cover (see :mod:`.suffixes`).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import checkpointed
from .files import new_folder
from .suffixes import repeated_starts

#: Bytes of text that are worked on at a time; a longer text is cut with overlap.
BLOCK = 1_000_000
#: Surroundings of one anchor piece that one bucket holds; more are split by their distance to the anchor and the bytes that equal strings there share.
BUCKET_ROWS = 20_000
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    result = np.ones(n, np.uint64)
    known = 1
    while known < n:
        more = min(known, n - known)
        result[known : known + more] = result[:more] * np.uint64(pow(base, known, 1 << 64))
        known += more
    return result


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Anchors:
    """Finds anchors and hashes strings in blocks of concatenated texts."""

    def __init__(self, length: int, block: int = BLOCK):
        self.length, self.piece = length, min(24, length // 2)
        size = 2 * block + 2 * length
        self.up, self.down = _powers(_BASE, size + 1), _powers(pow(_BASE, -1, 1 << 64), size + 1)

    def find(self, data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        """Runs of starts that share an anchor, over texts that end at ``ends``.

        ``start`` and ``count`` give the run, ``offset`` the anchor's distance from
        its first start, ``piece`` the hash of the anchor piece and ``around`` that
        of all bytes the run's strings cover.
        """
        span = self.length - self.piece + 1
        starts_of = np.append(0, ends[:-1])
        opening = np.zeros(len(data) + 1, np.int32)
        long = ends - starts_of >= self.length
        np.add.at(opening, starts_of[long], 1)
        np.add.at(opening, ends[long] - self.length + 1, -1)
        starts = np.flatnonzero(np.cumsum(opening)[:-1])
        if not len(starts):
            return {name: np.zeros(0, np.int64) for name in ("start", "count", "offset", "piece", "around")}
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        pieces = _mixed((sums[self.piece :] - sums[: -self.piece]) * self.down[: len(data) - self.piece + 1])
        # The low bits of the order hold the position, so a minimum also says where it is.
        bits = np.uint64(len(data).bit_length())
        order = (pieces >> bits << bits) | np.arange(len(pieces), dtype=np.uint64)
        padded = np.full(-(-len(order) // span) * span + span, _MASK, np.uint64)
        padded[: len(order)] = order
        blocks = padded.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(blocks, axis=1).ravel()
        anchor = (np.minimum(ahead[starts], behind[starts + span - 1]) & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
        new = np.append(True, (np.diff(anchor) != 0) | (np.diff(starts) != 1))
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(starts)))
        start, at = starts[first], anchor[first]
        around = (sums[start + count - 1 + self.length] - sums[start]) * self.down[start]
        around = _mixed(around + _mixed((count << 20 | (at - start)).astype(np.uint64)))
        return {"start": start, "count": count, "offset": at - start, "piece": pieces[at].view(np.int64), "around": around.view(np.int64)}


def _blocks(ids: list, texts: list[bytes], length: int, limit: int) -> Iterator[tuple[list, list[int], np.ndarray, np.ndarray]]:
    """Texts joined to blocks of about ``limit`` bytes, as (ids, first byte of each part, data, ends).

    A longer text comes in parts that overlap by ``length`` - 1 bytes, so each
    possible start is in one part with all of its string.
    """
    held: list[tuple[object, int, bytes]] = []
    size = 0
    for key, text in zip(ids, texts, strict=True):
        for first in range(0, max(1, len(text) - length + 1), limit):
            part = text[first : first + limit + length - 1]
            if held and size + len(part) > limit:
                yield _joined(held)
                held, size = [], 0
            held.append((key, first, part))
            size += len(part)
    if held:
        yield _joined(held)


def _joined(parts: list[tuple[object, int, bytes]]) -> tuple[list, list[int], np.ndarray, np.ndarray]:
    ends = np.cumsum([len(p[2]) for p in parts])
    return [p[0] for p in parts], [p[1] for p in parts], np.frombuffer(b"".join(p[2] for p in parts), np.uint8), ends


def find_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Runs of starts by anchor for rows of (key, text): key, start, count, offset, piece, around."""
    kind = texts.schema["key"].dataType.simpleString()
    spark = texts.sparkSession

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            keys = batch.column(0)
            for owners, firsts, data, ends in _blocks(range(batch.num_rows), [t.as_buffer().to_pybytes() for t in batch.column(1)], length, BLOCK):
                found = anchors.find(data, ends)
                part = np.searchsorted(ends, found["start"], side="right")
                start = found["start"] - np.append(0, ends[:-1])[part] + np.array(firsts)[part]
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.take(pa.array(np.array(owners)[part])),
                        pa.array(start, pa.int64()),
                        pa.array(found["count"], pa.int32()),
                        pa.array(found["offset"], pa.int32()),
                        pa.array(found["piece"], pa.int64()),
                        pa.array(found["around"], pa.int64()),
                    ],
                    ["key", "start", "count", "offset", "piece", "around"],
                )

    schema = f"key {kind}, start long, count int, offset int, piece long, around long"
    # Read twice, so written once.
    folder = new_folder(spark, "anchors")
    texts.select("key", "text").mapInArrow(find, schema).write.parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def _sorted_spans(rows: DataFrame, length: int) -> DataFrame:
    """Repeated strings among the starts of ``rows`` (key, start, count, piece, split, around_text), as spans."""
    kind = rows.schema["key"].dataType.simpleString()

    def spans(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        texts = table.column("around_text").to_pylist()
        counts, first = table.column("count").to_numpy(), table.column("start").to_numpy()
        places = np.cumsum([0, *map(len, texts[:-1])])
        row = np.repeat(np.arange(len(texts)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        hit = repeated_starts(b"".join(texts), places[row] + within, length)
        row, at = row[hit], first[row[hit]] + within[hit]
        new = np.append(True, (np.diff(row) != 0) | (np.diff(at) != 1))[: len(row)]
        last = np.append(new[1:], True)[: len(row)]
        return pa.RecordBatch.from_arrays(
            [table.column("key").combine_chunks().take(pa.array(row[new])), pa.array(at[new]), pa.array(at[last] + length)], ["key", "start", "stop"]
        )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buckets arrive one after the other; whole buckets are gathered up to a block.
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            pieces, splits = batch.column("piece").to_numpy(), batch.column("split").to_numpy()
            edges = np.flatnonzero(np.append(True, (np.diff(pieces) != 0) | (np.diff(splits) != 0))[: len(pieces)]).tolist()
            for begin, end in zip(edges, [*edges[1:], len(pieces)], strict=True):
                bucket = (pieces[begin], splits[begin])
                if size > BLOCK and bucket != last_bucket:
                    yield spans(held)
                    held, size = [], 0
                held.append(batch.slice(begin, end - begin))
                size += held[-1].nbytes
                last_bucket = bucket
        if held:
            yield spans(held)

    return (
        rows.repartition("piece", "split")
        .sortWithinPartitions("piece", "split")
        .mapInArrow(sort, f"key {kind}, start long, stop long")
    )


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Strings of ``length`` bytes that start more than once in the texts, as (key, start, stop); spans may overlap.

    ``texts`` has a unique ``key``, the ``text`` as binary, and ``carried`` with anything else.
    """
    anchors = find_anchors(texts, length)
    often = anchors.groupBy("piece").agg(F.count("*").alias("n")).filter("n > 1").select("piece")
    rows = checkpointed(anchors.join(often, "piece"))
    kinds = checkpointed(
        rows.groupBy("piece", "around").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "count", "offset")).alias("one"))
    )
    whole = rows.join(kinds.filter("copies > 1").select("piece", "around"), ["piece", "around"]).select(
        "key", "start", (F.col("start") + F.col("count") - 1 + length).alias("stop")
    )
    # One of each kind of surroundings goes on, where a piece has several kinds.
    mixed = kinds.groupBy("piece").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    width = F.greatest(F.lit(1), F.ceil(F.lit(length) / F.ceil(F.col("kinds") / BUCKET_ROWS))).cast("int")
    wanted = kinds.join(mixed, "piece").select("one.*", "piece", width.alias("width"))
    by_text = wanted.groupBy(F.col("key").alias("owner")).agg(F.collect_list(F.struct("start", "count", "offset", "piece", "width")).alias("runs"))
    kind = texts.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = ["key", "start", "count", "piece", "split", "around_text"]
        for batch in batches:
            for key, text, runs in zip(batch.column(0), batch.column(1), batch.column("runs").to_pylist(), strict=True):
                data = text.as_buffer().to_pybytes()
                rows = []
                for run in runs:
                    start, stop, width = run["start"], run["start"] + run["count"], run["width"]
                    anchor = start + run["offset"]
                    while start < stop:  # one part for each range of distances to the anchor
                        split = (anchor - start) // width
                        end = min(stop, anchor - split * width + 1)
                        if width < length:  # all strings of the part have these bytes
                            split = split << 32 | zlib.crc32(data[anchor - split * width : anchor - (split + 1) * width + 1 + length])
                        rows.append((start, end - start, run["piece"], split, data[start : end - 1 + length]))
                        start = end
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(rows), batch.column(0).type)]
                    + [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    schema,
                )

    parts = (
        texts.join(by_text, F.col("key") == F.col("owner"))
        .select("key", "text", "carried", "runs")
        .mapInArrow(cut, f"key {kind}, start long, count int, piece long, split long, around_text binary")
    )
    return whole.unionByName(_sorted_spans(parts, length))


def remove_repeats(
    documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which starts elsewhere in the corpus too.

    Texts are taken as UTF-8, null as empty; strings do not reach across
    documents, overlapping occurrences count, and all are judged on the texts
    as given. Returns ``key``, ``kept`` (binary: what is left, joined; cuts can
    fall inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``
    (unbroken removed runs), and after them the columns named in ``carry``.
    Keys must be unique; rows without a key are left out.
    """
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = documents.select(F.col(key).alias("key"), content.alias("text"), F.struct(F.lit(0), *carry).alias("carried"))
    # Both joins of the texts below then read the same shuffled copy of them.
    rows = rows.filter("key IS NOT NULL")
    spans = repeated_spans(rows, length).groupBy(F.col("key").alias("marked")).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    schema = rows.select("key", "carried").schema.add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for data, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                parts, at, count = [], 0, 0
                for span in sorted(spans or (), key=lambda s: s["start"]):
                    if span["start"] > at or not count:
                        parts.append(data[at : span["start"]])
                        count += 1
                    at = max(at, span["stop"])
                parts.append(data[at:])
                kept.append(b"".join(parts))
                removed.append(len(data) - len(kept[-1]))
                runs.append(count)
            sizes = pa.array([len(k) + r for k, r in zip(kept, removed, strict=True)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column("carried"), pa.array(kept, pa.binary()), sizes, pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                ["key", "carried", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    joined = rows.join(spans, F.col("key") == F.col("marked"), "left").select("key", "text", "spans", "carried")
    result = joined.mapInArrow(cut, schema)
    return result.select(
        F.col("key").alias(key), "kept", "n_bytes", "n_removed", "n_spans", *(F.col("carried").getField(name).alias(name) for name in carry)
    )
