"""Raw token-id files with constant-time access by document key.

A store is a set of shards in ascending key order. A shard is the ids of its
documents end to end, then an index, then a footer. The index is a minimal
perfect hash of the shard's keys: it gives every key a slot of its own, and
the slot holds where the document starts, how many ids it has, and a
fingerprint that tells foreign keys apart. Keys themselves are not stored.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import accumulate
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .chunks import ChunkResults, text_groups
from .files import new_file, open_file

MAGIC = b"TOKIDS01"
SHARD_SCHEMA = "file string, first_key long, last_key long, documents long, ids long"
FOUND_SCHEMA = "key long, start long, n_tokens long, ids binary"


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of integer keys."""
    h = keys.astype(np.int64).view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


class PerfectHash:
    """Maps n distinct integer keys to 0..n-1.

    Each level hashes the keys that are left into as many bits as there are
    keys. Keys alone on their bit are placed there; the others go to the next
    level. A key's slot is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self.ranks = [np.cumsum(bits, dtype=np.int64) for bits in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            at = (_mix(keys, len(levels)) % np.uint64(len(keys))).astype(np.int64)
            alone = np.bincount(at, minlength=len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for some foreign keys, any slot for the others."""
        result = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            at = (_mix(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            here = bits[at]
            result[left[here]] = self.before[level] + self.ranks[level][at[here]] - 1
            left = left[~here]
        return result


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """An open shard."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        tail = stream.read_at(12, size - 12)
        if tail[4:] != MAGIC:
            raise ValueError("not a token-id shard")
        length = int.from_bytes(tail[:4], "little")
        footer = json.loads(stream.read_at(length, size - 12 - length))
        self.dtype = np.dtype(footer["dtype"])
        n, at, levels = footer["documents"], footer["index"], []
        for bits in footer["levels"]:
            levels.append(np.unpackbits(np.frombuffer(stream.read_at((bits + 7) // 8, at), np.uint8), count=bits).astype(bool))
            at += (bits + 7) // 8
        self.hash = PerfectHash(levels)
        self.fingerprints = np.frombuffer(stream.read_at(4 * n, at), "<u4")
        self.starts = np.frombuffer(stream.read_at(8 * n, at + 4 * n), "<i8")
        self.lengths = np.frombuffer(stream.read_at(8 * n, at + 12 * n), "<i8")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1 where the shard lacks it (a foreign key passes once in 2**32)."""
        slots = self.hash.slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == fingerprints(keys[known])
        return np.where(known, slots, -1)

    def read(self, slots: np.ndarray, block: int = 4_000_000) -> Iterator[tuple[int, np.ndarray]]:
        """(slot, ids) in file order; neighbouring documents share a read of about ``block`` bytes."""
        width = self.dtype.itemsize
        held, first, size = b"", 0, 0
        for slot in slots[np.argsort(self.starts[slots], kind="stable")].tolist():
            start, length = int(self.starts[slot]) * width, int(self.lengths[slot]) * width
            if start < first or start + length > first + size:
                first, held = start, self.stream.read_at(max(length, block), start)
                size = len(held)
            yield slot, np.frombuffer(held, self.dtype, length // width, start - first)


def _index_bytes(keys: np.ndarray, lengths: np.ndarray, dtype: np.dtype, payload: int) -> bytes:
    table = PerfectHash.build(keys)
    slots = table.slots(keys)
    columns = [np.zeros(len(keys), kind) for kind in ("<u4", "<i8", "<i8")]
    for column, values in zip(columns, (fingerprints(keys), np.cumsum(lengths) - lengths, lengths), strict=True):
        column[slots] = values
    footer = json.dumps(
        {"dtype": dtype.str, "documents": len(keys), "index": payload, "levels": [len(bits) for bits in table.levels]}
    ).encode()
    bits = b"".join(np.packbits(level).tobytes() for level in table.levels)
    return bits + b"".join(c.tobytes() for c in columns) + footer + len(footer).to_bytes(4, "little") + MAGIC


def write_store(
    documents: DataFrame, folder: str, tokenizer_json: bytes, key: str = "doc_id", text: str = "text", end_id: int = 1
) -> list[Row]:
    """Encode every whole text, append ``end_id`` and write the ids in ascending key order.

    Returns the shards in order, one row for each (file, first_key, last_key,
    documents, ids); their number is that of the partitions. Null texts are
    empty and have only the end id. Rows that share a key are stored as one
    document, in the order of their texts. Rows without a key are an error.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast({"file": tokenizer_json})
    # The words of a text tokenise alone, so each distinct word goes to the library once.
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        kept = shared.value
        if "ids" not in kept:
            tokenizer = Tokenizer.from_str(kept["file"].decode())
            kept["dtype"] = np.dtype("<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
            letter = "H" if kept["dtype"].itemsize == 2 else "I"
            kept["ids"] = ChunkResults(
                lambda chunks: [
                    pack(f"<{len(ids)}{letter}", *ids) for ids in (e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False))
                ]
            )
        dtype = kept["dtype"]
        end = np.array([end_id], dtype).tobytes()
        keys: list[int] = []
        lengths: list[int] = []
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        with new_file(folder, ".ids") as (name, out):
            while batch is not None:
                ids = (b"".join(c) + end for group in text_groups(batch.column("text").to_pylist()) for c in kept["ids"].of(group, b""))
                for k, packed in zip(batch.column("key").to_pylist(), ids, strict=True):
                    if k is None:
                        raise ValueError("a document has no key")
                    out.write(packed)
                    if keys and keys[-1] == k:
                        lengths[-1] += len(packed) // dtype.itemsize
                    else:
                        keys.append(k)
                        lengths.append(len(packed) // dtype.itemsize)
                batch = next(batches, None)
            out.write(_index_bytes(np.array(keys, np.int64), np.array(lengths, np.int64), dtype, sum(lengths) * dtype.itemsize))
        yield pa.RecordBatch.from_pydict(
            {"file": [name], "first_key": [keys[0]], "last_key": [keys[-1]], "documents": [len(keys)], "ids": [sum(lengths)]}
        )

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "key").sortWithinPartitions("key", "text")
    return sorted(ordered.mapInArrow(write, SHARD_SCHEMA).collect(), key=lambda shard: shard["first_key"])


def look_up(shards: list[Row], keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """The stored documents of ``keys``: key, start (ids before it in the whole store), n_tokens and ids.

    ``ids`` are packed as little-endian unsigned 32-bit integers. Keys that the
    store lacks, and null keys, give no row; a repeated key gives a row each.
    """
    spark = keys.sparkSession
    if not shards:
        return spark.createDataFrame([], FOUND_SCHEMA)
    last = np.array([s["last_key"] for s in shards])
    files = [s["file"] for s in shards]
    offsets = [0, *accumulate(s["ids"] for s in shards)]
    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, opened = None, -1
        for batch in batches:
            wanted = batch.column("key").to_numpy()
            of = np.searchsorted(last, wanted)
            for number in np.unique(of[of < len(files)]).tolist():
                if number != opened:
                    shard, opened = Shard(open_file(files[number])), number
                mine = wanted[of == number]
                slots = shard.find(mine)
                mine, slots = mine[slots >= 0], slots[slots >= 0]
                order = np.argsort(shard.starts[slots], kind="stable")
                held: list[tuple] = []
                size = 0
                for k, (slot, ids) in zip(mine[order].tolist(), shard.read(slots), strict=True):
                    held.append((k, offsets[number] + int(shard.starts[slot]), len(ids), ids.astype("<u4").tobytes()))
                    size += 4 * len(ids)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    # Keys in order meet each shard once.
    wanted = keys.select(F.col(key).cast("long").alias("key")).filter("key IS NOT NULL")
    return wanted.repartitionByRange(len(files), "key").sortWithinPartitions("key").mapInArrow(find, FOUND_SCHEMA)
