"""Web archives with a shared compression dictionary.

Each archive starts with a skippable Zstandard frame that holds a dictionary
built from archived pages. The records follow, each a frame of its own, so a
reader can start at any record and small pages still compress well. A page
whose payload another page already carries becomes a revisit record without a
payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .files import new_file, open_file

#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
_RECORD_ID = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LISTING_SCHEMA = "file string, records long, bytes long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame, page_id: str, html: str, records: int = 1_000, size: int = 64_000) -> bytes:
    """A dictionary of at most ``size`` bytes from ``records`` pages drawn by a hash of their id.

    Only the first 20,000 characters of a drawn page are used. Too few or too
    small pages give an empty dictionary; archives work without one.
    """
    drawn = (
        pages.filter(F.length(html) > 0)
        .select(F.substring(html, 1, 20_000).alias("html"), F.xxhash64(page_id).alias("draw"))
        .orderBy("draw", "html")
        .limit(records)
    )
    samples = [row["html"].encode() for row in drawn.collect()]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, samples)) // 10), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def with_revisits(pages: DataFrame, page_id: str, html: str, revisit_from: int = 0) -> DataFrame:
    """Adds ``_refers_to``: the smallest id among pages of equal payload, for the other pages.

    Payloads under ``revisit_from`` bytes never refer to another record. Rows
    that repeat that smallest id are responses too.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    keyed = pages.withColumn("_payload_key", F.sha2(payload, 256))
    first = (
        keyed.filter(F.octet_length(payload) >= revisit_from)
        .groupBy(F.col("_payload_key").alias("_first_key"))
        .agg(F.min(page_id).alias("_first"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    joined = keyed.join(first, F.col("_payload_key") == F.col("_first_key"), "left")
    return joined.withColumn("_refers_to", F.when(F.col(page_id) != F.col("_first"), F.col("_first"))).drop(
        "_payload_key", "_first_key", "_first", "_copies"
    )


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_RECORD_ID}{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_RECORD_ID}{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", revisit_from: int = 0
) -> DataFrame:
    """Write one WARC record per row; returns the listing of the archives (file, records, bytes).

    ``html`` is archived in UTF-8, null as an empty payload. One archive is
    written per partition; a partition without rows writes none. Other columns
    are not archived. An empty table gives an empty listing.
    """
    spark = pages.sparkSession
    dictionary = spark.sparkContext.broadcast(train_dictionary(pages, page_id, html))
    rows = with_revisits(pages.select(page_id, url, html), page_id, html, revisit_from)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        frame = dictionary.value
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(frame) if frame else None)
        records = 0
        with new_file(folder, ".warc.zst") as (name, out):
            if frame:
                out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(frame).to_bytes(4, "little") + frame)
            while first is not None:
                for page, address, text, refers_to in zip(*(c.to_pylist() for c in first.columns), strict=True):
                    out.write(compressor.compress(_record(page, address, (text or "").encode(), refers_to)))
                    records += 1
                first = next(batches, None)
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [records], "bytes": [size]})

    listing = rows.select(page_id, url, html, "_refers_to").mapInArrow(write, LISTING_SCHEMA).collect()
    return spark.createDataFrame(listing, LISTING_SCHEMA)


def read_records(stream) -> Iterator[dict]:
    """The records of one archive, from a readable and seekable stream."""
    head = stream.read(8)
    dictionary = None
    if int.from_bytes(head[:4], "little") == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(stream.read(int.from_bytes(head[4:], "little")))
    else:
        stream.seek(0)
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(stream, read_across_frames=True), 1 << 20)
    while plain.readline():  # the version line
        fields = {}
        while line := plain.readline().strip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        http, _, payload = plain.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
        plain.read(4)
        refers_to = fields.get("WARC-Refers-To")
        yield {
            "page_id": int(fields["WARC-Record-ID"][len(_RECORD_ID) + 1 : -1]),
            "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": int(refers_to[len(_RECORD_ID) + 1 : -1]) if refers_to else None,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload": payload if refers_to is None else None,
        }


def read_archives(listing: DataFrame, batch_bytes: int = 8_000_000) -> DataFrame:
    """All records of the listed archives. A revisit has the digest and size of the payload it refers to, and no payload."""
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload_digest", pa.string()),
            ("payload_bytes", pa.int64()),
            ("payload", pa.binary()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with open_file(name) as stream:
                    held, size = [], 0
                    for record in read_records(stream):
                        held.append(record)
                        size += 500 + len(record["payload"] or b"")
                        if size > batch_bytes:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    return listing.select("file").mapInArrow(read, RECORD_SCHEMA)
