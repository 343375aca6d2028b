"""Web archives (WARC) in seekable Zstandard bundles."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote
from uuid import uuid4

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstream.llm.components import cut_lineage

#: Marks a skippable frame and, at the very end of a file, its seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class BundleWriter:
    """A file of independent Zstandard frames, each of whole records, with a table of frame sizes at its end."""

    def __init__(self, folder: str, frame_bytes: int):
        system, root = fs.FileSystem.from_uri(folder)
        self.name = f"{uuid4().hex}.warc.zst"
        self.stream = system.open_output_stream(f"{root}/{self.name}", compression=None)
        self.frame_bytes, self.waiting, self.sizes, self.written = frame_bytes, bytearray(), [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame, and where in it the record begins."""
        if self.waiting and len(self.waiting) + len(record) > self.frame_bytes:
            self.flush()
        place = len(self.sizes), len(self.waiting)
        self.waiting += record
        return place

    def flush(self) -> None:
        frame = zstandard.ZstdCompressor(level=3).compress(bytes(self.waiting))
        self.stream.write(frame)
        self.sizes.append((len(frame), len(self.waiting)))
        self.written += len(frame)
        self.waiting.clear()

    def close(self) -> None:
        if self.waiting:
            self.flush()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.stream.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, folder: str, name: str):
        system, root = fs.FileSystem.from_uri(folder)
        self.file = system.open_input_file(f"{root}/{name}")
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        self.sizes = list(struct.iter_unpack("<II", self.file.read_at(8 * count, end - 9 - 8 * count)))
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        packed, size = self.sizes[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, self.starts[number]), max_output_size=size)


def warc_record(key: str | None, uri: str | None, payload: bytes, date: str, refers_to: str | None, revisit: bool) -> bytes:
    """One record. A revisit keeps the HTTP header, which tells the payload's size, and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{quote(key or '')}>", f"WARC-Date: {date}"]
    head += [f"WARC-Target-URI: {quote(uri, safe=':/?#[]@!$&()*+,;=%~')}"] if uri else []
    head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{quote(refers_to or '')}>"] if revisit else []
    body = http if revisit else http + payload
    head += ["Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", payload: str = "html",
                   least_bytes: int = 1000, frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 30) -> DataFrame:
    """Write a record for every page into bundles below ``folder``, a place all executors share.

    Returns the index (key, bundle, frame, start, length) that finds a record: its file, the frame there, and
    where the record lies in the unpacked frame. Of records with equal payloads of at least ``least_bytes``
    bytes, the one with the largest key holds the payload and the others refer to it; rows that repeat that
    key hold it too. A null payload is written as an empty one. Each task writes files of its own and names
    them at random, so a task that runs twice leaves a file that no index names.
    """
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(f"`{payload}`"), F.lit(""))
    rows = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{uri}`").cast("string").alias("uri"), body.alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= least_bytes, F.sha1(F.col("payload").cast("binary"))))
    repeated = rows.where("digest is not null").groupBy("digest").agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    known = rows.join(repeated.select("digest", "first"), "digest", "left")
    known = known.select(F.col("key").cast("string").alias("key"), "uri", "payload", F.when(F.col("first") != F.col("key"), F.col("first").cast("string")).alias("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle, places = None, []
        for batch in batches:
            for page, target, text, first in zip(batch["key"], batch["uri"], batch["payload"], batch["first"], strict=True):
                bundle = bundle or BundleWriter(folder, frame_bytes)
                record = warc_record(page, target, text.encode("utf-8", "replace"), date, first, first is not None)
                places.append((page, bundle.name, *bundle.add(record), len(record)))
                if bundle.written >= bundle_bytes:
                    bundle.close()
                    bundle = None
            yield pd.DataFrame(places, columns=["key", "bundle", "frame", "start", "length"])
            places = []
        if bundle:
            bundle.close()

    index = known.mapInPandas(write, "key string, bundle string, frame int, start long, length long")
    return cut_lineage(index.withColumn("key", F.col("key").cast(dict(pages.dtypes)[key])))


def read_archives(index: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """Read the records that ``index`` lists: (key, payload_bytes, payload_digest, record_type, refers_to[, payload]).

    Size and digest (SHA-1, hexadecimal) are those of the full payload, for revisits as their header tells them.
    A payload that doesn't have the digest in its header raises an error.
    """
    columns = ["key", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * with_payload]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, opened, frame = None, (None, None), b""
        for batch in batches:
            rows = []
            for key, name, number, start, length in zip(batch["key"], batch["bundle"], batch["frame"], batch["start"], batch["length"], strict=True):
                if name != opened[0]:
                    reader = BundleReader(folder, name)
                if (name, number) != opened:
                    opened, frame = (name, number), reader.frame(number)
                head, http, payload = frame[start : start + length - 4].split(b"\r\n\r\n", 2)
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                size = int(http.rpartition(b"Content-Length: ")[2])
                digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                revisit = fields["WARC-Type"] == "revisit"
                if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                    raise ValueError(f"record {fields['WARC-Record-ID']} in {name} is damaged")
                refers_to = unquote(fields["WARC-Refers-To"][len("<urn:page:") : -1]) if revisit else None
                rows.append((key, size, digest, fields["WARC-Type"], refers_to, payload)[: len(columns)])
            yield pd.DataFrame(rows, columns=columns)

    kind = dict(index.dtypes)["key"]
    schema = f"key {kind}, payload_bytes long, payload_digest string, record_type string, refers_to string" + ", payload binary" * with_payload
    found = index.select("key", "bundle", "frame", "start", "length").mapInPandas(read, schema)
    return found.withColumn("refers_to", F.col("refers_to").cast(kind))
