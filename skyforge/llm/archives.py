"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a ``.warc.zst`` file of independent frames, each holding about a megabyte of
whole records, closed by a seek table in the Zstandard seekable format.  Any Zstandard
tool can decompress it from front to end, while an index of record identifiers (bundle,
frame, place in the frame) lets a reader fetch one record by decompressing one frame.

Pages with equal payloads are stored once: one page is a ``response`` record, the others
are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyforge.llm.staging import map_arrow, staged, table
from skyforge.sources.workspace import run_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Magic numbers of the Zstandard seekable format: of the skippable frame and of the table's end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(key: object) -> str:
    return f"<urn:record:{'' if key is None else quote(str(key), safe='')}>"


def _record_key(name: str | None) -> str | None:
    return (unquote(name[len("<urn:record:"):-1]) or None) if name else None


def write_record(key: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One WARC 1.1 record: a revisit without payload if ``refers_to`` is given, else a response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(key),
            "WARC-Date": date, "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%-._~"),
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        head |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _record_id(refers_to)}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def read_record(record: bytes) -> dict[str, object]:
    """``key, record_type, refers_to, payload_digest, payload_bytes, payload`` of one record, its digest checked."""
    top, _, body = record.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
    http, _, payload = body[:int(head["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    response = head["WARC-Type"] == "response"
    if response and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"record {head['WARC-Record-ID']} is damaged")
    return {"key": _record_key(head["WARC-Record-ID"]), "record_type": head["WARC-Type"],
            "refers_to": _record_key(head.get("WARC-Refers-To")), "payload_digest": digest, "payload_bytes": size,
            "payload": payload if response else None}


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame with every frame's compressed and full size."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer


class BundleWriter:
    """Appends records to a new bundle; each frame can be read without the others."""

    def __init__(self, folder: str):
        import zstandard
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        # another attempt of a lost task writes a file of its own; the index names the one that counts
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.file = store.open_output_stream(f"{root}/{self.name}", compression=None)
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.frames: list[tuple[int, int]] = []
        self.open, self.size = bytearray(), 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Where the record lies: bundle, frame, place in the frame, length."""
        if self.open and len(self.open) + len(record) > FRAME_BYTES:
            self._close_frame()
        place = (self.name, len(self.frames), len(self.open), len(record))
        self.open += record
        return place

    def _close_frame(self) -> None:
        frame = self.compress(bytes(self.open))
        self.file.write(frame)
        self.frames.append((len(frame), len(self.open)))
        self.size += len(frame)
        self.open.clear()

    def close(self) -> None:
        if self.open:
            self._close_frame()
        self.file.write(seek_table(self.frames))
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, folder: str, name: str):
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        self.name, self.file = name, store.open_input_file(f"{root}/{name}")
        end = self.file.size()
        n, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        entries = struct.iter_unpack("<II", self.file.read_at(8 * n, end - 9 - 8 * n))
        self.places, at = [], 0
        for packed, full in entries:
            self.places.append((at, packed, full))
            at += packed
        self.frame: tuple[int, bytes] = (-1, b"")

    def record(self, frame: int, offset: int, length: int) -> bytes:
        import zstandard

        if self.frame[0] != frame:
            at, packed, full = self.places[frame]
            data = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)
            self.frame = (frame, data)
        return self.frame[1][offset:offset + length]


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row into bundles under ``folder``; returns the index ``key, bundle, frame, offset, length``.

    The payload is the page in UTF-8; NULL counts as empty.  Of equal payloads with at least
    ``revisit_bytes`` bytes, rows with the largest key are responses and the others revisit
    it; where all keys are NULL, all are responses.  ``folder`` must be reachable by every
    executor.  Other columns are ignored.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.encode(html, "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (rows.filter(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
              .agg(F.max("key").alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    # a payload that fills many partitions is split by the adaptive skew join
    told = rows.join(shared, "digest", "left").select(
        "key", "url", "payload", F.when(~F.col("key").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to"))
    kind = pages.schema[key].dataType.simpleString()

    def write(batches):
        bundle = None
        for batch in batches:
            places = []
            for owner, address, payload, other in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle is None or bundle.size > BUNDLE_BYTES:
                    if bundle:
                        bundle.close()
                    bundle = BundleWriter(folder)
                places.append(bundle.add(write_record(owner, address, payload, other, date)))
            names, *numbers = zip(*places) if places else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()),
                                              *(pa.array(x, pa.int64()) for x in numbers)],
                                             ["key", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    return staged(map_arrow(told, write, f"key {kind}, bundle string, frame bigint, offset bigint, length bigint"),
                  "archive_index").withColumnRenamed("key", key)


def read_archives(index: DataFrame, folder: str, key: str = "page_id") -> DataFrame:
    """The records that the ``index`` rows name, one row each.

    ``key, payload_bytes, payload_digest, record_type, refers_to, payload``; the payload of a
    revisit is NULL, its size and digest are those of the page it repeats.  A filtered index
    fetches just its records: each frame that holds some is decompressed once.
    """
    kind = index.schema[key].dataType.simpleString()
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["key", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    schema = "key string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, payload binary"
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]

    def read(batches):
        reader = None
        for batch in batches:
            found, size = [], 0
            for bundle, frame, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if reader is None or reader.name != bundle:
                    reader = BundleReader(folder, bundle)
                found.append(read_record(reader.record(frame, offset, length)))
                size += length
                if size > 16 * FRAME_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], t)
                                                      for n, t in zip(names, types)], names)
                    found, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], t) for n, t in zip(names, types)], names)

    frames = (index.select("bundle", "frame", "offset", "length").repartition(parts, "bundle", "frame")
              .sortWithinPartitions("bundle", "frame", "offset"))
    return map_arrow(frames, read, schema).withColumns(
        {"key": F.col("key").cast(kind), "refers_to": F.col("refers_to").cast(kind)}).withColumnRenamed("key", key)


def archived_pages(spark, base_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back, and report every record's payload and type."""
    folder = run_dir(spark, "page_archives")
    index = write_archives(table(spark, base_dir, "pages"), folder)
    return read_archives(index, folder).drop("payload")
