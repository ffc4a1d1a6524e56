"""Seekable WARC archives in Zstandard frames.

Records are grouped into frames that decompress on their own. A skippable frame
at the end holds the seek table: the compressed and full size of each frame. An
index maps each record to its file, frame and offset within the frame, so one
record costs one small read. Records with the payload of another one are
written as revisits, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.llm.batches import map_batches, store_of
from regimekit.sources.tables import store

#: Bytes of records after which a frame ends.
FRAME = 1 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, file string, frame int, offset long, length long"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """The fields and block of the record at ``at``, and where the next begins."""
    end = data.index(b"\r\n\r\n", at)
    version, *lines = data[at:end].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"no record at byte {at}")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    return fields, data[end + 4 : end + 4 + size], end + 4 + size + 4


class Writer:
    """Writes one archive and notes where each record lies."""

    def __init__(self, out: pa.NativeFile):
        self.out, self.waiting, self.sizes = out, bytearray(), []
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, data: bytes) -> tuple[int, int, int]:
        """(frame, offset within it, length) of the record."""
        if len(self.waiting) >= FRAME:
            self._frame()
        place = len(self.sizes), len(self.waiting), len(data)
        self.waiting += data
        return place

    def _frame(self) -> None:
        packed = self.compressor.compress(bytes(self.waiting))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.waiting)))
        self.waiting = bytearray()

    def close(self) -> None:
        if self.waiting:
            self._frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class Reader:
    """Reads frames of an archive by the seek table at its end."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        count, _, mark = struct.unpack("<IBI", file.read_at(9, size - 9))
        if mark != _SEEKABLE:
            raise ValueError("the archive has no seek table")
        sizes = struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count))
        self.frames, at = [], 0
        for packed, full in sizes:
            self.frames.append((at, packed, full))
            at += packed

    def frame(self, k: int) -> bytes:
        at, packed, _ = self.frames[k]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at))

    def records(self) -> Iterator[tuple[dict[str, str], bytes]]:
        for k in range(len(self.frames)):
            data, at = self.frame(k), 0
            while at < len(data):
                fields, block, at = parse(data, at)
                yield fields, block


def write(pages: DataFrame, path: str, least_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write a record for each page to archives under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id is a response and the others are revisits of it. A null html
    is an empty payload. Rows that repeat the largest id are all responses, and
    so are pages without an id if no page with one has their payload. Returns
    the index, also written to ``path``: where each page's record lies.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload")))
    again = rows.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
    again = again.where("n > 1 and digest is not null").select("digest", "latest")
    refers_to = F.when(~F.col("latest").eqNullSafe(F.col("page_id")), F.col("latest"))
    rows = rows.join(again, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, file = None, f"{path}/pages-{uuid.uuid4().hex}.warc.zst"
        for batch in batches:
            places = []
            if writer is None and len(batch):
                store_at, name = store_of(file)
                store_at.create_dir(name.rpartition("/")[0], recursive=True)
                writer = Writer(store_at.open_output_stream(name, compression=None))
            for k in range(len(batch)):
                page, url, data, refers = (column[k].as_py() for column in batch.columns)
                frame, offset, length = writer.add(record(page, url, data, refers, date))
                places.append({"page_id": page, "file": file, "frame": frame, "offset": offset, "length": length})
            if places:
                kinds = [("page_id", pa.int64()), ("file", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())]
                yield pa.RecordBatch.from_pylist(places, pa.schema(kinds))
        if writer:
            writer.close()

    return store(map_batches(rows, run, INDEX), f"{path}/index")


def read(index: DataFrame) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to,
    payload) of every record in the archives of an index.

    Size and digest of a response are taken from its payload, those of a
    revisit, whose ``payload`` is null, from its headers.
    """

    def page(name: str | None) -> int | None:
        number = (name or "")[len("<urn:page:") : -1]
        return int(number) if number else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        for batch in batches:
            for file in batch.column("file").to_pylist():
                store_at, name = store_of(file)
                with store_at.open_input_file(name) as opened:
                    found: list[tuple] = []
                    for fields, block in Reader(opened).records():
                        head, _, payload = block.partition(b"\r\n\r\n")
                        kind, size, sha1 = fields["WARC-Type"], len(payload), digest(payload)
                        if kind == "revisit":
                            size, payload = int(head.rpartition(b"Content-Length: ")[2]), None
                            sha1 = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        ids = page(fields["WARC-Record-ID"]), page(fields.get("WARC-Refers-To"))
                        found.append((ids[0], fields["WARC-Target-URI"], size, sha1, kind, ids[1], payload))
                        if len(found) == 500:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds, strict=True)], names)
                            found = []
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds, strict=True)], names)

    files = index.select("file").distinct()
    return map_batches(files.repartition(max(1, files.count())), run,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary",
    )
