"""Token-id files with patched frame-of-reference blocks.

A file holds the ids of consecutive documents, in blocks of ``BLOCK`` ids. From
each block its smallest id is subtracted, and the differences are packed at the
width that holds ``COVER`` of them; the high bits of the others are kept in a
list of exceptions. After the blocks follow the index (the start of each block,
the id and first token of each document) and its position.

    block       smallest u4 | exceptions u4 | width u1 | packed differences |
                places of the exceptions u2 | their high bits u4
    index       block starts u8 | document ids i8 | first tokens u8
    last bytes  blocks u8 | documents u8 | tokens u8 | index position u8 | "PFOR"

All integers are little-endian. Files are written under a shared folder, which
may be local or an object store that Arrow can open.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.llm.batches import map_batches, store_of
from regimekit.llm import vocabulary
from regimekit.sources.tables import store

BLOCK, COVER = 4096, 0.9
_HEAD, _LAST = struct.Struct("<IIB"), struct.Struct("<QQQQ4s")
#: Stands for a null document id.
NO_ID = -(1 << 63)


def pack(ids: np.ndarray) -> bytes:
    """One block of 1 to ``BLOCK`` unsigned 32-bit ids."""
    least = int(ids.min())
    rest = ids - np.uint32(least)
    width = int(np.partition(rest, k := int(COVER * (len(rest) - 1)))[k]).bit_length()
    high = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    places = np.flatnonzero(high)
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little", count=width or None)
    packed = np.packbits(bits, bitorder="little").tobytes() if width else b""
    return b"".join(
        (_HEAD.pack(least, len(places), width), packed, places.astype("<u2").tobytes(), high[places].astype("<u4").tobytes())
    )


def unpack(data: bytes, size: int) -> np.ndarray:
    """The ids of a block of ``size`` ids."""
    least, exceptions, width = _HEAD.unpack_from(data)
    at = _HEAD.size + (size * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8)[_HEAD.size : at], bitorder="little", count=size * width)
    full = np.zeros((size, 16 if width <= 16 else 32), dtype=np.uint8)
    full[:, :width] = bits.reshape(size, width)
    whole = np.packbits(full.ravel(), bitorder="little")
    ids = whole.view("<u2" if width <= 16 else "<u4").astype("<u4")
    places = np.frombuffer(data, "<u2", exceptions, at)
    if exceptions:
        ids[places] |= np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions) << np.uint32(width)
    return ids + np.uint32(least)


class Writer:
    """Writes one file, a document at a time."""

    def __init__(self, out: pa.NativeFile):
        self.out, self.at, self.tokens, self.waiting = out, 0, 0, bytearray()
        self.blocks: list[int] = []
        self.documents: list[int] = []
        self.firsts: list[int] = []

    def add(self, document: int | None, ids: bytes) -> None:
        self.documents.append(NO_ID if document is None else document)
        self.firsts.append(self.tokens)
        self.tokens += len(ids) // 4
        self.waiting += ids
        full = len(self.waiting) - len(self.waiting) % (4 * BLOCK)
        for start in range(0, full, 4 * BLOCK):
            self._block(self.waiting[start : start + 4 * BLOCK])
        del self.waiting[:full]

    def _block(self, ids: bytes) -> None:
        data = pack(np.frombuffer(ids, "<u4"))
        self.blocks.append(self.at)
        self.out.write(data)
        self.at += len(data)

    def close(self) -> None:
        if self.waiting:
            self._block(self.waiting)
        index = (np.array(x, k).tobytes() for x, k in ((self.blocks, "<u8"), (self.documents, "<i8"), (self.firsts, "<u8")))
        self.out.write(b"".join(index))
        self.out.write(_LAST.pack(len(self.blocks), len(self.documents), self.tokens, self.at, b"PFOR"))
        self.out.close()


class Reader:
    """Reads the documents of a file; any of them without the ones before it."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        blocks, documents, self.tokens, self.index, mark = _LAST.unpack(file.read_at(_LAST.size, size - _LAST.size))
        if mark != b"PFOR":
            raise ValueError("not a token-id file")
        data = file.read_at(size - _LAST.size - self.index, self.index)
        self.blocks = np.append(np.frombuffer(data, "<u8", blocks), np.uint64(self.index)).astype(np.int64)
        self.documents = np.frombuffer(data, "<i8", documents, 8 * blocks)
        self.firsts = np.append(np.frombuffer(data, "<u8", documents, 8 * (blocks + documents)), np.uint64(self.tokens))
        self.firsts = self.firsts.astype(np.int64)
        self.held = (-1, np.empty(0, "<u4"))

    def block(self, k: int) -> np.ndarray:
        if self.held[0] != k:
            start, end = self.blocks[k : k + 2].tolist()
            size = min(BLOCK, self.tokens - k * BLOCK)
            self.held = k, unpack(self.file.read_at(end - start, start), size)
        return self.held[1]

    def ids(self, k: int) -> bytes:
        """The ids of document number ``k`` of the file."""
        start, end = self.firsts[k : k + 2].tolist()
        parts = (
            self.block(b)[max(0, start - b * BLOCK) : end - b * BLOCK].tobytes()
            for b in range(start // BLOCK, (end + BLOCK - 1) // BLOCK)
        )
        return b"".join(parts) if end > start else b""


def write(documents: DataFrame, path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode all documents and write them to ``path`` in ascending id order.

    Null texts count as empty; each document ends with ``end_id``. Rows with
    equal ids follow each other, those with a null id come first. Returns the
    list of files, (file, first_id, documents, tokens), also written to
    ``path``. A file is listed only by the task attempt that completed it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary_file, end = vocabulary.path_of(vocabulary.WORD_FILE, folder), np.array([end_id], "<u4").tobytes()
        writer, file = None, f"{path}/ids-{uuid.uuid4().hex}.pfor"
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = vocabulary.encode_words(part.column("text").cast(pa.binary()).to_pylist(), vocabulary_file)
                if writer is None:
                    store_at, name = store_of(file)
                    store_at.create_dir(name.rpartition("/")[0], recursive=True)
                    writer = Writer(store_at.open_output_stream(name, compression=None))
                for document, ids in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                    writer.add(document, ids + end)
        if writer:
            writer.close()
            row = {"file": file, "first_id": writer.documents[0], "documents": len(writer.documents), "tokens": writer.tokens}
            yield pa.RecordBatch.from_pylist([row])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return store(map_batches(ordered, run, "file string, first_id long, documents long, tokens long"), f"{path}/files")


def read(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the listed files;
    ``start`` counts the ids of all documents before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store_at, name = store_of(row["file"])
                with store_at.open_input_file(name) as opened:
                    reader = Reader(opened)
                    for at in range(0, len(reader.documents), 1000):
                        numbers = range(at, min(at + 1000, len(reader.documents)))
                        ids = reader.documents[at : at + 1000]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(ids, pa.int64(), mask=ids == NO_ID),
                                pa.array(reader.firsts[numbers.start : numbers.stop] + row["before"]),
                                pa.array(np.diff(reader.firsts[numbers.start : numbers.stop + 1])),
                                pa.array([reader.ids(k) for k in numbers], pa.binary()),
                            ],
                            ["doc_id", "start", "n_tokens", "ids"],
                        )

    # One row for each file: its start is a sum over the files before it.
    before = F.sum("tokens").over(Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.withColumn("before", F.coalesce(before, F.lit(0)))
    return map_batches(listed.repartition(max(1, files.count())), run, "doc_id long, start long, n_tokens long, ids binary")
