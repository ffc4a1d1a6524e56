"""Byte-level BPE in overlapping chunks, and back to bytes.

A text is cut into chunks that overlap. Each chunk is split into pre-tokens on
its own, so one long text keeps many tasks busy. The split of a chunk is wrong
at first if the cut fell inside a pre-token, but from the first boundary that it
shares with the chunk before, both go on alike; there the two are stitched.
Where an overlap holds no shared boundary, the split goes on from the last sure
boundary until one appears. The pieces between the boundaries are encoded.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.llm.batches import map_batches
from regimekit.llm import vocabulary

CHUNK, OVERLAP = 1 << 15, 256
#: A boundary this close to the end of a chunk may depend on what follows.
LOOK_AHEAD = 4


@functools.cache
def _pattern() -> regex.Pattern:
    return regex.compile(vocabulary.PATTERN)


def boundaries(text: str, start: int = 0) -> Iterator[int]:
    """Where the pre-tokens of ``text`` from ``start`` on begin."""
    return (m.start() for m in _pattern().finditer(text, start))


def chunks(text: str, size: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """Parts that begin every ``size`` characters and end ``overlap`` later."""
    return [text[at : at + size + overlap] for at in range(0, max(1, len(text) - overlap), size)]


def stitch(parts: list[str], starts: list[np.ndarray], size: int = CHUNK) -> list[str]:
    """The pre-tokens of the text whose chunks and chunk boundaries are given."""
    pieces: list[str] = []
    text, own = parts[0], starts[0]  # from a sure boundary on: what isn't stitched yet, and its boundaries
    begins = 0  # where ``text`` begins in the whole text
    for k in range(1, len(parts)):
        cut = k * size - begins  # where the next chunk begins in ``text``
        sure = own[own <= len(text) - LOOK_AHEAD]
        shared = np.intersect1d(sure[sure >= cut], starts[k] + cut, assume_unique=True)
        if len(shared):
            at = int(shared[0])
            pieces += between(text, own[own < at], at)
            text, own = parts[k][at - cut :], starts[k][starts[k] >= at - cut] - (at - cut)
            begins += at
        else:
            at = int(sure[-1]) if len(sure) else 0
            pieces += between(text, own[own < at], at)
            text = text[at:cut] + parts[k][max(0, at - cut) :]
            begins += at
            own = np.fromiter(boundaries(text), np.int64)
    return pieces + between(text, own, len(text))


def between(text: str, starts: np.ndarray, end: int) -> list[str]:
    """The pieces of ``text`` that begin at ``starts``, the last up to ``end``."""
    at = [*starts.tolist(), end]
    return [text[a:b] for a, b in zip(at, at[1:], strict=False)]


def decode(ids: bytes, by_id: list[bytes]) -> bytes:
    """The bytes that little-endian 32-bit ids stand for."""
    return b"".join(map(by_id.__getitem__, np.frombuffer(ids, "<u4").tolist()))



def encoded(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) of every document: ids as little-endian 32-bit
    integers, and the bytes that they decode to. Null texts count as empty.
    Repeated rows and ids are kept apart."""
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, by_id = vocabulary.byte_vocabulary(vocabulary.path_of(vocabulary.BYTE_FILE, folder))
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [pieces.join(_pattern().findall(t)) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array([decode(x, by_id) for x in ids], pa.binary())],
                    ["doc_id", "ids", "decoded"],
                )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, document, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text")), strict=True):
                found = chunks(text)
                for at in range(0, len(found), 64):
                    some = found[at : at + 64]
                    columns = [[row] * len(some), [document] * len(some), range(at, at + len(some)), some]
                    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
                    arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, ["row", "doc_id", "chunk", "text"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [np.fromiter(boundaries(t), "<i4").tobytes() for t in batch.column("text").to_pylist()]
            yield batch.append_column("starts", pa.array(starts, pa.binary()))

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        pieces, by_id = vocabulary.byte_vocabulary(vocabulary.path_of(vocabulary.BYTE_FILE, folder))
        starts = [np.frombuffer(s, "<i4").astype(np.int64) for s in frame["starts"]]
        ids = pieces.join(stitch(frame["text"].tolist(), starts))
        return pd.DataFrame({"doc_id": frame["doc_id"].iloc[:1], "ids": [ids], "decoded": [decode(ids, by_id)]})

    kind = "doc_id long, ids binary, decoded binary"
    one_chunk = F.length("text") <= CHUNK + OVERLAP
    parts = rows.where(~one_chunk).withColumn("row", F.monotonically_increasing_id())
    parts = map_batches(parts, cut, "row long, doc_id long, chunk long, text string").repartition("row", "chunk")
    parts = map_batches(parts, split, "row long, doc_id long, chunk long, text string, starts binary")
    return map_batches(rows.where(one_chunk), whole, kind).union(parts.groupBy("row").applyInPandas(join, kind))
