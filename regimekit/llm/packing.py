"""Packing of token sequences into windows of fixed length with minimum slack.

Documents longer than a window fill whole windows; what remains of each
document goes to a pool. A window starts with the longest piece of the pool.
A subset-sum table over the other lengths, kept as one bit for each sum, gives
the multiset of pieces that fills it closest to capacity; walking the table
back gives how many of each length to take. Slack that no multiset can fill is
filled by cutting one more piece.

Each task packs its own documents, so nothing is shuffled and the pool is
bounded. The last documents of a task, under one window of tokens, go to
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.llm.batches import map_batches
from regimekit.llm import vocabulary

WINDOW = 4096
#: Tokens that a task gathers before it packs them.
GATHER = 1 << 21

Piece = tuple[object, int, bytes, int]  # document id, start, ids, tokens of the document


class Pool:
    """Pieces that wait for a window, by length in tokens."""

    def __init__(self) -> None:
        self.pieces: dict[int, list[Piece]] = defaultdict(list)
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        length = len(piece[2]) // 4
        if length:
            if not self.pieces[length]:
                insort(self.lengths, length)
            self.pieces[length].append(piece)
            self.tokens += length

    def take(self, length: int) -> Piece:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        self.tokens -= length
        return piece

    def closest(self, room: int) -> list[int]:
        """The lengths of available pieces whose sum is the largest within ``room``."""
        mask, reach, steps = (2 << room) - 1, 1, []
        for length in self.lengths[bisect_left(self.lengths, room + 1) - 1 :: -1] if self.lengths else ():
            if length > room:
                break
            steps.append((length, reach))
            left, some = min(len(self.pieces[length]), room // length), 1
            while left:  # any number of them, from shifts by 1, 2, 4, ... pieces
                some = min(some, left)
                reach |= (reach << some * length) & mask
                left -= some
                some *= 2
            if reach >> room:
                break
        total, chosen = reach.bit_length() - 1, []
        for length, before in reversed(steps):
            while not before >> total & 1:
                total -= length
                chosen.append(length)
        return chosen

    def fill(self, window: int) -> list[Piece]:
        """Pieces of ``window`` tokens altogether; the pool must hold as many."""
        room, taken = window, []
        if self.lengths[-1] <= room:
            taken.append(self.take(self.lengths[-1]))
            room -= len(taken[0][2]) // 4
            for length in self.closest(room):
                taken.append(self.take(length))
                room -= length
        if room:
            document, start, ids, whole = self.take(self.lengths[-1])
            taken.append((document, start, ids[: 4 * room], whole))
            self.add((document, start + room, ids[4 * room :], whole))
        return taken


def packed(documents: DataFrame, end_id: int, folder: str | None = None, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, length, doc_tokens, sequence_id, offset, ids), a row for
    each piece of a document.

    ``ids`` are little-endian 32-bit integers, ``doc_tokens`` the length of the
    whole document with ``end_id``. Null and empty texts are one ``end_id``.
    Rows are told apart by nothing but their order, so repeated or null ids do
    no harm. ``window`` must be a power of two.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, end = vocabulary.path_of(vocabulary.WORD_FILE, folder), np.array([end_id], "<u4").tobytes()
        pool, sequence = Pool(), TaskContext.get().partitionId() << 33
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        kinds = [pa.int64()] * 6 + [pa.binary()]
        out: list[tuple] = []

        def place(pieces: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for document, start, ids, whole in pieces:
                out.append((document, start, len(ids) // 4, whole, sequence, offset, ids))
                offset += len(ids) // 4
            sequence += 1

        def rows() -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else [()] * 7
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
            out.clear()
            return batch

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = vocabulary.encode_words(part.column("text").cast(pa.binary()).to_pylist(), path)
                for document, ids in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                    ids += end
                    whole = len(ids) // 4
                    full = whole - whole % window
                    for start in range(0, full, window):
                        place([(document, start, ids[4 * start : 4 * (start + window)], whole)])
                    pool.add((document, full, ids[4 * full :], whole))
                if pool.tokens > GATHER:
                    while pool.tokens > GATHER // 2:
                        place(pool.fill(window))
                if out:
                    yield rows()
        while pool.tokens:
            place(pool.fill(min(window, 1 << pool.tokens.bit_length() - 1)))
        yield rows()

    return map_batches(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
