"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning of the
candidates, and an exact check of those that survive.

1. One pass over the texts gives each document its number of distinct
   five-word shingles, a digest of that set, 36 band keys of five MinHash
   values each, and a sketch of one bit for each of 256 MinHash values.
   Documents with equal sets collapse into one representative.
2. Representatives that share a band key are candidates. The sketch is compared
   64 bits at a time; a pair is dropped as soon as the posterior probability
   that its similarity reaches the threshold falls under ``MISS``.
3. Survivors are compared on their full shingle sets.

A band key shared by g documents never gives all its pairs. First each member
is compared with the smallest document of its keys only, which joins the bulk
of a group of copies into one component. Then only members outside the
component of their key's smallest document are compared with the rest. A group
can hold very many pairs a little under the threshold, so here the comparison
goes on over a sketch of 4,096 bits before texts are compared.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimekit.llm.batches import map_batches
from regimekit.llm import words
from regimekit.llm.components import components
from regimekit.sources.tables import materialize

BANDS, ROWS = 36, 5
#: Longs (64 bits each) of the short and the long sketch, how many are compared
#: at a time, and the posterior probability of a link under which a pair is dropped.
SHORT, LONG = (4, 1, 1e-6), (64, 16, 1e-4)
#: Size of the id filter in front of the second text scan, which is broadcast.
SLOTS = 1 << 19

_random = np.random.default_rng(7)
_FACTOR = _random.integers(0, 1 << 31, 64 * LONG[0], dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, 64 * LONG[0], dtype=np.uint32)
_BAND = _random.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhashes(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of a shingle set under each of ``count`` hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    factor, shift, step = _FACTOR[:count], _SHIFT[:count], (1 << 17) // count
    least = np.full(count, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), step):
        np.minimum(least, (short[at : at + step, None] * factor + shift).min(axis=0), out=least)
    return least


def sketch(least: np.ndarray) -> np.ndarray:
    """One bit for each MinHash value, as longs."""
    bits = words.mix(least.astype(np.uint64) + (_SHIFT[: len(least)].astype(np.uint64) << np.uint64(32))) >> np.uint64(63)
    return np.packbits(bits.astype(bool)).view(np.int64)


@functools.cache
def most_differences(similarity: float, longs: int, step: int, miss: float) -> list[int]:
    """For each number of sketch bits compared, the largest number of differing
    bits at which a pair is kept.

    Bits of a pair with Jaccard similarity s agree with probability (1 + s) / 2.
    With a uniform prior on s, a pair is dropped once the posterior probability
    of ``s >= similarity`` is under ``miss``.
    """
    s = (np.arange(4000) + 0.5) / 4000
    agree, differ, kept = np.log((1 + s) / 2), np.log((1 - s) / 2), []
    for n in range(64 * step, 64 * longs + 1, 64 * step):
        for d in range(n + 1):
            weight = np.exp((x := (n - d) * agree + d * differ) - x.max())
            if weight[s >= similarity].sum() < miss * weight.sum():
                break
        kept.append(d - 1)
    return kept


def prints(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, s0..s3) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, sketches = [], [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found = words.shingles(text)
                sizes.append(len(found))
                keys.append(words.digest(found))
                least = minhashes(found, 64 * SHORT[0])
                bands.append(words.mix((least[: BANDS * ROWS].reshape(BANDS, ROWS) * _BAND).sum(axis=1)))
                sketches.append(sketch(least))
            if not sizes:
                continue
            longs = np.stack(sketches)
            flat = pa.array(np.concatenate(bands).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(range(0, len(flat) + 1, BANDS), pa.int32()), flat),
                    *(pa.array(np.ascontiguousarray(longs[:, k])) for k in range(4)),
                ],
                ["doc_id", "n_shingles", "set_key", "bands", "s0", "s1", "s2", "s3"],
            )

    return map_batches(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, "doc_id long, n_shingles long, set_key binary, bands array<long>, s0 long, s1 long, s2 long, s3 long"
    )


def differences(a: str, b: str, longs: range) -> Column:
    return sum((F.bit_count(F.col(f"{a}.s{k}").bitwiseXOR(F.col(f"{b}.s{k}"))) for k in longs), F.lit(0))


def may_link(a: str, b: str, percent: int, longs: int, step: int, miss: float) -> Column:
    """Whether two rows with sizes and sketches can still be near duplicates."""
    passed = 100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n")
    for k, most in enumerate(most_differences(percent / 100, longs, step, miss)):
        passed = passed & (differences(a, b, range((k + 1) * step)) <= most)
    return passed


def texts_of(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """(id, text) of the documents with the given ids."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(SLOTS))
    slots = ids.select(slot("id").alias("slot")).distinct()  # at most SLOTS rows
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    likely = texts.where("id is not null").join(F.broadcast(slots), slot("id") == F.col("slot"), "left_semi")
    return materialize(likely.join(ids.distinct(), "id", "left_semi"), "texts")


def long_sketches(texts: DataFrame) -> DataFrame:
    """(rep, s0..s63) of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sketch(minhashes(words.shingles(t), 64 * LONG[0])) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            longs = np.array(found, dtype=np.int64).reshape(-1, LONG[0])
            columns = [pa.array(np.ascontiguousarray(c)) for c in longs.T]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["rep", *(f"s{k}" for k in range(LONG[0]))])

    return map_batches(texts, run, f"rep long, {', '.join(f's{k} long' for k in range(LONG[0]))}")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are near duplicates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, shared = None, None
        for batch in batches:
            kept = []
            a, b = (batch.column(c).cast(pa.binary()) for c in ("text_a", "text_b"))
            for k in range(len(batch)):
                if last != (text := a[k].as_py()) or shared is None:
                    last, shared = text, words.shingles(text)
                other = words.shingles(b[k].as_py())
                both = len(np.intersect1d(shared, other, assume_unique=True))
                kept.append(both > 0 and 100 * both >= percent * (len(shared) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    rows = (
        pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
    )
    return map_batches(rows, run, "a long, b long")


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row for each document.

    Documents are linked if ``100 * |A & B| >= percent * |A | B|`` for their
    shingle sets. ``component_id`` is the smallest id reachable by links and
    ``kept`` marks the document that has it. Documents without words (null and
    empty texts included) are linked with nothing. Rows that share an id are
    one node. Rows with a null id are returned with a null component, and kept.
    """
    table = materialize(prints(documents), "minhash")
    nodes = table.where("n_shingles > 0 and doc_id is not null")
    sets = nodes.groupBy("set_key").agg(F.min("doc_id").alias("rep"))
    reps = materialize(
        nodes.join(sets, (nodes.set_key == sets.set_key) & (nodes.doc_id == sets.rep), "left_semi")
        .dropDuplicates(["set_key"])  # repeated rows
        .withColumnRenamed("doc_id", "rep").withColumnRenamed("n_shingles", "n"),
        "sets",
    )
    banded = reps.select("rep", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("rep").alias("leader"), F.max("rep").alias("last")).where("leader < last")
    about = reps.select("rep", "n", "s0", "s1", "s2", "s3")
    members = materialize(banded.join(shared.drop("last"), "band").join(about, "rep"), "bands")

    leaders = about.withColumnRenamed("rep", "leader").alias("l")
    nearest = (
        members.where("rep != leader").drop("band").distinct().alias("m")
        .join(leaders, (F.col("m.leader") == F.col("l.leader")) & may_link("m", "l", percent, *SHORT))
        .select("rep", F.struct(differences("m", "l", range(SHORT[0])).alias("differing"), F.col("m.leader").alias("a")).alias("best"))
        .groupBy("rep").agg(F.min_by("best.a", "best").alias("a"))
        .select("a", F.col("rep").alias("b"))
    )
    nearest = materialize(nearest, "pairs")
    texts = texts_of(nearest.select(F.explode(F.array("a", "b")).alias("id")), documents)
    found = components(confirmed(nearest, texts, percent), "a", "b")

    of = found.select(F.col("node").alias("rep"), "component")
    at = of.select(F.col("rep").alias("leader"), F.col("component").alias("main"))
    placed = materialize(
        members.select("band", "leader", "rep", "n").join(of, "rep", "left").join(at, "leader", "left")
        .withColumn("component", F.coalesce("component", "rep"))
        .withColumn("main", F.coalesce("main", "leader")),
        "bands",
    )
    apart = placed.where("component != main").select("band").distinct()
    mixed = materialize(placed.join(apart, "band", "left_semi"), "bands")
    texts = texts_of(mixed.select(F.col("rep").alias("id")), documents)
    mixed = materialize(mixed.join(long_sketches(texts), "rep").join(reps.select("rep", "bands"), "rep"), "bands")
    x, y = mixed.where("component != main").alias("x"), mixed.alias("y")
    apart = (F.col("x.component") != F.col("y.component")) & (
        (F.col("y.component") == F.col("y.main")) | (F.col("x.rep") < F.col("y.rep"))
    )
    first = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band")  # a pair may share several
    rest = (
        x.join(y, (F.col("x.band") == F.col("y.band")) & apart & may_link("x", "y", percent, *LONG) & first)
        .select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b"))
        .distinct()
    )
    more = confirmed(materialize(rest, "pairs"), texts, percent)
    joined = components(more.union(found.select("component", "node")), "a", "b")

    by_set = reps.select("set_key", "rep").join(joined.withColumnRenamed("node", "rep"), "rep", "left")
    by_set = by_set.select(F.col("set_key").alias("key"), F.coalesce("component", "rep").alias("component"))
    return table.join(by_set, (table.set_key == F.col("key")) & (table.n_shingles > 0), "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )
