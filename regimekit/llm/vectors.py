"""Near-duplicate vectors: binary codes by iterative quantisation, multi-index
Hamming tables, and exact cosines of what the tables retrieve.

Rotations are learned so that the signs of the rotated vectors lose little of
them. Each code is cut into substrings, one for each table, and vectors that
agree on a substring are compared as they are, in double precision. Substrings
grow with the logarithm of the number of vectors, which keeps buckets small, and
the number of tables follows from the recall wanted at the threshold and from how
much of the vectors' length is a direction that all share.

A pair counts in the first table that retrieves it, so links can be counted in
place and no list of pairs is made. Large buckets are cut into blocks, and each
pair of blocks is a piece of work of its own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.llm.batches import map_batches
from regimekit.llm.components import components
from regimekit.sources.tables import materialize

#: Vectors that rotations are learned from, and rounds of learning.
SAMPLE, ROUNDS = 10_000, 30
#: Vectors that a bucket holds on average, and the most that a block holds.
BUCKET, BLOCK = 50, 1024
#: Share of pairs right at the threshold that some table shall retrieve.
RECALL = 0.98
#: Where more tables are needed, shorter substrings are weighed against them, down
#: to none: all vectors are compared if nearly all are near each other.
MANY = 100


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, key, x): rows with an id and a finite vector that isn't zero, the
    vector as 64-bit floats of length one, and a digest of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for number, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), strict=True):
                x = np.array(values.as_py() or [np.nan], dtype=np.float64)  # nulls become NaN
                top = np.abs(x).max()
                if number is not None and 0 < top < np.inf:
                    x = x / top
                    data = (x / np.sqrt(x @ x)).tobytes()
                    kept.append({"vec_id": number, "key": hashlib.blake2b(data, digest_size=16).digest(), "x": data})
            yield pa.RecordBatch.from_pylist(kept, pa.schema([("vec_id", pa.int64()), ("key", pa.binary()), ("x", pa.binary())]))

    columns = F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    return map_batches(vectors.select(*columns), run, "vec_id long, key binary, x binary")


def rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """A rotation of centred vectors whose signs are balanced and keep the most."""
    spread = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    projected = sample @ spread
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(spread.shape[1],) * 2))[0]
    for _ in range(ROUNDS):
        u, _, v = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (u @ v).T
    return spread @ turn


def plan(count: int, dimensions: int, cosine: float, squares: np.ndarray) -> tuple[int, int, int]:
    """Bits of a substring, substrings of a code, and rotations for ``count`` vectors.

    Signs are those of centred vectors, with these squared lengths in a sample. The
    shorter they are, the wider the angle there of a pair at the threshold, and the
    more tables it takes to find it.
    """
    turned = np.arccos(np.clip(1 - (1 - cosine) / np.maximum(squares, 1e-12), -1, 1)) / math.pi
    plans = []
    for width in range(min(dimensions, 30, max(4, round(math.log2(max(count, 1) / BUCKET + 1)))), 0, -1):
        missed, parts, tables = 1 - (1 - turned) ** width, dimensions // width, 1
        while (missed**tables).mean() > 1 - RECALL and tables <= count:
            tables += max(1, tables // 50)
        if tables > count:  # comparing all vectors is less work than that many tables
            continue
        plans.append((tables * (BUCKET + count / 2**width), width, parts, math.ceil(tables / parts)))
        if len(plans) == 1 and tables <= MANY:
            break
    else:
        plans.append((count, 0, 1, 1))
    return min(plans)[1:]


def linked(x: np.ndarray, keys: np.ndarray, table: int, side: np.ndarray, cosine: float) -> np.ndarray:
    """Which vectors of a bucket are near each other and met in no earlier table."""
    near = x @ x.T >= cosine
    np.fill_diagonal(near, False)
    if side.any() and not side.all():
        near &= side[:, None] != side
    if near.any():
        for earlier in keys.T[:table]:
            near &= earlier[:, None] != earlier
    return near


def roots(near: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each, for a symmetric matrix of links."""
    root = np.arange(len(near))
    while True:
        lower = np.minimum(root, np.where(near, root, len(near)).min(axis=1, initial=len(near)))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def links(classes: DataFrame, count: int, dimensions: int, cosine: float) -> DataFrame:
    """(id, links, root) for the near vectors found in each bucket, among ``count``
    different vectors of this many dimensions, as (id, size, x)."""
    chosen = classes.orderBy(F.xxhash64("key")).limit(SAMPLE).select("x").toPandas()["x"]
    sample = np.frombuffer(b"".join(chosen), np.float64).reshape(-1, dimensions)
    centre = sample.mean(axis=0)
    width, parts, turns = plan(count, dimensions, cosine, ((sample - centre) ** 2).sum(axis=1))
    turned = np.hstack([rotation(sample - centre, seed)[:, : parts * width] for seed in range(turns)])
    weights = 1 << np.arange(width)
    tables = parts * turns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("x").to_pylist()), np.float64).reshape(-1, dimensions)
            keys = (((x - centre) @ turned > 0).reshape(len(x), tables, width) @ weights).astype(np.int32)
            offsets = pa.array(np.arange(0, keys.size + 1, tables), pa.int32())
            yield batch.append_column("keys", pa.ListArray.from_arrays(offsets, pa.array(keys.ravel())))

    coded = materialize(map_batches(classes.select("id", "size", "x"), encode, "id long, size long, x binary, keys array<int>"), "codes")
    placed = coded.select("*", F.posexplode("keys").alias("table", "bucket"))
    counts = placed.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # Small buckets share groups; each pair of blocks of a large one is a group.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = (
        placed.join(counts, ["table", "bucket"])
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "id", "size", "x", "keys", "table", "bucket", "block",
            F.when(F.col("blocks") > 1, F.col("bucket")).otherwise(-1 - F.floor(F.col("bucket") / 32)).alias("cell"),
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
    )

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["bucket", "id"])
        x = np.frombuffer(b"".join(frame["x"]), np.float64).reshape(-1, dimensions)
        keys, ids, sizes = np.stack(frame["keys"]), frame["id"].to_numpy(), frame["size"].to_numpy()
        table, side = int(frame["table"].iloc[0]), (frame["block"] == frame["low"]).to_numpy()
        edges = np.flatnonzero(np.diff(frame["bucket"].to_numpy(), prepend=-1, append=-1))
        found = []
        for a, b in zip(edges, edges[1:], strict=False):
            near = linked(x[a:b], keys[a:b], table, side[a:b], cosine)
            some = near.any(axis=1)
            if some.any():
                found.append((ids[a:b][some], (near @ sizes[a:b])[some], ids[a:b][roots(near)][some]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("id", "links", "root"), columns, strict=True)))

    return materialize(cells.groupBy("table", "cell", "low", "high").applyInPandas(compare, "id long, links long, root long"), "links")


def near_duplicates(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row for each vector.

    ``n_links`` counts the other vectors with at least this cosine that some
    table retrieves, equal vectors included; ``component_id`` is the smallest id
    reachable by links. Vectors of each length are compared among themselves.
    Vectors that are null, zero, or hold nulls or non-finite numbers link with
    nothing. Rows with a null id have no component and are kept. Repeated rows
    count as equal vectors.
    """
    known = materialize(usable(vectors), "vectors")
    classes = known.groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("size"), F.max("x").alias("x"))
    classes = materialize(classes.withColumn("dimensions", (F.octet_length("x") / 8).cast("int")), "vectors")
    near = vectors.sparkSession.createDataFrame([], "id long, links long, root long")
    for row in classes.groupBy("dimensions").count().where("count > 1").collect():  # one, but for mixed tables
        near = near.union(links(classes.where(F.col("dimensions") == row.dimensions), row["count"], row.dimensions, cosine))
    counted = near.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(near, "id", "root").withColumnRenamed("node", "id")
    by_key = (
        known.groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("size"))
        .join(counted, "id", "left")
        .join(joined, "id", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    # An id may repeat with other vectors; it then takes the most links and the smallest component.
    by_id = known.join(by_key, "key").groupBy("vec_id").agg(F.max("links").alias("links"), F.min("component").alias("component"))
    return (
        vectors.select(F.col("vec_id").cast("long"))
        .join(by_id, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(True)).alias("kept"),
        )
    )
