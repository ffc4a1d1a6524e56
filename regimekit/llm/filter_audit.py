"""How document filters interact: what each removes in every order of applying them.

One pass over the texts finds which of the five filters each document fails. What
the orders need are only the counts of the 32 combinations of failures within a
part of the corpus, a table of 2 x 2 x 2 x 2 x 2 cells. For each order and step a
tensor contraction takes the failing side along the filter's own axis, the passing
side along those of earlier filters, and both along those of later ones.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.llm.batches import map_batches

#: A: few words. B: few distinct words. C: many capitals. D: symbols of markup and
#: code. E: the text of a document with a smaller id.
FILTERS = "ABCDE"
FEWEST_WORDS, DISTINCT_PERCENT, CAPITALS_PERCENT = 200, 50, 3
SYMBOLS = re.compile(rb"[#$%&*|]")
SPACE = re.compile(rb"[\x20\x09-\x0D]")
CAPITALS, CONTINUED = bytes(range(0x41, 0x5B)), bytes(range(0x80, 0xC0))
#: Longer texts are split into words in parts of about this many bytes.
PART = 1 << 22
PASS, FAIL, ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def parts_of(text: bytes) -> Iterator[bytes]:
    """The text in parts that end at white space."""
    at = 0
    while at + PART < len(text) and (cut := SPACE.search(text, at + PART)):
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


def failures(text: bytes) -> int:
    """Which of the filters A to D a text fails, A as the highest of four bits."""
    count, distinct = 0, set()
    for part in parts_of(text):
        words = part.split()  # bytes split at the same white space as SPACE
        count += len(words)
        distinct.update(words)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text.translate(None, CONTINUED))
    return (
        (count < FEWEST_WORDS) << 3
        | (100 * len(distinct) < DISTINCT_PERCENT * count) << 2
        | (100 * capitals > CAPITALS_PERCENT * characters) << 1
        | bool(SYMBOLS.search(text))
    )


def checked(documents: DataFrame) -> DataFrame:
    """(doc_id, part, fails, text_key) of every document; the key stands for the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            fails = pa.array([failures(t) for t in texts], pa.int32())
            keys = pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), fails, keys], ["doc_id", "part", "fails", "text_key"])

    part = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part")
    rows = documents.select(F.col("doc_id").cast("long"), part, F.col("text").cast("string"))
    return map_batches(rows, run, "doc_id long, part string, fails int, text_key binary")


def combinations(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, n, good, toxic): documents by the combination of the five filters
    that they fail, E as the lowest bit."""
    mark = lambda c: F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c)
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(mark("quality"), mark("toxic"))
    has = lambda c: F.coalesce(F.col(c), F.lit(False)).alias(c)
    kinds = ["text_key", "part", "fails", "quality", "toxic"]
    # Rows are first counted by document, and then by text with the smallest id of each
    # kind, so a text that very many documents share is reduced before it is gathered.
    rows = (
        checked(documents).join(known, "doc_id", "left")
        .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("text_key")).alias("text_key"), "part", "fails", has("quality"), has("toxic"))
        .groupBy("doc_id", *kinds).agg(F.count("*").alias("n"))
        .groupBy(*kinds).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    )
    smallest = F.min("first.doc_id").over(Window.partitionBy("text_key"))
    originals = F.when(F.col("first.doc_id").eqNullSafe(smallest), F.col("first.n")).otherwise(F.lit(0))
    # Documents without an id can't be compared by it: all of them pass E.
    originals = F.when(F.col("text_key").isNull(), F.col("n")).otherwise(originals)
    sides = F.explode(F.array(
        F.struct((2 * F.col("fails")).alias("fails"), F.col("originals").alias("n")),
        F.struct((2 * F.col("fails") + 1).alias("fails"), (F.col("n") - F.col("originals")).alias("n")),
    )).alias("side")
    total = lambda when, name: F.sum(F.when(when, F.col("side.n")).otherwise(0)).alias(name)
    return (
        rows.withColumn("originals", originals).select("part", "quality", "toxic", sides)
        .groupBy("part", F.col("side.fails").alias("fails"))
        .agg(F.sum("side.n").alias("n"), total(F.col("quality"), "good"), total(F.col("toxic"), "toxic"))
    )


def contracted(counts: np.ndarray, sides: dict[str, np.ndarray]) -> np.ndarray:
    """Counts (3, 2, 2, 2, 2, 2) summed over the given side of each filter's axis, or all."""
    return np.einsum("nabcde,a,b,c,d,e->n", counts, *(sides.get(f, ALL) for f in FILTERS))


def steps(counts: np.ndarray) -> list[tuple]:
    """(order, step, *MEASURES) for all orders of the filters, from counts of all, good
    and toxic documents (3, 2, 2, 2, 2, 2)."""
    rows, found = [], {}
    failing = {f: contracted(counts, {f: FAIL})[0] for f in FILTERS}
    alone = {f: contracted(counts, {g: FAIL if g == f else PASS for g in FILTERS})[0] for f in FILTERS}
    for order in permutations(FILTERS):
        for k, f in enumerate(order):
            before = dict.fromkeys(order[:k], PASS)
            key = f, frozenset(before)
            if key not in found:
                found[key] = contracted(counts, before | {f: FAIL}), contracted(counts, before | {f: PASS})[0]
            (removed, good, toxic), kept = found[key]
            rows.append(("".join(order), k + 1, f, kept, removed, failing[f] - removed, alone[f], good, toxic))
    credit = {f: sum(r[4] for r in rows if r[2] == f) for f in FILTERS}
    return [(order, step, *values, credit[f]) for order, step, f, *values in rows]


def interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley): a row for each part, order of the five filters and step.

    A part is a language; null counts as the empty string. Of the step's filter,
    ``removed`` counts the documents that it removes there, ``good_lost`` and
    ``toxic_lost`` those of good quality and toxic ones among them, ``redundant`` those
    that fail it but were removed before, and ``unique_fails`` those that fail no
    other. ``shapley`` is what it removes over all orders. Null texts are empty.
    Repeated rows each count and are no copies of each other; a document labelled
    more than once has all its labels. Without documents there are no rows.
    """

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((3, 32), dtype=np.int64)
        counts[:, frame["fails"]] = frame[["n", "good", "toxic"]].to_numpy().T
        out = pd.DataFrame(steps(counts.reshape(3, 2, 2, 2, 2, 2)), columns=["filter_order", "step", *MEASURES])
        out.insert(0, "part", frame["part"].iloc[0])
        return out

    kind = f"part string, filter_order string, step int, {', '.join(f'{m} long' for m in MEASURES)}"
    return combinations(documents, labels).groupBy("part").applyInPandas(run, kind)
