"""How the word use of each source differs from the other sources of its language.

Terms are counted for each source. Terms in few documents of a language are left out.
A source's counts of the rest become arrays sorted by term id, in blocks of terms, so
no task needs a whole vocabulary. Each unordered pair of sources and block is one task's
piece of work: the shorter array gallops through the longer one, and terms that both,
one or neither have are priced in both directions.

All arithmetic is on whole numbers. A term's share of a source is
``1 + floor(UNIT * (count + 1) / (all counts + terms))``, and a source with share ``p``
differs from one with ``q`` by ``floor((p - q)^2 / q)`` for that term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimekit.llm.batches import map_batches
from regimekit.sources.tables import materialize

UNIT = 1_000_000_000
#: Documents of a language that a term must be in, and terms listed for each source.
DOCUMENTS, LISTED = 3, 200
#: Terms of a block, on average.
BLOCK = 200_000
#: Terms that a task counts before it hands the counts on, and bytes of a long text
#: that are split at a time.
HELD, PART = 1_000_000, 1 << 22

_CODES = np.arange(256, dtype=np.uint8)
_UPPER, _LOWER = (_CODES >= 65) & (_CODES <= 90), (_CODES >= 97) & (_CODES <= 122)
#: Letters in lower case, other ASCII characters as spaces, the rest as it is.
FOLDED = np.where(_UPPER, _CODES + 32, np.where(_LOWER | (_CODES > 127), _CODES, 32)).astype(np.uint8).tobytes()


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in parts."""
    text, at = text.translate(FOLDED), 0
    while at + PART < len(text) and (cut := text.find(b" ", at + PART)) >= 0:
        yield text[at:cut].split()
        at = cut
    yield text[at:].split()


def counted(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often each source has each term and in how
    many documents, and a row with a null term for each source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> pa.RecordBatch:
            columns: list[list] = [[], [], [], [], []]
            for (lang, source), (n, docs) in counts.items():
                found = [None, *n], [0, *n.values()], [0, *(docs[t] for t in n)]
                for column, values in zip(columns, ([lang] * len(found[0]), [source] * len(found[0]), *found), strict=True):
                    column += values
            kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
            for lang, source, text in zip(langs, sources, batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                n, docs = counts[lang, source]
                distinct: set[bytes] = set()
                for part in terms_of(text):
                    n.update(part)
                    distinct.update(part)
                docs.update(distinct)
            if sum(len(n) for n, _ in counts.values()) > HELD:
                yield rows()
                counts.clear()
        yield rows()

    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    parts = map_batches(documents.select(*columns), run, "lang string, source string, term binary, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str, terms: str) -> Column:
    """A term's share, from its count, all counts and the number of terms."""
    return F.expr(f"1 + cast({UNIT} * cast({n} + 1 as decimal(28, 0)) div ({total} + {terms}) as long)")


def shares(n: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``share`` for many counts, three digits at a time, which keeps to 64 bits."""
    whole, rest = np.divmod(n + 1, total + terms)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total + terms)
        whole = whole * 1000 + more
    return 1 + whole


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def compared(a: tuple, b: tuple, terms: int, present: int) -> tuple[int, int]:
    """How far a differs from b, and b from a, over the ``present`` terms of a block.

    Each side has the ids of its terms, in order, their counts and the sum of its
    counts over all blocks; ``terms`` is the number of terms in all blocks.
    """
    if len(a[0]) > len(b[0]):
        return compared(b, a, terms, present)[::-1]
    at = np.searchsorted(b[0], a[0])  # starts each search where the last one ended
    inside = at < len(b[0])
    both = inside.copy()
    both[inside] = b[0][at[inside]] == a[0][inside]
    only_b = np.ones(len(b[0]), dtype=bool)
    only_b[at[both]] = False
    p, q = shares(a[1], a[2], terms), shares(b[1], b[2], terms)
    none_p, none_q = (shares(np.zeros(1, np.int64), side[2], terms) for side in (a, b))
    absent = present - len(a[0]) - int(only_b.sum())
    pairs = [(p[both], q[at[both]], 1), (p[~both], none_q, 1), (none_p, q[only_b], 1), (none_p, none_q, absent)]
    return tuple(int(sum(times * gap(*pair[::way]).sum() for *pair, times in pairs)) for way in (1, -1))


def between_sources(counts: DataFrame, groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """(lang, source, item, value): each other source ``item`` of the language and how
    far the source differs from it, over all kept terms."""
    cells = counts.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("cell"))
    every = groups.select("lang", "source", "total").join(blocks, "lang").join(cells, ["lang", "source", "block"], "left")
    side = lambda name: every.select(
        "lang", "block", *(["terms", "present"] if name == "a" else []),
        F.col("source").alias(name), F.col("total").alias(f"{name}_total"),
        F.coalesce("cell.id", F.array().cast("array<bigint>")).alias(f"{name}_ids"),
        F.coalesce("cell.n", F.array().cast("array<bigint>")).alias(f"{name}_counts"),
    )
    pairs = side("a").join(side("b"), ["lang", "block"]).where("a < b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in range(len(batch)):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                sides = [
                    (*(row[f"{s}_{c}"].values.to_numpy(zero_copy_only=False) for c in ("ids", "counts")), row[f"{s}_total"].as_py())
                    for s in "ab"
                ]
                found.append(compared(*sides, row["terms"].as_py(), row["present"].as_py()))
            values = [pa.array(v, pa.int64()) for v in (zip(*found, strict=True) if found else ([], []))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("lang", "a", "b")), *values], ["lang", "a", "b", "ab", "ba"])

    priced = map_batches(pairs, run, "lang string, a string, b string, ab long, ba long")
    whole = priced.groupBy("lang", "a", "b").agg(F.sum("ab").alias("ab"), F.sum("ba").alias("ba"))
    ways = F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item"), F.col("ab").alias("value")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item"), F.col("ba").alias("value")),
    ))
    return whole.select("lang", ways.alias("way")).select("lang", "way.*")


def divergence(documents: DataFrame, listed: int = LISTED) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` has each other source of the language and how far the source differs
    from it over all terms. Part ``term`` has the ``listed`` terms by which the source
    differs most from its whole language, of those that it uses more. Ranks go from
    1 by value, largest first, then by item. Null languages, sources and texts are
    empty strings; repeated rows each count as documents. A source without kept terms
    has pairs, with value 0 if its language has none either.
    """
    counts = materialize(counted(documents), "terms")
    used = counts.where("term is not null")
    kept = used.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= DOCUMENTS)
    kept = materialize(kept.select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("id")), "terms")
    number = 1 + kept.count() // BLOCK
    block = F.pmod(F.xxhash64("id"), F.lit(number)).alias("block")
    known = materialize(used.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n", "id", block), "terms")

    none = F.lit(0).cast("long")
    langs = counts.select("lang").distinct().join(kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms")), "lang", "left")
    langs = langs.select("lang", F.coalesce("lang_total", none).alias("lang_total"), F.coalesce("terms", none).alias("terms"))
    totals = known.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang")
    groups = materialize(groups.withColumn("total", F.coalesce("total", none)), "sources")
    present = kept.groupBy("lang", block).agg(F.count("*").alias("present"))
    blocks = langs.select("lang", "terms", F.explode(F.sequence(none, F.lit(number - 1).cast("long"))).alias("block"))
    blocks = blocks.join(present, ["lang", "block"], "left").withColumn("present", F.coalesce("present", none))
    pairs = between_sources(known, groups, blocks).withColumn("part", F.lit("pair"))

    priced = known.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").cast("string").alias("item"),
        share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q"),
    )
    terms = priced.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    terms = terms.select("*", rank).where(F.col("rank") <= listed).withColumn("part", F.lit("term"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select("*", rank).select(columns).union(terms.select(columns))
