"""Quality rules: fixed word and repetition rules, then robust multivariate
outliers within each language and source.

Every document gets a vector of transformed text statistics. Per language and
source, a minimum-covariance-determinant estimate gives the centre and spread
of the ordinary documents: from two robust starts, each step keeps the ``CORE``
share of documents nearest to the centre (by Mahalanobis distance) and takes mean
and covariance over those, until the determinant stops falling; the start with the
smaller determinant counts. A source's moments are then mixed with those of its
language, and a language's with those of all documents, by a weight that falls
smoothly as the source or language grows. Documents farther out than ``LIMIT`` are
rejected. All steps are aggregations over every document.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimekit.llm import text_stats
from regimekit.llm.batches import map_batches
from regimekit.sources.tables import materialize

#: Statistics of a document, each with the smallest spread (standard deviation)
#: that an estimate may take, so that a statistic that is the same in most
#: documents doesn't turn every small difference into an outlier. Each is small
#: enough that an extreme value of its statistic is an outlier on its own.
STATISTICS = {
    "log_word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("n_symbols / (n_symbols + n_words)", 0.03),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.15),
    "repeated_words": ("n_repeat_words / n_words", 0.075),
    "upper_case": ("sqrt(n_upper / word_chars)", 0.06),
    "marks": ("sqrt(n_marks / word_chars)", 0.05),
}
CORE = 0.75
#: Share by which a step must lower the determinant for another one to follow.
FALLS = 0.01
#: Squared distance beyond which a document is an outlier: about one in a
#: million for six normally distributed statistics.
LIMIT = 38.3
#: Variance of a normal sample over that of its nearest 75 % in six dimensions.
WIDEN = 1.47
#: Documents that the estimate of the language counts for in that of a source, and
#: the estimate of all documents in that of a language.
PRIOR = 200
#: Share of a source's squared distance from its language that widens its spread
#: however few documents it has. They can't be told from outliers of the language.
LONE = 0.05
SIZE = len(STATISTICS)
PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
LEAST = np.array([spread for _, spread in STATISTICS.values()])
#: Rows of a source meet its estimate in this many places, so a source with most
#: documents is spread out even where the join has to shuffle.
PLACES = 32


def counted(documents: DataFrame, carry: list[str]) -> DataFrame:
    """(doc, <counts>): the columns ``carry`` of each document as a struct, which
    keeps their names apart from the counts, and the counts of its ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_stats.counts(x) for x in batch.column("text").cast(pa.binary()).to_pylist()]
            table = np.array(found, dtype=np.int64).reshape(-1, len(text_stats.COUNTS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(np.ascontiguousarray(c)) for c in table.T)],
                ["doc", *text_stats.COUNTS],
            )

    rows = documents.select(F.struct(*carry).alias("doc"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return map_batches(rows, run, f"doc {kind}, {', '.join(f'{c} long' for c in text_stats.COUNTS)}")


def with_group(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Rows, which have a ``place``, with the one row of their group."""
    every = groups.withColumn("place", F.explode(F.expr(f"sequence(0L, {PLACES - 1}L)")))
    return rows.join(every, [*keys, "place"], how)


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` under ``inverse``."""
    away = [F.col("x")[i] - F.col("centre")[i] for i in range(SIZE)]
    return sum(
        ((2 - (i == j)) * away[i] * away[j] * F.col("inverse")[i * SIZE + j] for i in range(SIZE) for j in range(i, SIZE)),
        F.lit(0.0),
    )


def _inverted(moments: DataFrame) -> DataFrame:
    """(fit, start, centre, spread, inverse, size) from the first four: ``spread`` is the
    upper triangle of a covariance. It is widened to the whole population and kept off
    zero, then inverted; ``size`` is the logarithm of its determinant."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            full = np.zeros((len(frame), SIZE, SIZE))
            for k, (i, j) in enumerate(PAIRS):
                full[:, i, j] = full[:, j, i] = [WIDEN * spread[k] for spread in frame["spread"]]
            full += np.diag(LEAST**2)
            inverse = list(np.linalg.inv(full).reshape(-1, SIZE * SIZE))
            yield frame.assign(inverse=inverse, size=np.linalg.slogdet(full)[1])

    kept = moments.select("fit", "start", "centre", "spread")
    return kept.mapInPandas(run, "fit string, start int, centre array<double>, spread array<double>, inverse array<double>, size double")


def _moments(rows: DataFrame, x: list[Column], keys: list[str]) -> DataFrame:
    """(<keys>, centre, spread): mean and covariance of ``x``."""
    spread = F.array(*(F.covar_pop(x[i], x[j]) for i, j in PAIRS))
    return rows.groupBy(*keys).agg(F.array(*(F.avg(c) for c in x)).alias("centre"), spread.alias("spread"))


def _starts(vectors: DataFrame) -> DataFrame:
    """(fit, start, centre, spread): medians and quartiles, without correlations, and
    the moments of values drawn in towards the median."""
    quartile = lambda i: F.percentile_approx(F.col("x")[i], F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000)
    found = vectors.groupBy("fit").agg(*(quartile(i).alias(f"q{i}") for i in range(SIZE)))
    scale = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(float(LEAST[i]))) for i in range(SIZE)]
    found = materialize(found.select("fit", F.array(*(F.col(f"q{i}")[1] for i in range(SIZE))).alias("middle"), F.array(*scale).alias("scale")), "estimates")
    spread = [F.pow(F.col("scale")[i], 2) / WIDEN if i == j else F.lit(0.0) for i, j in PAIRS]
    plain = found.select("fit", F.lit(0).alias("start"), F.col("middle").alias("centre"), F.array(*spread).alias("spread"))
    middle, scale = ([F.col(c)[i] for i in range(SIZE)] for c in ("middle", "scale"))
    drawn = [m + s * F.tanh((F.col("x")[i] - m) / s) for i, (m, s) in enumerate(zip(middle, scale, strict=True))]
    other = _moments(with_group(vectors, found, ["fit"]), drawn, ["fit"])
    return plain.union(other.select("fit", F.lit(1).alias("start"), "centre", "spread"))


def estimates(vectors: DataFrame) -> DataFrame:
    """(fit, centre, spread) for each ``fit`` group of (fit, place, x)."""
    keys = ["fit", "start"]
    # A start is no mean of documents, so any first step counts as an improvement.
    last = materialize(_inverted(_starts(vectors)).withColumn("size", F.lit(float("inf"))), "estimates")
    found = []
    while last.take(1):
        placed = with_group(vectors, last, ["fit"]).select(*keys, "place", "x", distance().alias("d"))
        edge = placed.groupBy(*keys).agg(F.percentile_approx("d", CORE, 1000).alias("edge"))
        near = with_group(placed, edge, keys).where("d <= edge")
        step = _inverted(_moments(near, [F.col("x")[i] for i in range(SIZE)], keys))
        falls = F.col("size") < F.col("before") + float(np.log1p(-FALLS))
        before = last.select(*keys, F.col("size").alias("before"))
        step = materialize(step.join(before, keys).withColumn("falls", falls), "estimates")
        found.append(step.select("fit", "centre", "spread", "size"))
        last = step.where("falls").drop("before", "falls")
    every = functools.reduce(DataFrame.union, found) if found else last
    best = every.groupBy("fit").agg(F.min(F.struct("size", "centre", "spread")).alias("best"))
    return materialize(best.select("fit", "best.centre", "best.spread"), "estimates")


def mixed(own: DataFrame, wider: DataFrame, keys: list[str]) -> DataFrame:
    """Moments of (fit, n, centre, spread, <keys>) mixed with those of the wider
    group: mean and covariance of both together, the wider one as ``PRIOR``
    documents. So what a source's documents have in common widens its spread
    instead of making outliers of them, also where there is only one."""
    both = own.join(wider.select(*keys, F.col("centre").alias("c"), F.col("spread").alias("s")), keys) if keys else own.crossJoin(
        wider.select(F.col("centre").alias("c"), F.col("spread").alias("s"))
    )
    w = F.col("n") / (F.col("n") + PRIOR)
    away = [F.col("centre")[i] - F.col("c")[i] for i in range(SIZE)]
    apart = (1 - w) * (w + LONE)
    spread = [w * F.col("spread")[k] + (1 - w) * F.col("s")[k] + apart * away[i] * away[j] for k, (i, j) in enumerate(PAIRS)]
    centre = [F.col("c")[i] + w * away[i] for i in range(SIZE)]
    return both.withColumns({"centre": F.array(*centre), "spread": F.array(*spread)}).drop("c", "s")


def judged(documents: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """(doc, <counts>, base_failed, distance, kept), one row for each document.

    ``doc`` holds the columns ``carry`` (all, if not given), ``lang`` and
    ``source`` among them.
    ``distance`` is null for documents that fail the fixed rules; null and
    empty texts are among those. Null languages and sources count as one value.
    Repeated rows each count. Long texts are read whole, part by part.
    """
    place = F.pmod(F.monotonically_increasing_id(), F.lit(PLACES))  # written, so that a repeated task can't change it
    rows = counted(documents, carry or documents.columns).withColumn("base_failed", base_failed()).withColumn("place", place)
    rows = materialize(rows, "counts")
    language, source = (F.coalesce(F.col(f"doc.{c}").cast("string"), F.lit("")) for c in ("lang", "source"))
    vector = F.when(~F.col("base_failed"), F.array(*(F.coalesce(F.expr(c), F.lit(0.0)) for c, _ in STATISTICS.values())))
    of_source, of_language = F.to_json(F.array(language, source)), F.to_json(F.array(language))
    placed = rows.withColumns({"x": vector, "fit": of_source})
    passed = rows.where("not base_failed")
    levels = F.explode(F.array(of_source, of_language, F.lit("[]"))).alias("fit")
    moments = estimates(placed.where("not base_failed").select(levels, "place", "x"))
    sources = passed.groupBy(of_source.alias("fit"), language.alias("lang")).agg(F.count("*").alias("n"))
    languages = passed.groupBy(of_language.alias("fit"), language.alias("lang")).agg(F.count("*").alias("n"))
    languages = mixed(languages.join(moments, "fit"), moments.where("fit = '[]'"), [])
    whole = mixed(sources.join(moments, "fit"), languages, ["lang"])
    fitted = materialize(_inverted(whole.withColumn("start", F.lit(0))).select("fit", "centre", "inverse"), "estimates")
    far = distance()
    return (
        with_group(placed, fitted, ["fit"], "left")
        .withColumn("distance", F.when(~F.col("base_failed"), far))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= LIMIT))
        .select("doc", *text_stats.COUNTS, "base_failed", "distance", "kept")
    )
