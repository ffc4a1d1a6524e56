"""Exact medians of a few large groups, kept current batch by batch.

For each group a bracket around the middle is kept, with the number of values below,
within and in all. A batch is counted against the brackets, and only values within
them are read again to find the medians. A bracket is drawn anew, from all values,
once the middle has left it. The larger a group has grown, the rarer that is.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimekit.functions.stats import exact_quantiles
from regimekit.sources.tables import exists, materialize

#: Share of the ranks on each side of the middle that a new bracket holds.
WIDTH = 0.01

_VALUES = "key string, value double, batch_id long"
_STATE = "key string, low double, high double, below long, within long, total long, batch_id long"


def _state(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The brackets after the last batch, or after the last one before ``before``."""
    if not exists(spark, f"{table}/brackets"):
        return spark.createDataFrame([], _STATE)
    state = spark.read.schema(_STATE).parquet(f"{table}/brackets")
    if before is not None:
        state = state.where(F.col("batch_id") < before)
    last = state.agg(F.max("batch_id")).first()[0]
    return state.where(F.col("batch_id") == F.lit(last))


def _values(spark: SparkSession, table: str, last: int) -> DataFrame:
    return spark.read.schema(_VALUES).parquet(f"{table}/values").where(F.col("batch_id") <= last)


def _placed(values: DataFrame, brackets: DataFrame, how: str = "inner") -> DataFrame:
    """Per key: how many values there are in all, below the bracket and within it."""
    value = F.col("value")
    return values.join(brackets.select("key", "low", "high"), "key", how).groupBy("key").agg(
        F.count_if(value < F.col("low")).alias("below"), F.count_if(value.between(F.col("low"), F.col("high"))).alias("within"), F.count("*").alias("total")
    )


def take_in(batch: DataFrame, table: str, batch_id: int) -> None:
    """Add the (key, value) rows of a batch; taking in the last batch again replaces it.

    Keys are texts. Rows with a null key, a null value or NaN are skipped.
    """
    spark = batch.sparkSession
    rows = batch.select("key", F.col("value").cast("double")).where("key is not null and value is not null and not isnan(value)")
    # Sorted, so that a reader can skip what lies outside a bracket.
    rows.sortWithinPartitions("key", "value").write.mode("overwrite").parquet(f"{table}/values/batch_id={batch_id}")
    every = _values(spark, table, batch_id)
    old = _state(spark, table, before=batch_id).drop("batch_id")
    new = _placed(every.where(F.col("batch_id") == batch_id), old, "left")
    counts = ["below", "within", "total"]
    state = old.join(new.select("key", *(F.col(c).alias(f"new_{c}") for c in counts)), "key", "full").withColumns(
        {c: F.coalesce(c, F.lit(0)) + F.coalesce(f"new_{c}", F.lit(0)) for c in counts}
    )
    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    holds = F.col("low").isNotNull() & (F.col("below") < lower) & (upper <= F.col("below") + F.col("within"))
    state = materialize(state.select("key", "low", "high", *counts, holds.alias("holds")), "brackets")
    kept, left = state.where("holds").drop("holds"), state.where("not holds").select("key")
    if not left.isEmpty():
        again = every.join(left, "key", "left_semi")
        ends = F.percentile_approx("value", F.array(F.lit(0.5 - WIDTH), F.lit(0.5 + WIDTH)), round(100 / WIDTH))
        drawn = materialize(again.groupBy("key").agg(ends.alias("ends")).select("key", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high")), "brackets")
        kept = kept.unionByName(drawn.join(_placed(again, drawn), "key"))
    kept.coalesce(1).write.mode("overwrite").parquet(f"{table}/brackets/batch_id={batch_id}")


def medians(spark: SparkSession, table: str) -> DataFrame:
    """(key, median) of all values taken in so far; an even count gives the mean of the
    two middle values."""
    state = _state(spark, table).collect()  # a row for each key
    if not state:
        return spark.createDataFrame([], "key string, median double")
    near = [(F.col("key") == r.key) & F.col("value").between(r.low, r.high) for r in state]
    values = _values(spark, table, state[0].batch_id).where(functools.reduce(lambda a, b: a | b, near))
    # Half a rank less, so that rounding can't reach the next one.
    share = lambda r, rank: (rank - r.below - 0.5) / r.within
    shares = [(r.key, share(r, (r.total + 1) // 2), share(r, r.total // 2 + 1)) for r in state]
    middle = exact_quantiles(values, ["key"], "value", spark.createDataFrame(shares, "key string, lower double, upper double"), ["lower", "upper"])
    return middle.select("key", ((F.col("lower") + F.col("upper")) / 2).alias("median"))
