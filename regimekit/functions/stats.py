"""Aggregates that stay distributed when one group holds most of the rows.

``exact_median`` computes an exact, interpolated median per group without
gathering a group's values into one task: a mergeable quantile sketch brackets
the middle ranks, and only the values inside are counted and ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regimekit.functions import columns as C
from regimekit.functions.keys import join_on_keys
from regimekit.sources.tables import materialize

# Rank accuracy of the quantile sketches: a rank is off by at most
# 1 / SKETCH_ACCURACY of the values. A bracket holds 4 / SKETCH_ACCURACY of them,
# four million of a group of a hundred billion.
SKETCH_ACCURACY = 100_000
# Rows of a group meet its bracket in this many places, so a group that holds
# most rows is spread out even where the join has to shuffle.
SALTS = 32


def _with_bracket(rows: DataFrame, brackets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each row with the one bracket row of its group."""
    salted = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)))
    every = brackets.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return join_on_keys(salted, every, [*keys, "_salt"]).drop("_salt")


def _bracket_aggs(value: Column, accuracy: int = SKETCH_ACCURACY) -> list[Column]:
    """Per group: the middle ranks ``_k1`` and ``_k2`` of a value, its range and a
    bracket ``_b`` that holds both ranks if the sketch keeps to its accuracy."""
    eps, n = 2.0 / accuracy, F.count(value)
    return [
        F.percentile_approx(value, F.array(F.lit(max(0.0, 0.5 - eps)), F.lit(min(1.0, 0.5 + eps))), accuracy).alias("_b"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        F.floor((n + 1) / 2).cast("bigint").alias("_k1"),
        (F.floor(n / 2) + 1).cast("bigint").alias("_k2"),
    ]


def _ranked(rows: DataFrame, brackets: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """The median of each group whose middle ranks lie in its bracket.

    Rows are counted per (group, place, value inside the bracket), combined
    map-side. A running count over that small histogram, ordered
    below-inside-above, gives each bracketed value its ranks.
    """
    place = F.when(F.col("_v") < F.col("_lo"), -1).when(F.col("_v") > F.col("_hi"), 1).otherwise(0)
    counted = (
        _with_bracket(rows, brackets.select(*keys, "_lo", "_hi", "_k1", "_k2"), keys)
        .withColumn("_p", place)
        .groupBy(*keys, "_p", F.when(F.col("_p") == 0, F.col("_v")).alias("_x"))
        .agg(F.count(F.lit(1)).alias("_c"), F.first("_k1").alias("_k1"), F.first("_k2").alias("_k2"))
    )
    w = Window.partitionBy(*keys).orderBy("_p", "_x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_end", F.sum("_c").over(w))

    def at(rank: str) -> Column:
        hit = (F.col("_p") == 0) & (F.col("_end") - F.col("_c") < F.col(rank)) & (F.col(rank) <= F.col("_end"))
        return F.max(F.when(hit, F.col("_x")))

    return ranked.groupBy(*keys).agg(((at("_k1") + at("_k2")) / 2).alias(alias)).where(F.col(alias).isNotNull())


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, alias: str = "median", accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Exact median of ``value`` per group of ``keys``, nulls and NaN skipped.

    An even count takes the mean of the two middle values; a group with no
    value gets null. Returns one row per group present in ``df``, with
    ``keys`` and ``alias``; a null key is a group of its own. Groups of every
    size take the same steps.
    """
    keys = list(keys)
    rows = materialize(df.select(*keys, C.clean_double(F.col(value).cast("double")).alias("_v")), "values")
    groups = materialize(rows.groupBy(*keys).agg(*_bracket_aggs(F.col("_v"), accuracy)), "brackets")
    return join_on_keys(groups, _medians(rows, groups, keys, alias), keys, "left").select(*keys, alias)


def _medians(rows: DataFrame, groups: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """The median of ``_v`` in each group that has a value, from stored rows and
    their groups' ``_bracket_aggs``. A group whose bracket misses the middle ranks is
    ranked within its whole range."""
    rows = rows.where(F.col("_v").isNotNull())
    bracket = lambda low, high: [*keys, "_k1", "_k2", low.alias("_lo"), high.alias("_hi")]
    groups = groups.where(F.col("_b").isNotNull())
    found = materialize(_ranked(rows, groups.select(*bracket(F.col("_b")[0], F.col("_b")[1])), keys, alias), "medians")
    missed = join_on_keys(groups, found.select(*keys), keys, "left_anti").select(*bracket(F.col("_min"), F.col("_max")))
    return found.unionByName(_ranked(rows, missed, keys, alias))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, shares: DataFrame, names: Sequence[str], accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Exact values at shares of the ranks that differ from group to group.

    ``shares`` has one row per group: ``keys`` and, for each of ``names``, a share p
    between 0 and 1. The result has the same columns, with the value of rank
    ``ceil(p * count)`` (at least 1) in place of p; nulls and NaN are skipped and a
    group without values is left out. Shares pass through the driver, so this is for
    tables of few groups, however large.
    """
    keys, eps = list(keys), 2.0 / accuracy
    rows = df.select(*keys, C.clean_double(F.col(value).cast("double")).alias("_v")).where("_v is not null")
    wanted = [r for r in shares.select(*keys, *names).collect() if None not in r[len(keys) :]]
    around = lambda p: (max(0.0, p - eps), min(1.0, p + eps))
    points = sorted({q for r in wanted for name in names for q in around(r[name])} | {0.5})
    sketch = F.percentile_approx("_v", F.array(*map(F.lit, points)), accuracy).alias("_at")
    groups = materialize(rows.groupBy(*keys).agg(F.count("*").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"), sketch), "sketches")
    schema = T.StructType([*(df.schema[k] for k in keys), *T.StructType.fromDDL("_name string, _p double, _i int, _j int").fields])
    places = [(*r[: len(keys)], name, r[name], *map(points.index, around(r[name]))) for r in wanted for name in names]
    rank = F.greatest(F.ceil(F.round(F.col("_p") * F.col("_n"), 6)), F.lit(1)).cast("bigint")
    at = join_on_keys(groups, df.sparkSession.createDataFrame(places, schema), keys).select(
        *keys, "_name", "_min", "_max", F.array(F.col("_at")[F.col("_i")], F.col("_at")[F.col("_j")]).alias("_b"), rank.alias("_k1"), rank.alias("_k2")
    )
    each = rows.withColumn("_name", F.explode(F.array(*map(F.lit, names))))
    found = _medians(each, materialize(at, "ranks"), [*keys, "_name"], "_v")
    return found.groupBy(*keys).agg(*(F.max(F.when(F.col("_name") == name, F.col("_v"))).alias(name) for name in names))


def performance_aggs(*, traders: bool = True, pnl: str = "closed_pnl") -> list[Column]:
    """The shared closing-trade measures, in report order.

    ``close_trades`` counts rows (null PnL included); ``traders`` counts
    distinct non-null accounts; ``total_pnl`` is 0 when every PnL is null;
    means skip nulls and are null when nothing is left; ``win_rate`` is the
    share of winning rows; ``avg_roi`` is the plain mean of per-fill returns,
    not total PnL over volume; ``gross_volume`` sums absolute notional.
    """
    out = [F.count(F.lit(1)).alias("close_trades")]
    if traders:
        out.append(F.count_distinct("account").alias("traders"))
    out += [
        C.zero_if_null(F.sum(pnl)).alias("total_pnl"),
        F.avg(pnl).alias("avg_pnl"),
        C.bool_share(F.col("is_win")).alias("win_rate"),
        F.avg("roi_trade").alias("avg_roi"),
        C.zero_if_null(F.sum("abs_notional")).alias("gross_volume"),
    ]
    return out


def summarize_with_median(
    df: DataFrame, keys: Sequence[str], traders: bool = True, median_alias: str = "median_pnl"
) -> DataFrame:
    """``performance_aggs`` per group with the exact ``median_pnl`` placed after
    ``avg_pnl``.

    ``df`` is computed once, into a narrow stored table; each later pass reads
    only the columns that it needs. Distinct traders are counted in an aggregation
    of their own, so that sums and sketches are kept per group and not per trader.
    """
    keys = list(keys)
    measures = ["closed_pnl", "is_win", "roi_trade", "abs_notional", *(["account"] if traders else [])]
    df = materialize(df.select(*keys, *measures), "trades")
    value = C.clean_double(F.col("closed_pnl").cast("double"))
    groups = materialize(df.groupBy(*keys).agg(*performance_aggs(traders=False), *_bracket_aggs(value)), "summary")
    medians = _medians(df.select(*keys, value.alias("_v")), groups, keys, median_alias)
    out = join_on_keys(groups, medians, keys, "left")
    cols = [c for c in groups.columns if not c.startswith("_")]
    if traders:
        out = join_on_keys(out, df.groupBy(*keys).agg(F.count_distinct("account").alias("traders")), keys, "left")
        cols.insert(cols.index("close_trades") + 1, "traders")
    cols.insert(cols.index("avg_pnl") + 1, median_alias)
    return out.select(*cols)
