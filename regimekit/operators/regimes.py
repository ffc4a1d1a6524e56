"""Which regime pays best, and does long or short do better in each regime.

All inputs are closing trades (see ``operators.enrich``). Classes are
compared exactly, so a lower-case or space-prefixed class is a group of its
own. Aggregations are partial on the map side; the exact median uses the
bracketed selection of ``functions.stats`` so that one dominant regime never
lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.functions.keys import join_on_keys
from regimekit.functions.stats import performance_aggs, summarize_with_median
from regimekit.sources.tables import materialize

SIDES = ["Long", "Short"]


def regime_summary(closed: DataFrame) -> DataFrame:
    """Per class: close count, distinct traders, total, mean and median PnL,
    win rate, mean return, gross volume and PnL per million of volume (null
    when the volume is 0)."""
    out = summarize_with_median(closed, ["classification"])
    return out.withColumn(
        "pnl_per_million_volume",
        F.try_divide(F.col("total_pnl"), F.col("gross_volume")) * F.lit(1_000_000.0),
    )


def regime_performance(closed: DataFrame) -> DataFrame:
    """The measures per class that need one aggregation: no median, no traders."""
    return closed.groupBy("classification").agg(*performance_aggs(traders=False))


def side_regime_summary(closed: DataFrame) -> DataFrame:
    """Per class and exposure side: the long-versus-short edge in each regime."""
    return closed.groupBy("classification", "exposure_side").agg(*performance_aggs(traders=False))


def edge_matrix(side_summary: DataFrame, regimes: DataFrame) -> DataFrame:
    """Regime-by-side grid of mean return per close for the five regimes in
    their fixed order; null where a side has no closes. Other classes are
    left out. The heatmap's data."""
    grid = side_summary.groupBy("classification").agg(
        *[
            F.max(F.when(F.col("exposure_side") == s, F.col("avg_roi"))).alias(f"{s.lower()}_avg_roi")
            for s in SIDES
        ]
    )
    reg = regimes.select("regime", F.col("ordinal").cast("int").alias("ordinal"))
    return (
        reg.join(grid, reg["regime"] == grid["classification"], "left")
        .select("regime", "ordinal", "long_avg_roi", "short_avg_roi")
        .orderBy("ordinal")
    )


def side_contrast(side_summary: DataFrame, regime: str = "Extreme Greed") -> DataFrame:
    """Short against long total PnL and mean return inside one regime; always
    one row, with nulls where a side has no closes."""
    rows = side_summary.where(F.col("classification") == F.lit(regime))

    def pick(side: str, measure: str):
        return F.max(F.when(F.col("exposure_side") == side, F.col(measure)))

    return rows.agg(
        F.lit(regime).alias("regime"),
        pick("Short", "total_pnl").alias("short_total_pnl"),
        pick("Short", "avg_roi").alias("short_avg_roi"),
        pick("Long", "total_pnl").alias("long_total_pnl"),
        pick("Long", "avg_roi").alias("long_avg_roi"),
    )


def regime_ranking(summary: DataFrame) -> DataFrame:
    """Classes ranked 1..n by mean PnL per close, best first, null last, ties
    by class text. One row per class, so the global window is small."""
    w = Window.orderBy(F.desc_nulls_last("avg_pnl"), F.asc("classification"))
    return summary.select(
        "classification", "avg_pnl", F.row_number().over(w).cast("int").alias("rank")
    )


def regime_highlights(summary: DataFrame, named_regime: str = "Fear") -> DataFrame:
    """The best class by mean PnL per close, the class with the largest total
    PnL, and the total of one named class; all null when there are no closes."""
    by_avg = Window.orderBy(F.desc_nulls_last("avg_pnl"), F.asc("classification"))
    by_total = Window.orderBy(F.desc_nulls_last("total_pnl"), F.asc("classification"))
    ranked = summary.select(
        "classification",
        "avg_pnl",
        "avg_roi",
        "total_pnl",
        F.row_number().over(by_avg).alias("_ra"),
        F.row_number().over(by_total).alias("_rt"),
    )
    top = F.col("_ra") == 1
    largest = F.col("_rt") == 1
    return ranked.agg(
        F.max(F.when(top, F.col("classification"))).alias("top_regime"),
        F.max(F.when(top, F.col("avg_pnl"))).alias("top_avg_pnl"),
        F.max(F.when(top, F.col("avg_roi"))).alias("top_avg_roi"),
        F.max(F.when(largest, F.col("classification"))).alias("largest_regime"),
        F.max(F.when(largest, F.col("total_pnl"))).alias("largest_total_pnl"),
        F.when(F.count(F.lit(1)) > 0, F.lit(named_regime)).alias("named_regime"),
        F.max(F.when(F.col("classification") == F.lit(named_regime), F.col("total_pnl"))).alias(
            "named_total_pnl"
        ),
    )


def bucket_summary(closed: DataFrame, regimes: DataFrame) -> DataFrame:
    """Performance per sentiment bucket (fear, neutral, greed) over the closes
    whose class is one of the regimes; traders are distinct across a bucket."""
    reg = regimes.select(F.col("regime").alias("classification"), "bucket")
    tagged = closed.join(reg, "classification", "inner")
    return summarize_with_median(tagged, ["bucket"])


def monthly_regime_summary(closed: DataFrame) -> DataFrame:
    """Regime performance per calendar month of the trade date."""
    return (
        closed.withColumn("month", F.trunc("date", "month"))
        .groupBy("month", "classification")
        .agg(*performance_aggs())
    )


def coin_regime_summary(closed: DataFrame) -> DataFrame:
    """Per coin and class: counts, traders, PnL with exact median, win rate,
    mean return and volume. A few coins hold most rows; their medians stay
    distributed."""
    return summarize_with_median(closed, ["coin", "classification"])


def approx_regime_median(closed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median PnL per close in each class from a mergeable quantile sketch,
    with rank error at most ``1 / accuracy`` of the group."""
    return closed.groupBy("classification").agg(
        F.count(F.lit(1)).alias("close_trades"),
        F.count("closed_pnl").alias("pnl_count"),
        F.percentile_approx("closed_pnl", F.lit(0.5), accuracy).alias("approx_median_pnl"),
    )


def approx_traders_by_regime(closed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct traders per class estimated with HyperLogLog++."""
    return closed.groupBy("classification").agg(
        F.count(F.lit(1)).alias("close_trades"),
        F.approx_count_distinct("account", rsd).alias("approx_traders"),
    )


def approx_coin_traders(fills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per coin over all fills: exact fill count and estimated distinct wallets."""
    return fills.groupBy("coin").agg(
        F.count(F.lit(1)).alias("fills"),
        F.approx_count_distinct("account", rsd).alias("approx_wallets"),
    )


def sample_closing_trades(closed: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible random sample of closing trades, ``fraction`` of each class.

    Rows are drawn by a hash of their content, of the seed, and of their number
    among equal rows, so neither file layout nor partitioning changes the sample.
    Per class, the hash value up to which rows are kept is the one whose count
    comes closest to the wanted share.
    """
    columns = ["trade_id", "account", "coin", "date", "classification", "exposure_side", "closed_pnl", "roi_trade"]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns, "_copy"), 44)  # 20 bits
    rows = materialize(
        closed.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
        .select(*columns, draw.alias("_draw"))
    )
    counts = rows.groupBy("classification", "_draw").agg(F.count(F.lit(1)).alias("_c"))
    whole = Window.partitionBy("classification")
    upto = F.sum("_c").over(whole.orderBy("_draw").rowsBetween(Window.unboundedPreceding, 0))
    wanted = F.sum("_c").over(whole) * F.lit(fraction)
    cuts = (
        counts.select("classification", "_draw", upto.alias("_upto"), wanted.alias("_wanted"))
        .where(F.col("_upto") <= F.col("_wanted") + 0.5)
        .groupBy("classification")
        .agg(F.max("_draw").alias("_cut"))
    )
    return join_on_keys(rows, cuts, ["classification"]).where(F.col("_draw") <= F.col("_cut")).select(*columns)


def fee_adjusted_regime_summary(closed_with_fees: DataFrame) -> DataFrame:
    """Per class: closing-trade PnL before and after fees. ``net`` is
    ``closed_pnl - fee`` with a missing fee counted as 0 (a negative fee is a
    rebate and adds to the result); a close with missing PnL has no net PnL and
    its fee isn't counted. Fees of opening fills are not included.
    ``net_win_rate`` is the share of closes whose net PnL is positive."""
    known = F.col("closed_pnl").isNotNull()
    net = F.col("closed_pnl") - F.coalesce(F.col("fee"), F.lit(0.0))
    rows = closed_with_fees.withColumn("_net", net)
    return rows.groupBy("classification").agg(
        F.count(F.lit(1)).alias("close_trades"),
        F.coalesce(F.sum("closed_pnl"), F.lit(0.0)).alias("total_pnl"),
        F.coalesce(F.sum(F.when(known, F.col("fee"))), F.lit(0.0)).alias("total_fees"),
        F.coalesce(F.sum("_net"), F.lit(0.0)).alias("net_pnl"),
        F.avg("_net").alias("avg_net_pnl"),
        F.avg(F.coalesce(F.col("_net") > F.lit(0.0), F.lit(False)).cast("double")).alias("net_win_rate"),
    )


def top_wallet_share(closed: DataFrame) -> DataFrame:
    """Per class: the wallet with the most closes there (ties by account) and
    its share of the class's closes and of its total PnL (null when the total
    is 0). Closes are first summed per (class, wallet), map-side combined, and
    the top wallet is a per-class top-1 over those sums, so no class's fills
    are gathered in one task."""
    per = closed.where(F.col("account").isNotNull()).groupBy("classification", "account").agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("closed_pnl"), F.lit(0.0)).alias("_pnl")
    )
    totals = closed.groupBy("classification").agg(
        F.count(F.lit(1)).alias("close_trades"), F.coalesce(F.sum("closed_pnl"), F.lit(0.0)).alias("total_pnl")
    )
    w = Window.partitionBy("classification").orderBy(F.desc("_n"), F.asc("account"))
    top = per.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return totals.join(top, "classification", "left").select(
        "classification",
        "close_trades",
        "total_pnl",
        F.col("account").alias("top_account"),
        F.coalesce(F.col("_n"), F.lit(0)).alias("top_closes"),
        (F.coalesce(F.col("_n"), F.lit(0)) / F.col("close_trades")).alias("top_close_share"),
        F.try_divide(F.col("_pnl"), F.when(F.col("total_pnl") != F.lit(0.0), F.col("total_pnl"))).alias(
            "top_pnl_share"
        ),
    )
