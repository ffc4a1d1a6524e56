"""What kinds of trader are there: per-wallet profiles, regime PnL and scores.

Wallet tables have one row per account and grow with the number of wallets,
so they are never collected. One wallet may hold a large share of all fills;
every aggregation here is partial on the map side, so that wallet's rows are
combined inside each task before the shuffle and never gathered unreduced.
A null account forms no wallet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimekit.functions import columns as C
from regimekit.functions.stats import performance_aggs
from regimekit.schema import FEAR_REGIMES, GREED_REGIMES, REGIME_COLUMNS, REGIMES

WALLET_METRIC_COLUMNS = [
    "account",
    "total_pnl",
    "trades",
    "win_rate",
    "avg_pnl",
    "total_volume",
    "avg_roi",
    "short_share",
    "active_days",
    "coins",
]


def wallet_closes(closed: DataFrame) -> DataFrame:
    return closed.where(F.col("account").isNotNull())


def _regime_sums() -> list:
    """Per-regime PnL sums as conditional aggregates (a pivot over a fixed
    value list), 0 where the wallet has no close in that regime."""
    return [
        C.zero_if_null(F.sum(F.when(F.col("classification") == F.lit(r), F.col("closed_pnl")))).alias(name)
        for r, name in zip(REGIMES, REGIME_COLUMNS)
    ]


def _sums() -> dict[str, Column]:
    """The sums that all measures of a wallet are made of; they can be added up."""
    return {
        "_n": F.count(F.lit(1)),
        "_wins": F.sum(F.coalesce(F.col("is_win"), F.lit(False)).cast("long")),
        "_pnl_sum": F.sum("closed_pnl"),
        "_pnl_n": F.count("closed_pnl"),
        "_vol": F.sum("abs_notional"),
        "_roi_sum": F.sum("roi_trade"),
        "_roi_n": F.count("roi_trade"),
        "_shorts": F.sum((F.col("exposure_side") == F.lit("Short")).cast("long")),
        **{f"_r{i}": F.sum(F.when(F.col("classification") == F.lit(r), F.col("closed_pnl"))) for i, r in enumerate(REGIMES)},
    }


def _profile(summed: DataFrame) -> DataFrame:
    return summed.select(
        "account",
        C.zero_if_null(F.col("_pnl_sum")).alias("total_pnl"),
        F.col("_n").alias("trades"),
        (F.col("_wins") / F.col("_n")).alias("win_rate"),
        F.try_divide("_pnl_sum", "_pnl_n").alias("avg_pnl"),
        C.zero_if_null(F.col("_vol")).alias("total_volume"),
        F.try_divide("_roi_sum", "_roi_n").alias("avg_roi"),
        (F.col("_shorts") / F.col("_n")).alias("short_share"),
        "active_days",
        "coins",
        *[C.zero_if_null(F.col(f"_r{i}")).alias(name) for i, name in enumerate(REGIME_COLUMNS)],
    )


def wallet_partials(closed: DataFrame) -> DataFrame:
    """Mergeable sums per (wallet, date, coin), map-side combined. Partials of
    separate inputs (for example micro-batches) can be unioned and finished by
    ``profile_from_partials``."""
    return wallet_closes(closed).groupBy("account", "date", "coin").agg(*[c.alias(n) for n, c in _sums().items()])


def profile_from_partials(fine: DataFrame) -> DataFrame:
    """One row per wallet from any union of partials."""
    summed = fine.groupBy("account").agg(
        *[F.sum(n).alias(n) for n in _sums()],
        F.count_distinct("date").alias("active_days"),
        F.count_distinct("coin").alias("coins"),
    )
    return _profile(summed)


def wallet_profile(closed: DataFrame) -> DataFrame:
    """One row per wallet, from one aggregation with one shuffle. Days and coins
    are gathered as sets, which the length of the history and the coin list bound."""
    summed = wallet_closes(closed).groupBy("account").agg(
        *[c.alias(n) for n, c in _sums().items()],
        F.size(F.collect_set("date")).cast("long").alias("active_days"),
        F.size(F.collect_set("coin")).cast("long").alias("coins"),
    )
    return _profile(summed)


def wallet_metrics_from_partials(fine: DataFrame) -> DataFrame:
    return profile_from_partials(fine).select(*WALLET_METRIC_COLUMNS)


def wallet_metrics(closed: DataFrame) -> DataFrame:
    """Per wallet over its closes: total, count, win rate, mean PnL, volume,
    mean return, short share, distinct active days and coins."""
    return wallet_profile(closed).select(*WALLET_METRIC_COLUMNS)


def wallet_regime_pnl(closed: DataFrame) -> DataFrame:
    """Wallet-by-regime PnL grid over the five known regimes, empty cells 0.
    Closes of any other class count in no column but still give a row."""
    return wallet_closes(closed).groupBy("account").agg(*_regime_sums())


def wallet_regime_profile(closed: DataFrame) -> DataFrame:
    """The wallet profile with its five regime PnL columns, from one pass."""
    return wallet_profile(closed).select(*WALLET_METRIC_COLUMNS, *REGIME_COLUMNS)


def _bucket(names: list[str]):
    cols = [REGIME_COLUMNS[REGIMES.index(r)] for r in names]
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total


def with_antifragility(profile: DataFrame) -> DataFrame:
    """Add fear and greed bucket PnL and the score (fear - greed) / total,
    null when the total is 0. The total includes Neutral and unknown classes,
    so the score is unbounded and flips sign for losing wallets."""
    out = profile.withColumn("fear_bucket_pnl", _bucket(FEAR_REGIMES)).withColumn(
        "greed_bucket_pnl", _bucket(GREED_REGIMES)
    )
    return out.withColumn(
        "antifragility_score",
        F.try_divide(
            F.col("fear_bucket_pnl") - F.col("greed_bucket_pnl"),
            F.when(F.col("total_pnl") != F.lit(0.0), F.col("total_pnl")),
        ),
    )


def antifragility_score(profile: DataFrame) -> DataFrame:
    return with_antifragility(profile).select(
        "account", "total_pnl", "fear_bucket_pnl", "greed_bucket_pnl", "antifragility_score"
    )


def top_antifragile_wallets(scored: DataFrame, limit: int = 5) -> DataFrame:
    """The ``limit`` profitable wallets with the highest score (ties by
    account), figures rounded to 4 places after ranking. Needs the columns of
    ``with_antifragility`` and ``short_share``; a top-k, planned as a bounded
    sort per task rather than a global sort."""
    top = (
        scored.where(F.col("total_pnl") > F.lit(0.0))
        .orderBy(F.desc_nulls_last("antifragility_score"), F.asc("account"))
        .limit(limit)
    )
    w = Window.orderBy(F.desc_nulls_last("antifragility_score"), F.asc("account"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "account",
        *[
            C.round_half_even(F.col(c)).alias(c)
            for c in ("total_pnl", "fear_bucket_pnl", "greed_bucket_pnl", "antifragility_score", "short_share")
        ],
    )


def wallet_regime_side(closed: DataFrame) -> DataFrame:
    """Per wallet, class and exposure side: the regime performance measures."""
    return wallet_closes(closed).groupBy("account", "classification", "exposure_side").agg(
        *performance_aggs(traders=False)
    )


def wallet_daily_pnl(closed: DataFrame) -> DataFrame:
    """Per wallet, date and class: PnL, closes and volume, with the wallet's
    running total over all its rows up to and including that date.

    The running total is a window partitioned by wallet over the wallet's
    *days*, not its fills, so even the largest wallet's partition is bounded
    by the length of the history."""
    daily = wallet_closes(closed).groupBy("account", "date", "classification").agg(
        C.zero_if_null(F.sum("closed_pnl")).alias("total_pnl"),
        F.count(F.lit(1)).alias("close_trades"),
        C.zero_if_null(F.sum("abs_notional")).alias("volume"),
    )
    w = Window.partitionBy("account").orderBy(F.unix_date("date")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    return daily.withColumn("cumulative_pnl", F.sum("total_pnl").over(w))


def top_wallets_by_regime(closed: DataFrame, limit: int = 10) -> DataFrame:
    """Per class, the ``limit`` wallets with the largest PnL there (ties by
    account). The ranking window runs over (class, wallet) totals, so each
    class partition holds at most one row per wallet."""
    per = wallet_closes(closed).groupBy("classification", "account").agg(
        C.zero_if_null(F.sum("closed_pnl")).alias("total_pnl"),
        F.count(F.lit(1)).alias("close_trades"),
    )
    w = Window.partitionBy("classification").orderBy(F.desc("total_pnl"), F.asc("account"))
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= limit)
        .select("classification", "rank", "account", "total_pnl", "close_trades")
    )


def approx_wallet_pnl_quantiles(wallets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deciles of wallet total PnL from a mergeable quantile sketch (rank
    error at most ``1 / accuracy`` of the wallet count), with the exact count."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = wallets.agg(
        F.count(F.lit(1)).alias("wallets"),
        F.percentile_approx("total_pnl", F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v"),
    )
    i = F.col("_i")
    return agg.select("wallets", "_v", F.explode(F.sequence(F.lit(1), F.lit(len(qs)))).alias("_i")).select(
        (i / F.lit(10.0)).alias("q"), "wallets", F.element_at("_v", i).alias("value")
    )
