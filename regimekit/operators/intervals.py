"""How sure the median PnL and the win rate of each regime are.

One wallet's trades resemble each other, so wallets count as independent and trades
don't. The spread of the wallets' shares gives the standard error of the share of
trades below the median; the values at the ranks that far from the middle bound it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimekit.functions.stats import exact_median, exact_quantiles
from regimekit.sources.tables import materialize


def _share_error(part: Column, size: Column, share: Column) -> Column:
    """Standard error of ``share`` = sum(part) / sum(size) over independent rows; null
    for a single row."""
    rows = F.count_if(size > 0)
    return F.sqrt(F.sum(F.pow(part - size * share, 2)) * F.try_divide(rows, rows - 1)) / F.sum(size)


def regime_median_intervals(closed: DataFrame, z: float = 1.96) -> DataFrame:
    """Per class: closes, wallets, and median PnL and win rate with the bounds that lie
    ``z`` standard errors away.

    Medians are exact and bounds are values that occur. Null accounts count as one
    wallet. A class with one wallet has no bounds, one without any PnL no median.
    """
    trades = materialize(closed.select("classification", "account", "closed_pnl", "is_win"), "trades")
    medians = materialize(exact_median(trades, ["classification"], "closed_pnl", "median_pnl"), "medians")
    pnl, median = F.col("closed_pnl"), F.col("median_pnl")
    below = F.when(pnl < median, 1.0).when(pnl == median, 0.5).otherwise(0.0)
    wallets = materialize(
        trades.join(medians, "classification").groupBy("classification", "account").agg(
            F.count("*").alias("n"), F.count_if("is_win").alias("wins"), F.count(pnl).alias("values"), F.sum(below).alias("below")
        ),
        "wallets",
    )
    totals = wallets.groupBy("classification").agg(
        F.sum("n").alias("close_trades"), F.count("*").alias("wallets"),
        (F.sum("wins") / F.sum("n")).alias("win_rate"), F.try_divide(F.sum("below"), F.sum("values")).alias("share"),
    )
    errors = wallets.join(totals.select("classification", "win_rate", "share"), "classification").groupBy("classification").agg(
        (z * _share_error(F.col("wins"), F.col("n"), F.col("win_rate"))).alias("win_error"),
        (z * F.when(F.sum("values") > 0, _share_error(F.col("below"), F.col("values"), F.col("share")))).alias("error"),
    )
    errors = materialize(errors, "errors")
    low, high = (F.least(F.greatest(0.5 + sign * F.col("error"), F.lit(0.0)), F.lit(1.0)) for sign in (-1, 1))
    ends = errors.where("error is not null").select("classification", low.alias("median_low"), high.alias("median_high"))
    bounds = exact_quantiles(trades, ["classification"], "closed_pnl", ends, ["median_low", "median_high"])
    rate, error = F.col("win_rate"), F.col("win_error")
    known = F.col("win_error").isNotNull()
    return totals.join(medians, "classification").join(errors, "classification").join(bounds, "classification", "left").select(
        "classification", "close_trades", "wallets", "median_pnl", "median_low", "median_high", "win_rate",
        F.when(known, F.greatest(rate - error, F.lit(0.0))).alias("win_rate_low"),
        F.when(known, F.least(rate + error, F.lit(1.0))).alias("win_rate_high"),
    )
