"""Regime jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimekit.operators import edges as X
from regimekit.operators import effects, intervals, sessions, timing
from regimekit.operators import enrich as E
from regimekit.operators import regimes as R
from regimekit.plans import inputs
from regimekit.plans.wallets import trading_sessions
from regimekit.sources.sentiment import published, upserted_sentiment
from regimekit.sources.tables import read_table


def regime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performance of closing trades per sentiment regime."""
    return R.regime_summary(inputs.closed(spark, tables_dir))


def side_regime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performance of closing trades per regime and exposure side."""
    return R.side_regime_summary(inputs.closed(spark, tables_dir))


def edge_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-regime grid of mean return per close for long and short exposure."""
    side = R.side_regime_summary(inputs.closed(spark, tables_dir))
    return R.edge_matrix(side, inputs.regimes(spark, tables_dir))


def side_contrast(spark: SparkSession, tables_dir: str, regime: str = "Extreme Greed") -> DataFrame:
    """Short against long total PnL and mean return inside one regime."""
    return R.side_contrast(R.side_regime_summary(inputs.closed(spark, tables_dir)), regime)


def regime_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regimes ranked by mean PnL per closing trade."""
    return R.regime_ranking(R.regime_performance(inputs.closed(spark, tables_dir)))


def regime_highlights(spark: SparkSession, tables_dir: str, named_regime: str = "Fear") -> DataFrame:
    """Best regime per close, largest regime by total, and one named regime's total."""
    return R.regime_highlights(R.regime_performance(inputs.closed(spark, tables_dir)), named_regime)


def bucket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performance per fear, neutral and greed bucket."""
    return R.bucket_summary(inputs.closed(spark, tables_dir), inputs.regimes(spark, tables_dir))


def monthly_regime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regime performance per calendar month."""
    return R.monthly_regime_summary(inputs.closed(spark, tables_dir))


def coin_regime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performance per coin and regime."""
    return R.coin_regime_summary(inputs.closed(spark, tables_dir))


def approx_regime_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median PnL per close in each regime."""
    return R.approx_regime_median(inputs.closed(spark, tables_dir))


def approx_traders_by_regime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct traders per regime."""
    return R.approx_traders_by_regime(inputs.closed(spark, tables_dir))


def approx_coin_traders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct wallets per coin over all fills."""
    return R.approx_coin_traders(inputs.fills(spark, tables_dir))


def sample_closing_trades(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible sample of closing trades, in proportion per regime."""
    return R.sample_closing_trades(inputs.closed(spark, tables_dir), fraction, seed)


def regime_summary_with_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regime performance after merging later publications of the index."""
    fills = inputs.fills(spark, tables_dir)
    sentiment = upserted_sentiment(spark, tables_dir)
    return R.regime_summary(E.closing_trades(E.enrich_fills(fills, sentiment)))


def fee_adjusted_regime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regime performance of closing trades before and after fees."""
    fills = inputs.fills(spark, tables_dir)
    tagged = E.with_measures(E.attach_regime(fills, inputs.sentiment(spark, tables_dir)))
    return R.fee_adjusted_regime_summary(E.closing_trades(tagged))


def top_wallet_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per regime, how much of the closes and PnL the most active wallet holds."""
    return R.top_wallet_share(inputs.closed(spark, tables_dir))


def regime_edge_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the gap in mean return between two regimes exceeds chance."""
    return X.regime_edge_significance(inputs.closed(spark, tables_dir))


def regime_known_at_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results by the class that the index had published by the time of each trade."""
    said = published(read_table(spark, tables_dir, "fear_greed")).union(published(read_table(spark, tables_dir, "fear_greed_updates")))
    return timing.regime_known_at_trade(inputs.fills(spark, tables_dir), said, inputs.closed(spark, tables_dir))


def regime_forward_returns(spark: SparkSession, tables_dir: str, days: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """How coin prices moved in the days after each regime or change of regime."""
    return timing.regime_forward_returns(inputs.fills(spark, tables_dir), published(read_table(spark, tables_dir, "fear_greed")), days)


def regime_effect_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each regime's edge in return with differences between wallets and coins removed."""
    return effects.regime_effect_adjusted(inputs.closed(spark, tables_dir))


def regime_median_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How sure each regime's median PnL and win rate are, with wallets as independent."""
    return intervals.regime_median_intervals(inputs.closed(spark, tables_dir))


def session_regime_summary(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """How long, busy and profitable bursts of trading are in each regime."""
    return sessions.session_regime_summary(trading_sessions(spark, tables_dir, pause_minutes))
