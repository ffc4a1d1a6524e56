"""Wallet jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimekit.operators import changes, drawdown, forecasts, rings, sessions, timing
from regimekit.operators import edges as X
from regimekit.operators import positions as P
from regimekit.operators import wallets as W
from regimekit.operators.quality import dedupe_fills
from regimekit.plans import inputs
from regimekit.sources.fills import raw_fills, type_fills
from regimekit.sources.sentiment import published
from regimekit.sources.tables import read_table, shared_work_dir, store


def scored_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet profile with regime PnL and the antifragility columns."""
    return W.with_antifragility(W.wallet_regime_profile(inputs.closed(spark, tables_dir)))


def wallet_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-wallet profile over its closing trades."""
    return W.wallet_metrics(inputs.closed(spark, tables_dir))


def wallet_regime_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet-by-regime grid of realized PnL over the five known regimes."""
    return W.wallet_regime_pnl(inputs.closed(spark, tables_dir))


def wallet_regime_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet profile with its PnL in each of the five regimes."""
    return W.wallet_regime_profile(inputs.closed(spark, tables_dir))


def antifragility_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet, fear PnL minus greed PnL relative to its total PnL."""
    return W.antifragility_score(W.wallet_regime_profile(inputs.closed(spark, tables_dir)))


def top_antifragile_wallets(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    """The profitable wallets with the highest antifragility score."""
    return W.top_antifragile_wallets(scored_profile(spark, tables_dir), limit)


def wallet_regime_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet, regime and exposure side: closes, PnL, win rate and mean return."""
    return W.wallet_regime_side(inputs.closed(spark, tables_dir))


def wallet_daily_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily PnL per wallet and regime with the wallet's running total."""
    return W.wallet_daily_pnl(inputs.closed(spark, tables_dir))


def top_wallets_by_regime(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The wallets with the largest realized PnL within each regime."""
    return W.top_wallets_by_regime(inputs.closed(spark, tables_dir), limit)


def approx_wallet_pnl_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based deciles of wallet total PnL."""
    return W.approx_wallet_pnl_quantiles(W.wallet_metrics(inputs.closed(spark, tables_dir)))


def wallet_regime_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each wallet's results differ between regimes."""
    return X.wallet_regime_consistency(inputs.closed(spark, tables_dir))


def counterparty_fill_pairs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Which wallets trade against each other in each regime. The matched fill
    pairs are written to ``out``, a new folder."""
    fills = type_fills(dedupe_fills(raw_fills(spark, tables_dir)))
    pairs = store(X.fill_pairs(fills), out or shared_work_dir(spark, "fill-pairs"))
    return X.counterparty_fill_pairs(pairs, inputs.sentiment(spark, tables_dir))


def antifragile_walk_forward(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    """Month by month, the results of the wallets most antifragile until then
    beside those of all others."""
    return X.antifragile_walk_forward(inputs.closed(spark, tables_dir), limit)


def entry_exit_regime_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realized PnL by the regimes in which positions were entered and closed."""
    fills = type_fills(dedupe_fills(raw_fills(spark, tables_dir)))
    return P.entry_exit_regime_pnl(fills, published(read_table(spark, tables_dir, "fear_greed")))


def wallet_max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deepest fall of each wallet's running PnL, and when it was made good."""
    return drawdown.wallet_max_drawdown(dedupe_fills(raw_fills(spark, tables_dir)))


def wallet_lead_lag(spark: SparkSession, tables_dir: str, window_ms: int = 300_000) -> DataFrame:
    """Which wallets regularly trade a coin shortly after another wallet."""
    return timing.wallet_lead_lag(raw_fills(spark, tables_dir), window_ms)


def copy_trading_backtest(spark: SparkSession, tables_dir: str, delay_ms: int = 60_000) -> DataFrame:
    """What copying each wallet's round trips a little later would have earned."""
    return P.copy_trading_backtest(type_fills(dedupe_fills(raw_fills(spark, tables_dir))), delay_ms)


def next_month_wallet_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each wallet is to earn in the coming month, and whether it did."""
    return forecasts.next_month_wallet_forecast(inputs.closed(spark, tables_dir))


def trading_sessions(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Each wallet's bursts of trading, with the regime they began in and their results."""
    fills = type_fills(dedupe_fills(raw_fills(spark, tables_dir)))
    return sessions.trading_sessions(fills, published(read_table(spark, tables_dir, "fear_greed")), pause_minutes)


def circular_trading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rings of three wallets that all trade with each other, and what can have gone round."""
    return rings.circular_trading(X.fill_pairs(type_fills(dedupe_fills(raw_fills(spark, tables_dir)))))


def wallet_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which wallets changed their way of trading, and how."""
    return changes.wallet_change_points(inputs.closed(spark, tables_dir))
