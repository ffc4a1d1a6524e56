"""Transition jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimekit.operators import transitions as T
from regimekit.plans import inputs
from regimekit.sources.tables import shared_work_dir, store


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.daily_metrics(inputs.closed(spark, tables_dir), inputs.sentiment(spark, tables_dir))


def daily_metrics(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write one row per day with a close, with its regime and the change from
    the previous such day, to ``out``, a new folder; return the written rows."""
    return store(_daily(spark, tables_dir), out or shared_work_dir(spark, "daily-metrics"))


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's closing-trade PnL beside that day's sentiment class and score."""
    return T.daily_sentiment(inputs.closed(spark, tables_dir), inputs.sentiment(spark, tables_dir))


def regime_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous regime and transition label for each day with a close."""
    return T.regime_transitions(_daily(spark, tables_dir))


def transition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days, mean daily PnL and mean daily return per transition label."""
    return T.transition_summary(_daily(spark, tables_dir))


def best_transition(spark: SparkSession, tables_dir: str, min_days: int = 2) -> DataFrame:
    """The best transition by mean daily PnL among those seen on ``min_days`` days or more."""
    return T.best_transition(T.transition_summary(_daily(spark, tables_dir)), min_days)


def top_transitions(spark: SparkSession, tables_dir: str, min_days: int = 2, limit: int = 10) -> DataFrame:
    """The best transitions by mean daily PnL, ranked and rounded for display."""
    return T.top_transitions(T.transition_summary(_daily(spark, tables_dir)), min_days, limit)


def sentiment_pnl_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of daily PnL on the day's sentiment score."""
    return T.sentiment_pnl_trend(_daily(spark, tables_dir))


def trend_line(spark: SparkSession, tables_dir: str, points: int = 100) -> DataFrame:
    """The fitted sentiment-PnL line at evenly spaced scores; the scatter chart's line."""
    return T.trend_line(_daily(spark, tables_dir), points)


def rolling_daily_pnl(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Trailing seven-calendar-day PnL and closes for each day with a close."""
    return T.rolling_daily_pnl(inputs.closed(spark, tables_dir), days)


def regime_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive published days in one regime, with the PnL realized in each."""
    return T.regime_streaks(inputs.closed(spark, tables_dir), inputs.sentiment(spark, tables_dir))


def sentiment_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the published regime moves between classes from one published day to the next."""
    return T.sentiment_transition_matrix(inputs.sentiment(spark, tables_dir))
