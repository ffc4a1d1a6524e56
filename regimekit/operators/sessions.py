"""Bursts of trading: fills of a wallet with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.functions import columns as C
from regimekit.operators.drawdown import utc_time
from regimekit.operators.positions import latest_class


def trading_sessions(fills: DataFrame, index: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per account and session, from typed fills without repeats.

    A session ends where the next fill comes more than ``pause_minutes`` later. Its
    class is that of its first fill's trade date, null if the index has none. Sessions
    are found within each day and joined where they go on past midnight, so a wallet
    with a large share of all fills is spread over as many tasks as it has days.
    """
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    pnl = C.clean_double(F.col("closed_pnl"))
    rows = fills.where("account is not null").select(
        "account", utc_time(F.col("timestamp_ms")).alias("at"), F.floor(F.col("timestamp_ms") / 86_400_000).alias("day"),
        pnl.alias("pnl"), C.is_close(pnl).alias("is_close"), C.clean_double(F.abs("size_usd")).alias("volume"), "trade_id", "trade_date",
    )
    parts = rows.groupBy("account", "day", F.session_window("at", f"{pause_minutes} minutes").alias("window")).agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count("*").alias("fills"), F.count_if("is_close").alias("closes"),
        F.sum("volume").alias("volume"), F.sum("pnl").alias("pnl"), F.min(F.struct("at", "trade_id", "trade_date")).alias("first"),
    )
    by_time = Window.partitionBy("account").orderBy("started_at")
    fresh = F.coalesce(F.col("started_at") > F.lag("ended_at").over(by_time) + pause, F.lit(True))
    numbered = parts.withColumn("fresh", fresh.cast("int")).withColumn("session", F.sum("fresh").over(by_time))
    sessions = numbered.groupBy("account", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("fills").alias("fills"), F.sum("closes").alias("closes"),
        C.zero_if_null(F.sum("volume")).alias("volume"), C.zero_if_null(F.sum("pnl")).alias("pnl"), F.min("first")["trade_date"].alias("trade_date"),
    )
    return sessions.join(latest_class(index), "trade_date", "left").select(
        "account", "started_at", "ended_at", "classification", "fills", "closes", "volume", "pnl"
    )


def session_regime_summary(sessions: DataFrame) -> DataFrame:
    """Per class: how many sessions and wallets, how long and busy sessions are, and
    what they earn. ``win_share`` is that of sessions with closes that earned."""
    seconds = F.unix_micros(F.col("ended_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))
    return sessions.where("classification is not null").groupBy("classification").agg(
        F.count("*").alias("sessions"), F.count_distinct("account").alias("wallets"), (F.avg(seconds) / 60e6).alias("avg_minutes"),
        F.avg("fills").alias("avg_fills"), F.avg("volume").alias("avg_volume"), F.avg("pnl").alias("avg_pnl"),
        F.avg(F.when(F.col("closes") > 0, (F.col("pnl") > 0).cast("double"))).alias("win_share"),
    )
