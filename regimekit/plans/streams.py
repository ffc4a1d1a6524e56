"""Streaming jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

Each job streams ``fills.parquet`` (all of it that is available now) into a work
folder and returns the current result. Called again with the same ``work``
folder, it resumes where the last call stopped and takes in only what is new.
Without one it starts afresh in the shared work area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimekit.plans import inputs
from regimekit.sources.fills import raw_fills
from regimekit.sources.sentiment import published
from regimekit.sources.tables import read_table, shared_work_dir, table_path
from regimekit.streaming import fills as S
from regimekit.streaming import positions as P
from regimekit.streaming import refresh as R


#: Export files of one micro-batch.
FILES = 1000


def _work(spark: SparkSession, name: str, work: str | None) -> tuple[str, str]:
    base = work.rstrip("/") if work else shared_work_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_fills_ingest(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Stream the export into the typed, deduplicated fill table."""
    table, ck = _work(spark, "fill-ingest", work)
    return S.ingest_fills(spark, table_path(tables_dir, "fills"), table, ck, FILES)


def stream_regime_summary(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Regime performance kept current as fills stream in."""
    table, ck = _work(spark, "regime-stream", work)
    sentiment = inputs.sentiment(spark, tables_dir)
    S.run_batches(
        S.fill_stream(spark, table_path(tables_dir, "fills"), FILES),
        lambda df, bid: S.update_regime_summary(df, sentiment, table, bid),
        ck,
    )
    return S.latest_regime_summary(spark, table)


def stream_daily_metrics(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Daily closing-trade metrics kept current; late fills update their own day."""
    table, ck = _work(spark, "daily-stream", work)
    sentiment = inputs.sentiment(spark, tables_dir)
    S.run_batches(
        S.fill_stream(spark, table_path(tables_dir, "fills"), FILES),
        lambda df, bid: S.daily_partials(df, sentiment, table, bid),
        ck,
    )
    return S.daily_metrics_from_partials(spark, table)


def stream_wallet_metrics(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The per-wallet profile kept current as fills stream in."""
    table, ck = _work(spark, "wallet-stream", work)
    sentiment = inputs.sentiment(spark, tables_dir)
    S.run_batches(
        S.fill_stream(spark, table_path(tables_dir, "fills"), FILES),
        lambda df, bid: S.wallet_partials(df, sentiment, table, bid),
        ck,
    )
    return S.wallet_metrics_from_partials(spark, table)


def stream_unmatched_fills(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Fills without a sentiment day, appended to an alert table as they arrive."""
    table, ck = _work(spark, "unmatched-stream", work)
    sentiment = inputs.sentiment(spark, tables_dir)
    stream = S.fill_stream(spark, table_path(tables_dir, "fills"), FILES)
    return S.alert_unmatched(spark, stream, sentiment, table, ck)


def stream_hourly_coin_volume(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Hourly volume and fill count per coin by event time."""
    table, ck = _work(spark, "hourly-stream", work)
    S.run_batches(
        S.fill_stream(spark, table_path(tables_dir, "fills"), FILES),
        lambda df, bid: S.hourly_partials(df, table, bid),
        ck,
    )
    return S.hourly_volume_from_partials(spark, table)


def incremental_fills_load(
    spark: SparkSession, tables_dir: str, batch_days: int = 90, work: str | None = None
) -> DataFrame:
    """Load fills batch by batch in arrival order into a deduplicated table
    that survives stops and restarts."""
    base = work.rstrip("/") if work else shared_work_dir(spark, "fill-load")
    return S.incremental_load(spark, raw_fills(spark, tables_dir), f"{base}/table", f"{base}/progress", batch_days)


def daily_results_refresh(
    spark: SparkSession, tables_dir: str, cutoff: str = "2025-07-01", work: str | None = None
) -> DataFrame:
    """Bring stored daily results up to date and report the days restated.

    In a new work folder, the results as of ``cutoff`` are stored first, from
    fills that had arrived and the index as published. Then later fills and index
    revisions are taken in. A rerun in the same folder restates nothing.
    """
    work = work or shared_work_dir(spark, "daily-results")
    fills = raw_fills(spark, tables_dir)
    index, updates = (published(read_table(spark, tables_dir, name)) for name in ("fear_greed", "fear_greed_updates"))
    early = F.coalesce(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    if not R.finished(spark, work):
        R.refresh(fills.where(early), index, work)
    return R.refresh(fills.where(~early), index.unionByName(updates), work)


def stream_open_positions(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Every wallet's open position per coin, kept current as fills stream in."""
    table, ck = _work(spark, "open-positions", work)
    P.update_open_positions(spark, table_path(tables_dir, "fills"), table, ck, FILES)
    return P.open_positions(spark, table)
