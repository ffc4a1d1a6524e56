"""Input preparation jobs over a folder of tables: loading, typing, merging
index revisions, deduplication and enrichment of fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimekit.operators import enrich as E
from regimekit.operators import health as H
from regimekit.operators import quality as Q
from regimekit.plans import inputs
from regimekit.sources import sentiment as S
from regimekit.sources.fills import raw_fills
from regimekit.sources.tables import next_version, read_table, shared_work_dir, store


def load_fills(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the typed fill table with its IST trade date to ``out``, a new
    folder, and return the written rows."""
    return store(inputs.fills(spark, tables_dir), out or shared_work_dir(spark, "fills"))


def load_fear_greed(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the typed sentiment index (date, score and class) to ``out``, a new
    folder, and return the written rows."""
    return store(inputs.sentiment(spark, tables_dir), out or shared_work_dir(spark, "fear-greed"))


def upsert_fear_greed(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge later publications into the sentiment table, one row per date.

    ``table`` keeps one folder per version, so readers never see half a merge.
    The first run starts from the published index, later ones from the last
    version; merging the same publications again changes nothing.
    """
    table = table or shared_work_dir(spark, "fear-greed")
    version = next_version(spark, table)
    if version:
        last = spark.read.parquet(f"{table}/version={version - 1}")
        base = last.select("timestamp", *(F.col(c).cast("string") for c in ("value", "classification", "date")))
        merged = S.upsert_sentiment(base, read_table(spark, tables_dir, "fear_greed_updates"))
    else:
        merged = S.upsert_fear_greed(spark, tables_dir)
    return store(merged, f"{table}/version={version}")


def dedupe_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct fill, keeping its first arrival."""
    return Q.dedupe_fills(raw_fills(spark, tables_dir))


def enrich_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matched fill with its regime, exposure side and return measures."""
    return inputs.enriched(spark, tables_dir)


def closing_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched fills that realized a profit or loss."""
    return inputs.closed(spark, tables_dir)


def trade_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fill's calendar date from its IST wall-clock time text."""
    return inputs.fills(spark, tables_dir).select("trade_id", "timestamp_ist", "trade_date")


def exposure_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fill's Long or Short exposure from its direction and side."""
    fills = inputs.fills(spark, tables_dir)
    return E.with_measures(fills).select("trade_id", "direction", "side", "exposure_side")


def trade_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fill's absolute notional, close and win flags and return on notional."""
    fills = inputs.fills(spark, tables_dir)
    return E.with_measures(fills).select(
        "trade_id", "size_usd", "closed_pnl", "abs_notional", "is_close", "is_win", "roi_trade"
    )


def attach_regime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills joined to the classified sentiment row of their trade date."""
    joined = E.attach_regime(inputs.fills(spark, tables_dir), inputs.sentiment(spark, tables_dir))
    return joined.select("trade_id", "account", "date", "classification", "value")


def unmatched_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many fills the regime join drops."""
    return H.unmatched_trade_rows(inputs.fills(spark, tables_dir), inputs.sentiment(spark, tables_dir))


def matched_trade_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's matched-row figure over the left join of fills to sentiment days."""
    return H.matched_trade_rows(inputs.fills(spark, tables_dir), inputs.sentiment(spark, tables_dir))
