"""The prepared inputs every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimekit.operators.enrich import closing_trades, enrich_fills
from regimekit.sources.fills import load_fills
from regimekit.sources.sentiment import load_fear_greed
from regimekit.sources.tables import read_table


def fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_fills(spark, tables_dir)


def sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_fear_greed(spark, tables_dir)


def regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "regimes")


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_fills(fills(spark, tables_dir), sentiment(spark, tables_dir))


def closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing trades: matched fills with non-zero (or missing) realized PnL."""
    return closing_trades(enriched(spark, tables_dir))
