"""Data-quality and input-health jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimekit.operators import health as H
from regimekit.operators import quality as Q
from regimekit.plans import inputs
from regimekit.sources.fills import raw_fills
from regimekit.sources.tables import read_table, shared_work_dir, store


def data_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input health figures over all fills, matched or not."""
    return H.data_health(inputs.fills(spark, tables_dir), inputs.sentiment(spark, tables_dir))


def row_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts through preparation: inputs, matched fills and closing trades."""
    return H.row_funnel(
        inputs.fills(spark, tables_dir),
        read_table(spark, tables_dir, "fear_greed"),
        inputs.sentiment(spark, tables_dir),
    )


def quarantine_bad_fills(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the fills that the analysis cannot use, each with its reasons, to
    ``out/quarantined`` and all others to ``out/clean``; return the former."""
    out = out or shared_work_dir(spark, "fills")
    bad, clean = Q.quarantine_split(raw_fills(spark, tables_dir))
    store(clean, f"{out}/clean")
    return store(bad.select(*Q.QUARANTINE_COLUMNS), f"{out}/quarantined")


def fill_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills failing each data-quality check."""
    return Q.fill_quality_report(
        raw_fills(spark, tables_dir), inputs.fills(spark, tables_dir), inputs.sentiment(spark, tables_dir)
    )


def direction_side_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every direction and side text pair, its counts and the exposure it maps to."""
    return Q.direction_side_audit(inputs.fills(spark, tables_dir))


def late_fill_report(spark: SparkSession, tables_dir: str, lateness_seconds: float = 3600.0) -> DataFrame:
    """Per arrival day, fills and late fills with the worst delay."""
    return Q.late_fill_report(raw_fills(spark, tables_dir), lateness_seconds)


def missing_sentiment_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade dates with fills but no usable sentiment row."""
    return Q.missing_sentiment_days(inputs.fills(spark, tables_dir), inputs.sentiment(spark, tables_dir))
