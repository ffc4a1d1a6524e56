"""Sentiment sources: the daily fear/greed index as a table or delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from regimekit.functions import columns as C
from regimekit.sources.tables import read_table, table_path

SENTIMENT_FIELDS = ["timestamp", "value", "classification", "date"]


def type_sentiment(raw: DataFrame, source: str = "sentiment") -> DataFrame:
    """Typed ``(date, value, classification)`` rows of the index.

    Rows without a date are dropped; other date text that is not
    ``yyyy-MM-dd`` fails with an error naming the source. The score is the
    trimmed text as a number, null when it is not one. The class is copied
    exactly, with empty text as null; it is never derived from the score.
    A repeated date stays repeated.
    """
    return (
        raw.where(C.non_empty(F.col("date")))
        .select(
            C.sentiment_date(F.col("date").cast("string"), source).alias("date"),
            C.score(F.col("value").cast("string")).alias("value"),
            C.empty_as_null(F.col("classification")).alias("classification"),
        )
    )


def load_fear_greed(spark: SparkSession, tables_dir: str, name: str = "fear_greed") -> DataFrame:
    """The typed sentiment table from ``<name>.parquet``."""
    raw = read_table(spark, tables_dir, name)
    return type_sentiment(raw, table_path(tables_dir, name))


def read_sentiment_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the index from headed text with the fields ``timestamp, value,
    classification, date``.

    Three layouts are accepted: fields separated by tabs, fields separated by
    commas, and packed lines, each a single double-quoted field that holds the
    tab-joined record. The header tells them apart. Empty parts read as null.
    An unreadable file or another layout fails with an error naming the path.
    """
    try:
        text = (
            spark.read.option("header", True)
            .option("sep", "\t")
            .option("inferSchema", False)
            .csv(path)
        )
        width = len(text.columns)
    except AnalysisException as exc:
        raise RuntimeError(f"cannot read sentiment from {path}: {exc}") from exc
    if width == 1 and "\t" not in text.columns[0]:
        text = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
    elif width == 1:
        parts = F.split(F.col(f"`{text.columns[0]}`"), "\t")
        text = text.select(
            *[
                C.empty_as_null(F.get(parts, i)).alias(name)
                for i, name in enumerate(SENTIMENT_FIELDS)
            ]
        )
    missing = [c for c in ("value", "classification", "date") if c not in text.columns]
    if missing:
        raise ValueError(f"sentiment file {path} lacks columns {missing}")
    return type_sentiment(text, path)


def published(raw: DataFrame, source: str = "sentiment") -> DataFrame:
    """(date, timestamp, classification) of every publication that has a date."""
    return raw.where(C.non_empty(F.col("date").cast("string"))).select(
        C.sentiment_date(F.col("date").cast("string"), source).alias("date"),
        F.col("timestamp").cast("bigint").alias("timestamp"),
        C.empty_as_null(F.col("classification")).alias("classification"),
    )


def upsert_sentiment(base_raw: DataFrame, updates_raw: DataFrame) -> DataFrame:
    """Merge later publications of the index into the sentiment table.

    All rows with a date compete per date and the row with the largest
    publication ``timestamp`` wins, so revised dates are updated in place,
    new dates are inserted, and re-applying the same updates changes
    nothing. Returns one row per date: ``date, value, classification,
    timestamp``. The table holds one row per calendar day, so the per-date
    window is small; the whole merge is one shuffle by date.
    """
    both = base_raw.select(*SENTIMENT_FIELDS).unionByName(
        updates_raw.select(*SENTIMENT_FIELDS)
    )
    typed = both.where(C.non_empty(F.col("date"))).select(
        C.sentiment_date(F.col("date").cast("string"), "sentiment updates").alias("date"),
        F.col("timestamp").cast("bigint").alias("timestamp"),
        F.col("value"),
        F.col("classification"),
    )
    latest = typed.groupBy("date").agg(
        F.max_by(
            F.struct("value", "classification", "timestamp"), F.col("timestamp")
        ).alias("w")
    )
    return latest.select(
        "date",
        C.score(F.col("w.value").cast("string")).alias("value"),
        C.empty_as_null(F.col("w.classification")).alias("classification"),
        F.col("w.timestamp").alias("timestamp"),
    )


def upsert_fear_greed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``fear_greed`` with the later publications of ``fear_greed_updates`` merged in."""
    base = read_table(spark, tables_dir, "fear_greed")
    updates = read_table(spark, tables_dir, "fear_greed_updates")
    return upsert_sentiment(base, updates)


def upserted_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged index as typed ``(date, value, classification)`` rows."""
    return upsert_fear_greed(spark, tables_dir).select("date", "value", "classification")


__all__ = [
    "type_sentiment",
    "load_fear_greed",
    "read_sentiment_text",
    "published",
    "upsert_sentiment",
    "upsert_fear_greed",
    "upserted_sentiment",
]
