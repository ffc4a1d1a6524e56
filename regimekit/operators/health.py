"""Input health figures for the report: row counts, matches and coverage.

The regime join is a per-date lookup, so every matched or unmatched count
here is computed from per-date fill counts joined to per-date sentiment
counts. The fill table is aggregated once by trade date (map-side
combined); no fill row is ever joined or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.functions import columns as C


def sentiment_per_date(sentiment: DataFrame) -> DataFrame:
    """Per dated sentiment date: ``_rows`` (dated rows of that date) and
    ``_classified`` (rows with a non-empty class)."""
    return (
        sentiment.where(F.col("date").isNotNull())
        .groupBy(F.col("date").alias("trade_date"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(C.non_empty(F.col("classification"))).alias("_classified"),
        )
    )


def fills_per_date(fills: DataFrame) -> DataFrame:
    """Per trade date (null date included): fills and closing fills."""
    return fills.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(C.is_close(F.col("closed_pnl"))).alias("_closes"),
    )


def _joined_counts(fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    per_date = fills_per_date(fills)
    return per_date.join(sentiment_per_date(sentiment), "trade_date", "left")


def _match_counts(fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    """One row of the date-driven counts of ``data_health``."""
    joined = _joined_counts(fills, sentiment)
    dated = F.col("trade_date").isNotNull()
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("trade_rows"),
        F.coalesce(
            F.sum(F.when(dated, F.col("_n") * F.coalesce(F.col("_rows"), F.lit(1)))), F.lit(0)
        )
        .cast("bigint")
        .alias("matched_trade_rows"),
        F.coalesce(
            F.sum(F.when(~dated | ~F.coalesce(F.col("_classified") > 0, F.lit(False)), F.col("_n"))),
            F.lit(0),
        )
        .cast("bigint")
        .alias("unmatched_trade_rows"),
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
    )


def data_health(fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    """One row: fill rows, distinct sentiment days, the report's matched-row
    figure, unmatched fills, distinct wallets and coins, and the trade date
    range over all fills.

    ``matched_trade_rows`` counts rows of a left join of fills to the dated
    sentiment rows whose fill has a trade date (unmatched fills count once, a
    doubled date twice); ``unmatched_trade_rows`` counts fills the regime join
    drops. Distinct wallets and coins are separate column-pruned aggregations,
    so no ``Expand`` multiplies the fill rows.
    """
    counts = _match_counts(fills, sentiment)
    days = sentiment.where(F.col("date").isNotNull()).select("date").distinct().agg(
        F.count(F.lit(1)).alias("sentiment_days")
    )
    wallets = fills.where(F.col("account").isNotNull()).select("account").distinct().agg(
        F.count(F.lit(1)).alias("wallets")
    )
    coins = fills.where(F.col("coin").isNotNull()).select("coin").distinct().agg(
        F.count(F.lit(1)).alias("coins")
    )
    return counts.crossJoin(days).crossJoin(wallets).crossJoin(coins).select(
        "trade_rows",
        "sentiment_days",
        "matched_trade_rows",
        "unmatched_trade_rows",
        "wallets",
        "coins",
        "first_trade_date",
        "last_trade_date",
    )


def row_funnel(fills: DataFrame, sentiment_raw: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Row counts through preparation: fills, all sentiment rows, fills
    matched to a regime (a doubled classified date counts its fills twice)
    and closing trades, from per-date counts."""
    joined = _joined_counts(fills, sentiment)
    k = F.coalesce(F.col("_classified"), F.lit(0))
    counts = joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("trade_rows"),
        F.coalesce(F.sum(F.col("_n") * k), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.coalesce(F.sum(F.col("_closes") * k), F.lit(0)).cast("bigint").alias("closing_rows"),
    )
    raw_rows = sentiment_raw.agg(F.count(F.lit(1)).alias("sentiment_rows"))
    return counts.crossJoin(raw_rows).select("trade_rows", "sentiment_rows", "matched_rows", "closing_rows")


def unmatched_trade_rows(fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    """One row: fills the regime join drops (no trade date, or no classified
    sentiment row of that date), from per-date counts."""
    return _match_counts(fills, sentiment).select("unmatched_trade_rows")


def matched_trade_rows(fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    """One row: the report's matched-row figure (see ``data_health``)."""
    return _match_counts(fills, sentiment).select("matched_trade_rows")
