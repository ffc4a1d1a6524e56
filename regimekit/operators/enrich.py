"""Tag fills with their day's regime, exposure side and return measures.

The sentiment index has one row per published day, so it is the small side
of every join here. No broadcast hint is forced: the planner broadcasts it
because its measured size is far below ``spark.sql.autoBroadcastJoinThreshold``
(re-checked on the real size at run time by adaptive execution), so the fill
table is never shuffled for the regime join; an index that outgrew the
threshold would fall back to a shuffled join on the date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.functions import columns as C
from regimekit.schema import ENRICHED_COLUMNS


def classified_days(sentiment: DataFrame) -> DataFrame:
    """Sentiment rows that can tag a fill: a date and a non-empty class."""
    return sentiment.where(F.col("date").isNotNull() & C.non_empty(F.col("classification"))).select(
        "date", "classification", "value"
    )


def with_measures(fills: DataFrame) -> DataFrame:
    """Add ``exposure_side``, ``abs_notional``, ``is_close``, ``is_win`` and
    ``roi_trade`` to typed fills (whose NaN PnL is already null)."""
    pnl = F.col("closed_pnl")
    return (
        fills.withColumn("exposure_side", C.exposure_side(F.col("direction"), F.col("side")))
        .withColumn("abs_notional", C.abs_notional(F.col("size_usd")))
        .withColumn("is_close", C.is_close(pnl))
        .withColumn("is_win", C.is_win(pnl))
        .withColumn("roi_trade", C.roi_trade(pnl, F.col("abs_notional")))
    )


def attach_regime(fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Inner-join typed fills to the classified sentiment rows of their trade date.

    A fill whose date is null, absent from the index, or present only with a
    null or empty class is dropped. A date present twice repeats its fills.
    The class is copied exactly. The result has the fill columns with
    ``trade_date`` renamed ``date``, plus ``classification`` and ``value``.
    """
    days = classified_days(sentiment)
    return fills.withColumnRenamed("trade_date", "date").join(days, "date", "inner")


def enrich_fills(fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Every matched fill with its regime, exposure side and return measures."""
    return with_measures(attach_regime(fills, sentiment)).select(*ENRICHED_COLUMNS)


def closing_trades(enriched: DataFrame) -> DataFrame:
    """Enriched fills that realized a profit or loss (``is_close``).

    Direction plays no part: a break-even close (PnL exactly 0) is left out
    and an opening fill with non-zero PnL is kept. Null PnL counts as a close.
    """
    return enriched.where(F.col("is_close"))
