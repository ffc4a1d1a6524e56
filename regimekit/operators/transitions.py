"""Do changes of regime matter: daily series, regime transitions and trends.

Every table here is keyed by calendar day (or by a run of days), so after
the first aggregation of closing trades the data is at most a few rows per
day of history, whatever the size of the fill table. The ordered windows
below (lag, running sums, streak numbering) therefore run over a small
per-day table; only ``daily_totals`` touches the trades, as a map-side
combined aggregation by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.functions import columns as C


def daily_totals(closed: DataFrame) -> DataFrame:
    """Per date with a close: total PnL, closes, distinct traders, volume,
    mean return and short share (before any sentiment join)."""
    return closed.groupBy("date").agg(
        C.zero_if_null(F.sum("closed_pnl")).alias("total_pnl"),
        F.count(F.lit(1)).alias("close_trades"),
        F.count_distinct("account").alias("traders"),
        C.zero_if_null(F.sum("abs_notional")).alias("volume"),
        F.avg("roi_trade").alias("avg_roi"),
        C.bool_share(F.col("exposure_side") == F.lit("Short")).alias("short_share"),
    )


def daily_sentiment_rows(daily: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Attach every dated sentiment row of the day (class may be null);
    a date with two sentiment rows gives two rows."""
    days = sentiment.where(F.col("date").isNotNull()).select("date", "classification", "value")
    return daily.join(days, "date", "left")


def with_transitions(daily: DataFrame) -> DataFrame:
    """Add ``prev_classification`` (class of the previous row in date order,
    i.e. the previous day *with a close*, not the previous calendar day) and
    ``transition`` (``<prev or Start> -> <class>``, null for a null class).

    The window is global, but the input holds one row per day of history.
    """
    w = Window.orderBy("date", F.asc_nulls_first("classification"), F.asc_nulls_first("value"))
    prev = F.lag("classification").over(w)
    out = daily.withColumn("prev_classification", prev)
    return out.withColumn(
        "transition",
        F.when(
            F.col("classification").isNotNull(),
            F.concat(
                F.coalesce(F.col("prev_classification"), F.lit("Start")),
                F.lit(" -> "),
                F.col("classification"),
            ),
        ),
    )


DAILY_COLUMNS = [
    "date",
    "total_pnl",
    "close_trades",
    "traders",
    "volume",
    "avg_roi",
    "short_share",
    "classification",
    "value",
    "prev_classification",
    "transition",
]


def daily_metrics(closed: DataFrame, sentiment: DataFrame) -> DataFrame:
    """One row per day with a close (per sentiment row of that day), with the
    day's regime, score and the transition from the previous such day."""
    daily = daily_sentiment_rows(daily_totals(closed), sentiment)
    return with_transitions(daily).select(*DAILY_COLUMNS)


def daily_sentiment(closed: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Each day's closing-trade PnL beside the day's sentiment class and score."""
    totals = closed.groupBy("date").agg(C.zero_if_null(F.sum("closed_pnl")).alias("total_pnl"))
    return daily_sentiment_rows(totals, sentiment).select("date", "total_pnl", "classification", "value")


def regime_transitions(daily: DataFrame) -> DataFrame:
    return daily.select("date", "classification", "prev_classification", "transition")


def transition_summary(daily: DataFrame) -> DataFrame:
    """Per transition label: days, mean daily PnL and mean of the daily mean
    returns (an unweighted mean of means, as the daily table defines it)."""
    return (
        daily.where(F.col("transition").isNotNull())
        .groupBy("transition")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("total_pnl").alias("avg_daily_pnl"),
            F.avg("avg_roi").alias("avg_roi"),
        )
    )


def _ranked_transitions(summary: DataFrame, min_days: int) -> DataFrame:
    w = Window.orderBy(F.desc_nulls_last("avg_daily_pnl"), F.asc("transition"))
    return summary.where(F.col("days") >= F.lit(min_days)).withColumn(
        "rank", F.row_number().over(w).cast("int")
    )


def best_transition(summary: DataFrame, min_days: int = 2) -> DataFrame:
    """The transition with the highest mean daily PnL among those seen on at
    least ``min_days`` days; always one row, all null when none qualifies."""
    ranked = _ranked_transitions(summary, min_days)
    top = F.col("rank") == 1
    return ranked.agg(
        *[F.max(F.when(top, F.col(c))).alias(c) for c in ("transition", "days", "avg_daily_pnl", "avg_roi")]
    )


def top_transitions(summary: DataFrame, min_days: int = 2, limit: int = 10) -> DataFrame:
    """The ``limit`` best qualifying transitions, ranked, figures rounded to
    4 places (halves to even) after ranking."""
    ranked = _ranked_transitions(summary, min_days).where(F.col("rank") <= limit)
    return ranked.select(
        "rank",
        "transition",
        "days",
        C.round_half_even(F.col("avg_daily_pnl")).alias("avg_daily_pnl"),
        C.round_half_even(F.col("avg_roi")).alias("avg_roi"),
    )


def _trend_points(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("value").isNotNull() & F.col("total_pnl").isNotNull())


def sentiment_pnl_trend(daily: DataFrame) -> DataFrame:
    """Ordinary least-squares line of daily PnL (y) on the day's score (x):
    point count, slope and intercept; null fit for fewer than two points or a
    constant score."""
    pts = _trend_points(daily)
    return pts.agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("total_pnl", "value").alias("slope"),
        F.regr_intercept("total_pnl", "value").alias("intercept"),
    )


def trend_line(daily: DataFrame, points: int = 100) -> DataFrame:
    """The fitted line at ``points`` evenly spaced scores from the lowest to
    the highest observed score, both ends included; no rows without a fit."""
    pts = _trend_points(daily)
    fit = pts.agg(
        F.regr_slope("total_pnl", "value").alias("slope"),
        F.regr_intercept("total_pnl", "value").alias("intercept"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    ).where(F.col("slope").isNotNull())
    grid = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    x = F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    return grid.select(
        F.col("i").cast("int").alias("i"),
        x.alias("x"),
        (F.col("slope") * x + F.col("intercept")).alias("y"),
    )


def rolling_daily_pnl(closed: DataFrame, days: int = 7) -> DataFrame:
    """Per day with a close: its PnL and closes, and the sums over the
    trailing ``days`` calendar days (days without closes add nothing)."""
    daily = closed.groupBy("date").agg(
        C.zero_if_null(F.sum("closed_pnl")).alias("total_pnl"),
        F.count(F.lit(1)).alias("close_trades"),
    )
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "date",
        "total_pnl",
        "close_trades",
        F.sum("total_pnl").over(w).alias("pnl_7d"),
        F.sum("close_trades").over(w).cast("bigint").alias("closes_7d"),
    )


def _published_days(sentiment: DataFrame) -> DataFrame:
    """Classified sentiment rows in date order with a sequence number."""
    days = sentiment.where(F.col("date").isNotNull() & F.col("classification").isNotNull())
    w = Window.orderBy("date", "classification", F.asc_nulls_first("value"))
    return days.select("date", "classification", F.row_number().over(w).alias("seq"))


def _numbered_streaks(sentiment: DataFrame) -> DataFrame:
    """Each classified sentiment row with the id of its streak: a maximal
    run of consecutive rows (missing calendar days ignored) of one class."""
    days = _published_days(sentiment)
    w = Window.orderBy("seq")
    changed = F.coalesce(F.lag("classification").over(w) != F.col("classification"), F.lit(True))
    flagged = days.withColumn("_new", changed.cast("int"))
    return flagged.withColumn(
        "streak", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )


def regime_streaks(closed: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Runs of consecutive published days in one regime, with the closing
    trades realized during each run in that regime.

    Rows of one (date, class) are adjacent in the order, so each such pair
    belongs to exactly one streak; closes are first summed per (date, class)
    and then joined to their streak by that pair, never by a date range.
    """
    numbered = _numbered_streaks(sentiment)
    streaks = numbered.groupBy("streak").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.first("classification").alias("classification"),
        F.count(F.lit(1)).alias("days"),
    )
    owner = numbered.select("date", "classification", "streak").distinct()
    per_day = closed.groupBy("date", "classification").agg(
        F.count(F.lit(1)).alias("close_trades"),
        F.sum("closed_pnl").alias("total_pnl"),
    )
    by_streak = (
        per_day.join(owner, ["date", "classification"], "inner")
        .groupBy("streak")
        .agg(F.sum("close_trades").alias("close_trades"), F.sum("total_pnl").alias("total_pnl"))
    )
    return streaks.join(by_streak, "streak", "left").select(
        "start_date",
        "end_date",
        "classification",
        "days",
        F.coalesce(F.col("close_trades"), F.lit(0)).cast("bigint").alias("close_trades"),
        C.zero_if_null(F.col("total_pnl")).alias("total_pnl"),
    )


def sentiment_transition_matrix(sentiment: DataFrame) -> DataFrame:
    """How often the published class moves from one class to another between
    consecutive published days, with the share of each move among all moves
    leaving the same class."""
    days = _published_days(sentiment)
    w = Window.orderBy("seq")
    pairs = days.select(
        F.lag("classification").over(w).alias("from_class"), F.col("classification").alias("to_class")
    ).where(F.col("from_class").isNotNull())
    counted = pairs.groupBy("from_class", "to_class").agg(F.count(F.lit(1)).alias("pairs"))
    per_from = Window.partitionBy("from_class")
    return counted.select(
        "from_class",
        "to_class",
        "pairs",
        (F.col("pairs") / F.sum("pairs").over(per_from)).alias("share"),
    )
