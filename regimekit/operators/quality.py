"""Data quality of the fill export: repeats, unusable rows and late arrivals.

Fills arrive dirty: exact repeats, re-deliveries days later that differ only
in ``received_at``, rows without time text or PnL, unknown direction texts
and fills whose trade day the sentiment index lacks. These jobs find, count
and set aside such rows. All are single passes over the fill table plus, for
deduplication, one shuffle on the identity of a fill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimekit.functions import columns as C
from regimekit.operators.enrich import classified_days
from regimekit.schema import FILL_COLUMNS, FILL_IDENTITY, KNOWN_DIRECTIONS


def dedupe_fills(raw: DataFrame) -> DataFrame:
    """One row per same fill: rows equal in every column but ``received_at``
    (null equal to null, NaN equal to NaN, text compared exactly) collapse
    into one carrying the earliest ``received_at``.

    The grouping key contains ``trade_id`` and ``order_id``, so groups hold a
    handful of copies and the shuffle is even however large one wallet is.
    """
    return raw.groupBy(*FILL_IDENTITY).agg(F.min("received_at").alias("received_at")).select(*FILL_COLUMNS)


# Reasons a fill is set aside, in the order they are checked.
REASONS = [
    "bad_time",
    "negative_notional",
    "no_account",
    "no_notional",
    "no_pnl",
    "no_time",
    "unknown_direction",
]


def reason_checks() -> dict[str, Column]:
    """Each quarantine reason as a boolean column over raw fill columns."""
    ts = F.col("timestamp_ist")
    size = F.col("size_usd")
    pnl = F.col("closed_pnl")
    direction = F.col("direction")
    return {
        "no_account": ~C.non_empty(F.col("account")),
        "no_time": ~C.non_empty(ts),
        "bad_time": C.non_empty(ts) & ~C.is_valid_trade_time(ts),
        "no_pnl": pnl.isNull() | F.isnan(pnl),
        "no_notional": size.isNull() | (size == F.lit(0.0)),
        "negative_notional": F.coalesce(size < F.lit(0.0), F.lit(False)),
        "unknown_direction": direction.isNull()
        | ~F.lower(F.trim(direction)).isin(*KNOWN_DIRECTIONS),
    }


def with_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted list of quarantine reasons of each row."""
    checks = reason_checks()
    flags = [F.when(checks[r], F.lit(r)) for r in REASONS]
    return raw.withColumn("reasons", F.array_sort(F.array_compact(F.array(*flags))))


QUARANTINE_COLUMNS = [
    "trade_id",
    "account",
    "timestamp_ist",
    "direction",
    "size_usd",
    "closed_pnl",
    "received_at",
    "reasons",
]


def quarantine_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw fills into (set-aside rows with their reasons, clean rows).

    Together they hold every row once.
    """
    tagged = with_reasons(raw)
    bad = tagged.where(F.size("reasons") > 0)
    clean = tagged.where(F.size("reasons") == 0).select(*[c for c in raw.columns])
    return bad, clean


def fill_quality_report(raw: DataFrame, fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Rows failing each check, always all ten checks.

    The seven row checks and ``total`` come from one aggregation over the raw
    export; ``unmatched_day`` from per-date fill counts joined to the
    classified days (the fills are never joined row by row); ``repeat_copies``
    is the row count minus the number of same-fill groups.
    """
    checks = reason_checks()
    row_counts = raw.agg(
        *[F.count_if(checks[r]).alias(r) for r in REASONS], F.count(F.lit(1)).alias("total")
    )
    per_date = fills.groupBy("trade_date").agg(F.count(F.lit(1)).alias("_n"))
    days = classified_days(sentiment).select(F.col("date").alias("trade_date")).distinct()
    unmatched = per_date.join(days, "trade_date", "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("unmatched_day")
    )
    groups = (
        raw.select(*FILL_IDENTITY).distinct().agg(F.count(F.lit(1)).alias("_groups"))
    )
    one = row_counts.crossJoin(unmatched).crossJoin(groups)
    one = one.withColumn("repeat_copies", F.col("total") - F.col("_groups"))
    order = [
        "no_account",
        "no_time",
        "bad_time",
        "no_pnl",
        "no_notional",
        "negative_notional",
        "unknown_direction",
        "repeat_copies",
        "unmatched_day",
        "total",
    ]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows")) for c in order])
    )
    return one.select(stacked.alias("_r")).select("_r.check", "_r.rows")


def direction_side_audit(fills: DataFrame) -> DataFrame:
    """Every distinct (direction, side) text pair with its fill and close
    counts and the exposure it maps to. The rule is applied once per pair
    after aggregation, not once per fill."""
    pairs = fills.groupBy("direction", "side").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_if(C.is_close(F.col("closed_pnl"))).alias("closes"),
    )
    return pairs.withColumn("exposure_side", C.exposure_side(F.col("direction"), F.col("side")))


def utc_epoch_seconds(ts_ntz: Column) -> Column:
    """Seconds since the epoch of a zone-less timestamp read as UTC wall-clock
    time, independent of the session time zone."""
    return (
        F.unix_date(F.to_date(ts_ntz)).cast("double") * F.lit(86400.0)
        + F.hour(ts_ntz) * F.lit(3600.0)
        + F.minute(ts_ntz) * F.lit(60.0)
        + F.date_part(F.lit("SECOND"), ts_ntz).cast("double")
    )


def late_fill_report(fills: DataFrame, lateness_seconds: float = 3600.0) -> DataFrame:
    """Per arrival day: fills, fills later than ``lateness_seconds`` after
    their trade instant, and the worst delay in hours."""
    delay = utc_epoch_seconds(F.col("received_at")) - F.col("timestamp_ms") / F.lit(1000.0)
    return (
        fills.select(F.to_date("received_at").alias("received_date"), delay.alias("_delay"))
        .groupBy("received_date")
        .agg(
            F.count(F.lit(1)).alias("fills"),
            F.count_if(F.col("_delay") > F.lit(lateness_seconds)).alias("late_fills"),
            (F.max("_delay") / F.lit(3600.0)).alias("max_delay_hours"),
        )
    )


def missing_sentiment_days(fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Trade dates with fills but no classified sentiment row, the fills each
    strands, and whether the index has an (unclassified) row for the date."""
    per_date = (
        fills.where(F.col("trade_date").isNotNull())
        .groupBy("trade_date")
        .agg(F.count(F.lit(1)).alias("fills"))
    )
    classified = classified_days(sentiment).select(F.col("date").alias("trade_date")).distinct()
    present = (
        sentiment.where(F.col("date").isNotNull())
        .select(F.col("date").alias("trade_date"))
        .distinct()
        .withColumn("has_row", F.lit(True))
    )
    missing = per_date.join(classified, "trade_date", "left_anti")
    return missing.join(present, "trade_date", "left").select(
        "trade_date", "fills", F.coalesce(F.col("has_row"), F.lit(False)).alias("has_row")
    )
