"""Column expressions for parsing and classifying fills and sentiment rows.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regimekit.schema import SENTIMENT_DATE_FORMAT, TRADE_TIME_FORMAT


def non_empty(c: Column) -> Column:
    """True when the text is neither null nor empty."""
    return c.isNotNull() & (c != F.lit(""))


def empty_as_null(c: Column) -> Column:
    """The text itself, with empty text turned into null."""
    return F.when(c != F.lit(""), c)


def trade_date(timestamp_ist: Column, source: str = "fills") -> Column:
    """Calendar date of the day-first IST wall-clock text of a fill.

    ``05-03-2024 09:05`` and ``5-3-2024 9:05`` both give 5 March 2024. The text
    is read as a wall-clock time with no zone conversion, so ``01-03-2024 23:59``
    stays on 1 March. Null or empty text gives null. Any other text that is not
    a valid date-time raises an error that names ``source``.
    """
    fmt = F.lit(TRADE_TIME_FORMAT)
    valid = F.try_to_timestamp(timestamp_ist, fmt).isNotNull()
    return (
        F.when(~non_empty(timestamp_ist), F.lit(None).cast("date"))
        .when(
            ~valid,
            F.raise_error(
                F.concat(
                    F.lit(f"invalid trade time text in {source}: '"),
                    timestamp_ist,
                    F.lit("'"),
                )
            ).cast("date"),
        )
        .otherwise(F.to_timestamp_ntz(timestamp_ist, fmt).cast("date"))
    )


def is_valid_trade_time(timestamp_ist: Column) -> Column:
    """True when non-empty time text parses as a day-first date-time."""
    return F.try_to_timestamp(timestamp_ist, F.lit(TRADE_TIME_FORMAT)).isNotNull()


def sentiment_date(date_text: Column, source: str = "sentiment") -> Column:
    """The ``yyyy-MM-dd`` date of a sentiment row; null or empty text gives null.

    Other text that is not a date raises an error naming ``source``.
    """
    parsed = F.try_to_date(date_text, SENTIMENT_DATE_FORMAT)
    return F.when(~non_empty(date_text), F.lit(None).cast("date")).when(
        parsed.isNull(),
        F.raise_error(
            F.concat(F.lit(f"invalid date text in {source}: '"), date_text, F.lit("'"))
        ).cast("date"),
    ).otherwise(parsed)


def score(value_text: Column) -> Column:
    """The index score as a number: trimmed text, null when it is not a number."""
    return F.trim(value_text).try_cast("double")


def clean_pnl(closed_pnl: Column) -> Column:
    """Realized PnL with NaN turned into null."""
    return F.when(~F.isnan(closed_pnl), closed_pnl)


def clean_double(c: Column) -> Column:
    """A double with NaN turned into null."""
    return F.when(~F.isnan(c), c)


def exposure_side(direction: Column, side: Column) -> Column:
    """Long or Short exposure of a fill by the project's ordered rules.

    The rules read the direction lower-cased but not trimmed, and a missing
    direction or side as the text ``nan``; the first matching rule wins:

    1. direction is buy, open long, close short or settlement, or contains
       ``long > short``: Long.
    2. direction is sell, open short, close long or spot dust conversion, or
       contains ``short > long``, ``auto-deleveraging`` or
       ``liquidated isolated short``: Short.
    3. direction contains ``close short``, or it lacks ``short`` and the side is
       buy: Long.
    4. anything else: Short.

    The class mostly follows the fill, not the position it leaves: a
    ``Close Long`` fill sells and counts as Short, a ``Close Short`` fill buys
    and counts as Long, while a flip ``Long > Short`` counts as Long.
    """
    d = F.lower(F.coalesce(direction, F.lit("nan")))
    s = F.lower(F.coalesce(side, F.lit("nan")))
    return (
        F.when(
            d.isin("buy", "open long", "close short", "settlement")
            | d.contains("long > short"),
            F.lit("Long"),
        )
        .when(
            d.isin("sell", "open short", "close long", "spot dust conversion")
            | d.contains("short > long")
            | d.contains("auto-deleveraging")
            | d.contains("liquidated isolated short"),
            F.lit("Short"),
        )
        .when(
            d.contains("close short") | (~d.contains("short") & (s == F.lit("buy"))),
            F.lit("Long"),
        )
        .otherwise(F.lit("Short"))
    )


def abs_notional(size_usd: Column) -> Column:
    """Absolute notional in USD; null when the size is null."""
    return F.abs(size_usd)


def is_close(closed_pnl: Column) -> Column:
    """True unless the realized PnL is exactly 0; null and NaN count as closes."""
    return ~closed_pnl.eqNullSafe(F.lit(0.0))


def is_win(pnl: Column) -> Column:
    """True only when the (NaN-cleaned) realized PnL is positive; never null."""
    return F.coalesce(pnl > F.lit(0.0), F.lit(False))


def roi_trade(pnl: Column, notional: Column) -> Column:
    """Return on notional; null when the notional is 0 or null or PnL is null."""
    return F.try_divide(pnl, F.when(notional != F.lit(0.0), notional))


def bool_share(c: Column) -> Column:
    """Share of rows where the boolean expression holds (an average of 0/1)."""
    return F.avg(F.coalesce(c, F.lit(False)).cast("double"))


def zero_if_null(c: Column) -> Column:
    """0.0 in place of null, as for a sum over no values."""
    return F.coalesce(c, F.lit(0.0))


def round_half_even(c: Column, places: int = 4) -> Column:
    """Round to ``places`` decimals, halves to even, for report figures."""
    return F.bround(c, places)
