"""Match the closing of positions to their opening, first in, first out.

Entries of one account, coin and book (long or short) form a line of opened
quantity, and exits use that line up from its start. Where each fill lies on the
line follows from running sums; an exit's entries are those it overlaps there.
Running sums are taken within a day first and then over days, so an account with
a large share of all fills is spread over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimekit.functions import columns as C
from regimekit.schema import FILL_COLUMNS
from regimekit.sources.tables import materialize

BOOK = ["account", "coin", "book"]
#: Order of the fills of a book. The columns after ``timestamp_ist`` only settle ties.
_FIRST = ["timestamp_ms", "trade_id", "received_at", "closed_pnl", "size_usd", "timestamp_ist"]
ORDER = [*_FIRST, *(c for c in FILL_COLUMNS if c not in (*_FIRST, "account", "coin"))]


def booked(fills: DataFrame) -> DataFrame:
    """Entries and exits with their book and exact quantity. Fills that name no
    book or both, open or close nothing, or have no quantity are left out."""
    said = F.lower("direction")
    is_long, is_short = said.contains("long"), said.contains("short")
    entry = said.contains("open")
    return (
        fills.where(F.col("account").isNotNull() & (is_long != is_short))
        .where(entry | said.contains("close") | said.contains("liquidated"))
        .withColumn("book", F.when(is_long, "long").otherwise("short"))
        .withColumn("is_entry", entry)
        .withColumn("quantity", F.round("size_tokens", 6).try_cast("decimal(28,6)"))
        .where("quantity > 0")
        .withColumn("day", F.floor(F.col("timestamp_ms") / 86_400_000))
    )


def placed(fills: DataFrame, carry: Sequence[str]) -> DataFrame:
    """(<book>, day, is_entry, quantity, low, high, <carry>): booked fills with their
    place ``low``..``high`` on the line of opened quantity and their columns ``carry``.
    An exit that finds less than its quantity open takes what there is."""
    of_day = Window.partitionBy(*BOOK, "day").orderBy(*ORDER)
    within = of_day.rowsBetween(Window.unboundedPreceding, 0)
    opened = F.when(F.col("is_entry"), F.col("quantity")).otherwise(0)
    closed = F.when(F.col("is_entry"), 0).otherwise(F.col("quantity"))
    rows = (
        fills.withColumn("opened", F.sum(opened).over(within))
        .withColumn("closed", F.sum(closed).over(within))
        .withColumn("short_by", F.max(F.col("closed") - F.col("opened")).over(within))
        .withColumn("last_short_by", F.lag("short_by").over(of_day))
    )
    # Most columns only settle the order, so they are not needed any more.
    kept = [*BOOK, "day", "is_entry", "quantity", *carry]
    rows = materialize(rows.select(*kept, "opened", "closed", "short_by", "last_short_by"), "positions")
    days = rows.groupBy(*BOOK, "day").agg(*(F.max(c).alias(f"day_{c}") for c in ("opened", "closed", "short_by")))
    over = Window.partitionBy(*BOOK).orderBy("day")
    earlier = over.rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("decimal(38,6)")
    days = days.withColumns({f"{c}_before": F.coalesce(F.sum(f"day_{c}").over(earlier), none) for c in ("opened", "closed")})
    lacking = F.max(F.col("closed_before") - F.col("opened_before") + F.col("day_short_by")).over(earlier)
    # What exits of earlier days asked for beyond the quantity that was open.
    days = days.withColumn("missed_before", F.greatest(none, F.coalesce(lacking, none)))

    asked = F.col("closed_before") + F.col("closed")
    missed = F.greatest("missed_before", F.col("closed_before") - F.col("opened_before") + F.col("short_by"))
    high = F.when(F.col("is_entry"), F.col("opened_before") + F.col("opened")).otherwise(asked - missed)
    # Where the exits before this one ended: they asked for less by its quantity,
    # and missed no more than they did at the row before.
    missed_then = F.greatest(
        "missed_before", F.coalesce(F.col("closed_before") - F.col("opened_before") + F.col("last_short_by"), F.col("missed_before"))
    )
    low = F.when(F.col("is_entry"), F.col("high") - F.col("quantity")).otherwise(asked - F.col("quantity") - missed_then)
    return rows.join(days, [*BOOK, "day"]).withColumn("high", high).withColumn("low", low).select(*kept, "low", "high")


def overlaps(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, low, high, entry, exit) for each stretch that an entry and an exit
    share. The intervals have ``keys``, ``is_entry``, ``low``, ``high`` and a struct
    ``of``; those of one side and key don't overlap. The sides are merged in order,
    so the work grows with the intervals and not with their pairs."""
    interval = F.struct("low", "high", "of")
    a, b = (F.when(F.col("is_entry") == side, interval) for side in (True, False))
    points = intervals.where("high > low").select(*keys, "low", a.alias("a"), b.alias("b"))
    upto = Window.partitionBy(*keys).orderBy("low").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = points.select(
        *keys, "low", F.col("b").isNotNull().alias("starts_exit"),
        F.last("a", ignorenulls=True).over(upto).alias("a"), F.last("b", ignorenulls=True).over(upto).alias("b"),
    )
    # Where both start at one place, the stretch is that of the exit's row.
    once = F.col("starts_exit") | (F.col("b.low") < F.col("low"))
    return seen.where(once).select(
        *keys, "low", F.least("a.high", "b.high").alias("high"), F.col("a.of").alias("entry"), F.col("b.of").alias("exit")
    ).where("high > low")


def matched(rows: DataFrame, carry: Sequence[str] = ("timestamp_ms", "classification", "quantity", "closed_pnl", "volume")) -> DataFrame:
    """(<book>, entry, exit, quantity) for each part of an exit and the entry it closes,
    both structs of the columns ``carry``.

    Days of entries are matched with days of exits first, and the fills within
    each such pair of days after that."""
    bounds = rows.groupBy(*BOOK, "is_entry", "day").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    days = overlaps(bounds.withColumn("of", F.struct("day")), BOOK).select(
        *BOOK, F.col("low").alias("from"), F.col("high").alias("to"),
        F.col("entry.day").alias("entry_day"), F.col("exit.day").alias("exit_day"),
    )
    days = materialize(days, "position-days")

    def within_days(is_entry: bool, day: str) -> DataFrame:
        side = rows.where(F.col("is_entry") == is_entry).withColumnRenamed("day", day)
        return side.join(days, [*BOOK, day]).where("low < to and high > from").select(
            *BOOK, "entry_day", "exit_day", "is_entry", F.greatest("low", "from").alias("low"), F.least("high", "to").alias("high"),
            F.struct(*carry).alias("of"),
        )

    parts = within_days(True, "entry_day").unionByName(within_days(False, "exit_day"))
    pairs = overlaps(parts, [*BOOK, "entry_day", "exit_day"])
    return pairs.select(*BOOK, "entry", "exit", (F.col("high") - F.col("low")).alias("quantity"))


def latest_class(index: DataFrame) -> DataFrame:
    """(trade_date, classification): for each date the class that was published
    last, from rows of (date, classification, timestamp); ties go to the smallest text."""
    days = index.where(F.col("date").isNotNull() & C.non_empty(F.col("classification")))
    newest = F.min(F.struct(-F.col("timestamp"), F.col("classification").alias("text")))["text"]
    return days.groupBy(F.col("date").alias("trade_date")).agg(newest.alias("classification"))


def entry_exit_regime_pnl(fills: DataFrame, index: DataFrame) -> DataFrame:
    """Realized PnL by the regime of entry and the regime of exit.

    ``fills`` are typed and without repeats, ``index`` has ``date``,
    ``classification`` and ``timestamp``. An exit's PnL and volume are split over
    its entries by quantity; a part without an entry has ``has_entry`` false.
    ``avg_hours`` weighs the time from entry to exit by volume.
    """
    rows = placed(booked(fills), ["timestamp_ms", "trade_date", "closed_pnl", "size_usd"]).join(latest_class(index), "trade_date", "left")
    volume = C.zero_if_null(C.clean_double(F.abs("size_usd")))
    rows = rows.withColumn("volume", volume).withColumn("closed_pnl", C.zero_if_null(F.col("closed_pnl")))
    rows = materialize(
        rows.select(*BOOK, "day", "is_entry", "low", "high", "timestamp_ms", "classification", "quantity", "closed_pnl", "volume"),
        "positions",
    )

    def part(quantity: Column, of: str, entry_class: Column, hours: Column) -> list[Column]:
        share = quantity.cast("double") / F.col(f"{of}quantity").cast("double")
        return [
            entry_class.alias("entry_classification"),
            F.col(f"{of}classification").alias("exit_classification"), (F.col(f"{of}closed_pnl") * share).alias("pnl"),
            (F.col(f"{of}volume") * share).alias("volume"), hours.alias("hours"),
        ]

    hours = (F.col("exit.timestamp_ms") - F.col("entry.timestamp_ms")) / 3_600_000
    found = matched(rows).select(F.lit(True).alias("has_entry"), *part(F.col("quantity"), "exit.", F.col("entry.classification"), hours))
    left = F.col("quantity") - (F.col("high") - F.col("low"))
    excess = rows.where(~F.col("is_entry") & (left > 0)).select(
        F.lit(False).alias("has_entry"), *part(left, "", F.lit(None).cast("string"), F.lit(None).cast("double"))
    )
    parts = found.unionByName(excess)
    return parts.groupBy("has_entry", "entry_classification", "exit_classification").agg(
        F.sum("pnl").alias("total_pnl"),
        F.sum("volume").alias("volume"),
        F.try_divide(F.sum(F.col("hours") * F.col("volume")), F.sum("volume")).alias("avg_hours"),
    )


def price_after(fills: DataFrame, delay_ms: int) -> DataFrame:
    """(coin, timestamp_ms, later_price): for each time at which a coin traded, the price
    of its first fill at least ``delay_ms`` later, or of its last one if there is none.

    The next fill is looked up within a day, then at the start of the coin's next day
    with fills, so a coin with most fills is spread over its days.
    """
    price = F.min(F.struct("trade_id", "execution_price"))["execution_price"].alias("price")
    trades = materialize(fills.groupBy("coin", "timestamp_ms").agg(price), "prices")
    later = F.col("timestamp_ms") + delay_ms
    day = lambda at: F.floor(at / 86_400_000)
    # Each time is there twice: with its price, and as a question ``delay_ms`` later.
    answer = F.struct(F.lit(None).cast("long").alias("timestamp_ms"), F.col("timestamp_ms").alias("at"), "price")
    question = F.struct("timestamp_ms", later.alias("at"), F.lit(None).cast("double").alias("price"))
    points = trades.select("coin", F.inline(F.array(answer, question)))
    # A fill at the very time that is asked for counts, and so do all later ones of the day. They
    # are gone through from the last one back: a frame that grows is summed up row by row, while
    # one that shrinks is read anew for each row.
    ahead = Window.partitionBy("coin", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = F.last("price", ignorenulls=True).over(ahead)
    found = points.withColumn("day", day(F.col("at"))).withColumn("same_day", same_day).where("timestamp_ms is not null")

    fill = F.struct(F.col("timestamp_ms").alias("at"), "price")
    days = trades.groupBy("coin", day(F.col("timestamp_ms")).alias("day"), day(later).alias("later_day"))
    days = days.agg(F.min(fill).alias("opens"), F.max(fill).alias("closes"))
    none = F.lit(None).cast(days.schema["opens"].dataType)
    # A coin may have no fills on a day that is asked for.
    asked = F.struct(F.col("later_day").alias("day"), none.alias("opens"), none.alias("closes"))
    marks = days.select("coin", F.inline(F.array(F.struct("day", "opens", "closes"), asked)))
    marks = marks.groupBy("coin", "day").agg(F.min("opens").alias("opens"), F.max("closes").alias("closes"))
    of_coin = Window.partitionBy("coin")
    following = of_coin.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    latest_first = of_coin.orderBy(F.desc("closes"))
    marks = marks.select(
        "coin", "day", F.last("opens.price", ignorenulls=True).over(following).alias("next_day"),
        F.first("closes").over(latest_first)["price"].alias("last"),
    )
    return found.join(marks, ["coin", "day"]).select("coin", "timestamp_ms", F.coalesce("same_day", "next_day", "last").alias("later_price"))


def copy_trading_backtest(fills: DataFrame, delay_ms: int = 60_000) -> DataFrame:
    """Per account with round trips: its own result on them and that of a copier who
    trades ``delay_ms`` later at the coin's next price, without fees.

    ``fills`` are typed and without repeats. A round trip is an entry and an exit that
    share quantity, matched first in, first out.
    """
    rows = placed(booked(fills), ["timestamp_ms", "execution_price"]).drop("quantity").withColumnRenamed("execution_price", "price")
    rows = materialize(rows.join(price_after(fills, delay_ms), ["coin", "timestamp_ms"]), "positions")
    trips = matched(rows, ["price", "later_price"])
    quantity = F.col("quantity").cast("double") * F.when(F.col("book") == "long", 1).otherwise(-1)
    earned = lambda c: F.sum(quantity * (F.col(f"exit.{c}") - F.col(f"entry.{c}")))
    volume = F.sum(F.col("quantity").cast("double") * F.col("entry.later_price"))
    found = trips.groupBy("account").agg(
        F.count("*").alias("round_trips"), earned("price").alias("own_pnl"), earned("later_price").alias("copy_pnl"), volume.alias("copy_volume")
    )
    return found.withColumn("copy_return", F.try_divide("copy_pnl", "copy_volume"))
