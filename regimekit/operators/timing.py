"""What was known, what followed, and who traded first.

Times decide these analyses: the class that the index had published by the time of
a trade, coin prices some days after a regime, and orders shortly after the orders
of another wallet. Joins by time run over days or windows as keys, so no coin,
wallet or regime is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.functions import columns as C
from regimekit.operators.enrich import with_measures
from regimekit.operators.positions import latest_class
from regimekit.operators.regimes import regime_performance
from regimekit.sources.tables import materialize

DAY_MS = 86_400_000
#: Pairs of wallets are stored by the group of each, of this many.
WALLET_GROUPS = 16


def known_classes(publications: DataFrame) -> DataFrame:
    """(day, from_ms, until_ms, classification): what the index said at any time.

    ``publications`` has ``date``, ``timestamp`` (seconds) and ``classification``. Of
    those that have appeared, the one with the latest date holds, then the latest to
    appear, then the smallest text. There is a row for each UTC day that a class holds;
    the last class has one with a null day and no end. The index has one row for each
    day, so its windows are small.
    """
    said = publications.where(F.col("date").isNotNull() & F.col("timestamp").isNotNull() & C.non_empty(F.col("classification")))
    said = said.groupBy("date", "timestamp").agg(F.min("classification").alias("classification"))
    upto = Window.orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    holds = F.max(F.struct("date", "timestamp", "classification")).over(upto)["classification"]
    steps = said.select((F.col("timestamp") * 1000).alias("from_ms"), holds.alias("classification")).distinct()
    steps = steps.withColumn("until_ms", F.lead("from_ms").over(Window.orderBy("from_ms")))
    days = F.sequence(F.expr(f"from_ms div {DAY_MS}"), F.expr(f"(until_ms - 1) div {DAY_MS}"))
    return steps.withColumn("day", F.explode(F.when(F.col("until_ms").isNull(), F.array(F.lit(None).cast("long"))).otherwise(days)))


def with_known_class(fills: DataFrame, publications: DataFrame) -> DataFrame:
    """Fills with the class known at their ``timestamp_ms``; those before any are left out."""
    known = known_classes(publications)
    last = known.where("day is null").select(F.col("from_ms").alias("last_ms"))  # one row, or none
    day = F.when(F.col("timestamp_ms") < F.col("last_ms"), F.expr(f"timestamp_ms div {DAY_MS}"))
    rows = fills.crossJoin(F.broadcast(last)).withColumn("day", day)
    held = F.col("until_ms").isNull() | ((F.col("timestamp_ms") >= F.col("from_ms")) & (F.col("timestamp_ms") < F.col("until_ms")))
    # -1 stands for the time since the last change.
    rows, known = (t.withColumn("day", F.coalesce("day", F.lit(-1).cast("long"))) for t in (rows, known))
    return rows.join(known, "day").where(held).drop("day", "last_ms", "from_ms", "until_ms")


def regime_known_at_trade(fills: DataFrame, publications: DataFrame, closed: DataFrame) -> DataFrame:
    """Per class: results of the closes for which the class was known at the time,
    beside those of the closes dated by it (``closed``)."""
    known = regime_performance(with_known_class(with_measures(fills).where("is_close"), publications))
    measures = ["close_trades", "avg_pnl", "win_rate", "avg_roi"]
    side = lambda rows, name: rows.select("classification", *(F.col(m).alias(f"{name}_{m}") for m in measures))
    both = side(known, "known").join(side(regime_performance(closed), "dated"), "classification", "full")
    none = F.lit(0).cast("long")
    return both.withColumns({f"{n}_close_trades": F.coalesce(f"{n}_close_trades", none) for n in ("known", "dated")})


def regime_forward_returns(fills: DataFrame, index: DataFrame, days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Per move from one day's class to the next and number of days ahead: how coin
    prices changed from the day of the move on.

    A coin's price on a date is that of its last fill. ``avg_return`` is the mean over
    dates of the mean over coins, so a date counts once however many coins traded.
    """
    dates = latest_class(index)
    previous = F.lag("classification").over(Window.orderBy("trade_date"))
    moves = dates.select("trade_date", previous.alias("from_class"), F.col("classification").alias("to_class")).where("from_class is not null")
    last = F.max(F.struct("timestamp_ms", "trade_id", "execution_price"))["execution_price"]
    prices = fills.where("trade_date is not null").groupBy("coin", "trade_date").agg(last.alias("price")).where("price > 0")
    ahead = F.explode(F.array(*(F.lit(int(d)) for d in days))).alias("days")
    later = prices.select("coin", F.col("trade_date").alias("later"), F.col("price").alias("then"))
    daily = (
        prices.select("coin", "trade_date", "price", ahead)
        .withColumn("later", F.date_add("trade_date", F.col("days")))
        .join(later, ["coin", "later"])
        .groupBy("trade_date", "days").agg(F.avg(F.col("then") / F.col("price") - 1).alias("change"))
    )
    return daily.join(moves, "trade_date").groupBy("from_class", "to_class", "days").agg(
        F.count("*").alias("moves"), F.avg("change").alias("avg_return"), F.avg((F.col("change") > 0).cast("double")).alias("rise_share")
    )


def wallet_lead_lag(fills: DataFrame, window_ms: int = 300_000) -> DataFrame:
    """Per two wallets: how often orders of one follow the other's, same coin and side,
    within the window, and how often it is the other way round.

    Orders meet by coin, side and stretch of time; each is looked up in its own stretch
    and the one before. ``lead_score`` is near 0 when neither leads.

    Two wallets may meet once only, so there can be far more pairs than fills. They are kept
    as pairs of numbers with the counts of both directions in one row, and get their names last.
    """
    side = F.lower("side")
    rows = fills.where(F.col("account").isNotNull() & side.isin("buy", "sell"))
    orders = rows.groupBy("account", "coin", side.alias("side"), "order_id").agg(F.min("timestamp_ms").alias("at"))
    orders = materialize(orders.drop("order_id"), "orders")
    wallets = orders.groupBy("account").agg(F.count("*").alias("orders"))
    wallets = materialize(wallets.withColumn("wallet", F.monotonically_increasing_id()), "wallets")

    keys = ["coin", "side", "stretch"]
    stretch = F.floor(F.col("at") / window_ms)
    orders = orders.join(wallets.drop("orders"), "account")
    first = orders.select("coin", "side", F.explode(F.array(stretch, stretch + 1)).alias("stretch"), F.col("wallet").alias("leader"), F.col("at").alias("led_at"))
    next_at = F.lead("led_at").over(Window.partitionBy(*keys, "leader").orderBy("led_at"))
    first = first.repartition(*keys).withColumn("next_at", next_at)
    second = orders.select("coin", "side", stretch.alias("stretch"), F.col("wallet").alias("follower"), "at")
    follows = (F.col("at") > F.col("led_at")) & (F.col("at") <= F.col("led_at") + window_ms) & (F.col("leader") != F.col("follower"))
    # An order that follows several of one leader's counts once, with the last of them.
    is_last = F.col("next_at").isNull() | (F.col("next_at") >= F.col("at"))
    up = F.col("leader") < F.col("follower")
    met = (
        first.join(second, keys).where(follows)
        .groupBy(F.least("leader", "follower").alias("low"), F.greatest("leader", "follower").alias("high"))
        .agg(
            F.count_if(up & is_last).alias("up_orders"), F.count_if(up).alias("up_pairs"),
            F.count_if(~up & is_last).alias("down_orders"), F.count_if(~up).alias("down_pairs"),
        )
    )
    # Rows that name the same few wallets are stored together, where their names take little room.
    met = met.repartition(F.col("low") % WALLET_GROUPS, F.col("high") % WALLET_GROUPS)
    way = lambda leader, follower, led, back: F.struct(
        F.col(leader).alias("leader_no"), F.col(follower).alias("follower_no"), F.col(f"{led}_orders").alias("led_orders"),
        F.col(f"{led}_pairs").alias("led_pairs"), F.col(f"{back}_pairs").alias("reverse_pairs"),
    )
    pairs = met.select(F.inline(F.array(way("low", "high", "up", "down"), way("high", "low", "down", "up")))).where("led_pairs > 0")
    leaders = wallets.select(F.col("wallet").alias("leader_no"), F.col("account").alias("leader"))
    followers = wallets.select(F.col("wallet").alias("follower_no"), F.col("account").alias("follower"), "orders")
    score = (F.col("led_pairs") - F.col("reverse_pairs")) / F.sqrt(F.col("led_pairs") + F.col("reverse_pairs"))
    return pairs.join(leaders, "leader_no").join(followers, "follower_no").select(
        "leader", "follower", "led_orders", (F.col("led_orders") / F.col("orders")).alias("led_share"),
        "led_pairs", "reverse_pairs", score.alias("lead_score"),
    )
