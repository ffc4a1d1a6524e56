"""How sure and how steady the differences between regimes are, who trades
against whom, and whether antifragile wallets stay ahead."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.functions import columns as C
from regimekit.operators.enrich import classified_days
from regimekit.schema import FEAR_REGIMES, GREED_REGIMES, REGIMES
from regimekit.sources.tables import materialize


def wallet_regime_consistency(closed: DataFrame) -> DataFrame:
    """Per wallet: in how many regimes it closed trades, how far its win rate and
    mean return differ between them, and its fewest closes in one. A spread needs
    values in two regimes. Every regime weighs the same."""
    per = closed.where(F.col("account").isNotNull()).groupBy("account", "classification").agg(
        F.count(F.lit(1)).alias("_n"), C.bool_share(F.col("is_win")).alias("_win"), F.avg("roi_trade").alias("_roi")
    )
    known = F.col("classification").isin(REGIMES)

    def spread(name: str):
        value = F.when(known, F.col(name))
        return F.when(F.count(value) >= 2, F.max(value) - F.min(value))

    return per.groupBy("account").agg(
        F.count_if(known).cast("int").alias("regimes"),
        spread("_win").alias("win_rate_spread"),
        spread("_roi").alias("avg_roi_spread"),
        F.min(F.when(known, F.col("_n"))).alias("min_closes"),
    )


def regime_edge_significance(closed: DataFrame) -> DataFrame:
    """For each two regimes with closes, the gap in mean return and its standard
    error when wallets, not trades, are independent.

    Returns are summed per (regime, wallet) first, so a wallet with a tenth of
    all trades is reduced within each task. Null accounts count as one wallet.
    """
    rows = closed.where(F.col("roi_trade").isNotNull() & F.col("classification").isin(REGIMES))
    sums = rows.groupBy("account", "classification").agg(F.sum("roi_trade").alias("_s"), F.count(F.lit(1)).alias("_n"))
    means = sums.groupBy("classification").agg(
        (F.sum("_s") / F.sum("_n")).alias("_mean"), F.sum("_n").alias("_all")
    )
    parts = sums.join(means, "classification").withColumn("_d", (F.col("_s") - F.col("_n") * F.col("_mean")) / F.col("_all"))
    wallets = parts.groupBy("account").agg(
        *[F.max(F.when(F.col("classification") == r, F.col("_d"))).alias(f"_d{i}") for i, r in enumerate(REGIMES)]
    )
    zero = F.lit(0.0)
    pairs = [
        F.struct(
            F.lit(REGIMES[i]).alias("regime_a"),
            F.lit(REGIMES[j]).alias("regime_b"),
            F.count_if(F.col(f"_d{i}").isNotNull() | F.col(f"_d{j}").isNotNull()).alias("wallets"),
            F.sum(F.pow(F.coalesce(f"_d{i}", zero) - F.coalesce(f"_d{j}", zero), 2)).alias("_squares"),
        )
        for i, j in combinations(range(len(REGIMES)), 2)
    ]
    a = means.select(F.col("classification").alias("regime_a"), F.col("_mean").alias("_a"))
    b = means.select(F.col("classification").alias("regime_b"), F.col("_mean").alias("_b"))
    error = F.sqrt(F.try_divide(F.col("wallets"), F.col("wallets") - 1) * F.col("_squares"))
    return (
        wallets.agg(F.array(*pairs).alias("_p"))
        .select(F.inline("_p"))
        .join(a, "regime_a")
        .join(b, "regime_b")
        .select(
            "regime_a",
            "regime_b",
            (F.col("_a") - F.col("_b")).alias("roi_gap"),
            "wallets",
            F.when(error < 1e-12, zero).otherwise(error).alias("standard_error"),
        )
        .withColumn("t_value", F.when(F.col("standard_error") > 0, F.col("roi_gap") / F.col("standard_error")))
    )


SAME_TRADE = ["trade_id", "transaction_hash", "coin", "execution_price", "size_tokens", "timestamp_ms"]


def fill_pairs(fills: DataFrame) -> DataFrame:
    """The buy and sell fills of one trade between two accounts, one row per
    pair, from typed fills without repeats. The date is the buy fill's, or the
    sell fill's if that is missing."""

    def of(side: str, account: str, prefix: str) -> DataFrame:
        rows = fills.where((F.upper("side") == side) & F.col("account").isNotNull())
        return rows.select(
            *SAME_TRADE,
            F.col("account").alias(account),
            F.col("trade_date").alias(f"{prefix}_date"),
            C.clean_double(F.abs("size_usd")).alias(f"{prefix}_volume"),
            F.col("closed_pnl").alias(f"{prefix}_pnl"),
        )

    pairs = of("BUY", "buyer", "buy").join(of("SELL", "seller", "sell"), SAME_TRADE).where("buyer != seller")
    date = F.coalesce("buy_date", "sell_date").alias("date")
    return pairs.select(
        *SAME_TRADE, date, "buyer", "seller", F.col("buy_volume").alias("volume"),
        F.col("buy_pnl").alias("buyer_pnl"), F.col("sell_pnl").alias("seller_pnl"),
    )


def counterparty_fill_pairs(pairs: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per regime, buyer and seller: how often and how much they traded with each
    other, and what each realized."""
    return pairs.join(classified_days(sentiment), "date").groupBy("classification", "buyer", "seller").agg(
        F.count(F.lit(1)).alias("pairs"),
        *[C.zero_if_null(F.sum(c)).alias(c) for c in ("volume", "buyer_pnl", "seller_pnl")],
    )


def antifragile_walk_forward(closed: DataFrame, limit: int = 5) -> DataFrame:
    """Do wallets picked by antifragility keep earning? For each month with
    earlier closes, the ``limit`` profitable wallets with the highest score so far
    are compared with all others by their results in that month.

    Closes are reduced to sums per wallet and month in one pass. A wallet's sums so
    far hold from the month after one it traded in up to the next such month.
    Scores that are equal to nine decimals tie.
    """
    pnl, regime = F.col("closed_pnl"), F.col("classification")
    of = lambda names: C.zero_if_null(F.sum(F.when(regime.isin(names), pnl)))
    sums = materialize(
        closed.where(F.col("account").isNotNull())
        .groupBy("account", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("closes"),
            C.zero_if_null(F.sum(pnl)).alias("pnl"),
            F.count_if("is_win").alias("wins"),
            F.sum("roi_trade").alias("roi"),
            F.count("roi_trade").alias("rois"),
            (of(FEAR_REGIMES) - of(GREED_REGIMES)).alias("edge"),
        ),
        "wallet-months",
    )
    months = sums.select("month").distinct()
    by_month = Window.partitionBy("account").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    first, last = F.add_months("month", 1), F.coalesce(F.lead("month").over(by_month), F.col("latest"))
    states = (
        sums.crossJoin(months.agg(F.max("month").alias("latest")))  # one row
        .select("account", F.sum("pnl").over(so_far).alias("pnl"), F.sum("edge").over(so_far).alias("edge"), first.alias("first"), last.alias("last"))
        .where("pnl > 0")
        .withColumn("month", F.explode(F.when(F.col("first") <= F.col("last"), F.expr("sequence(first, last, interval 1 month)"))))
    )
    best = Window.partitionBy("month").orderBy(F.desc(F.round(F.col("edge") / F.col("pnl"), 9)), "account")
    picks = states.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit).select("account", "month")
    picks = materialize(picks, "picks")

    measures = []
    for name, rows in (("picked", F.col("is_picked")), ("other", ~F.col("is_picked"))):
        total = lambda c, rows=rows: F.sum(F.when(rows, F.col(c)))
        measures += [
            F.coalesce(total("closes"), F.lit(0)).alias(f"{name}_closes"),
            C.zero_if_null(total("pnl")).alias(f"{name}_pnl"),
            F.try_divide(total("wins"), total("closes")).alias(f"{name}_win_rate"),
            F.try_divide(total("roi"), total("rois")).alias(f"{name}_avg_roi"),
        ]
    marked = sums.join(picks.withColumn("is_picked", F.lit(True)), ["account", "month"], "left").fillna(False, ["is_picked"])
    results = marked.groupBy("month").agg(F.count_if("is_picked").alias("active"), *measures)
    later = results.join(months.agg(F.min("month").alias("start")), F.col("month") > F.col("start")).drop("start")
    picked = picks.groupBy("month").agg(F.count(F.lit(1)).alias("picked"))
    columns = ["month", "picked", *(c for c in results.columns if c != "month")]
    return later.join(picked, "month", "left").fillna(0, ["picked"]).select(*columns)
