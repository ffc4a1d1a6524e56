"""How likely each wallet is to earn in the coming month.

A wallet's share of months with a profit is drawn towards that of all wallets. How
far follows from the past of all wallets: the more their shares differ beyond chance,
the more a wallet's own months count. Each month uses earlier months only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Least and largest part of the variation between months that is put down to wallets.
LEAST, MOST = 0.01, 0.99


def next_month_wallet_forecast(closed: DataFrame) -> DataFrame:
    """(month, account, probability, base_rate, earned), a row for each month and account
    with closes before it, up to the month after the last close.

    ``earned`` is whether the account's PnL of the month was positive, null if it had no
    closes then. ``base_rate`` is that share among all earlier months of all accounts.
    """
    month = F.months_between(F.trunc("date", "month"), F.lit("1970-01-01").cast("date")).cast("int")
    pnl = F.sum(F.coalesce("closed_pnl", F.lit(0.0)))
    results = closed.where("account is not null").groupBy("account", month.alias("at")).agg((pnl > 0).alias("earned"))
    last = results.agg((F.max("at") + 1).alias("last"))  # one row
    first = results.groupBy("account").agg(F.min("at").alias("first"))
    # One row for each account and month of history; the months bound an account's rows.
    every = first.crossJoin(F.broadcast(last)).select("account", F.explode(F.sequence("first", "last")).alias("at"))
    before = Window.partitionBy("account").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    past = every.join(results, ["account", "at"], "left").select(
        "account", "at", "earned", F.count("earned").over(before).alias("n"), F.count_if("earned").over(before).alias("wins")
    ).where("n > 0")

    n, wins, wallets = F.sum("n"), F.sum("wins"), F.count("*")
    chance = wins / n * (1 - wins / n)
    # Sum over wallets of n * (own share - common share)^2, against what chance alone gives.
    spread = F.try_divide(F.sum(F.col("wins") * F.col("wins") / F.col("n")) - wins * wins / n, chance) - (wallets - 1)
    part = F.try_divide(spread, n - F.sum(F.col("n") * F.col("n")) / n - (wallets - 1))
    part = F.least(F.greatest(F.coalesce(part, F.lit(LEAST)), F.lit(LEAST)), F.lit(MOST))
    common = past.groupBy("at").agg((wins / n).alias("base_rate"), ((1 - part) / part).alias("weight"))
    probability = (F.col("wins") + F.col("weight") * F.col("base_rate")) / (F.col("n") + F.col("weight"))
    return past.join(common, "at").select(
        F.add_months(F.lit("1970-01-01").cast("date"), F.col("at")).alias("month"), "account", probability.alias("probability"), "base_rate", "earned"
    )
