"""Rings of three wallets that all trade with each other.

Links lead from the wallet with fewer partners to the one with more, and a ring is
looked for from its wallet with the fewest. No wallet then has more than about the
square root of all links to combine, however many partners it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.functions import columns as C
from regimekit.sources.tables import materialize


def trading_links(pairs: DataFrame) -> DataFrame:
    """(a, b, pairs, sold, bought) for each two wallets, a before b: their trades and
    the volume that a sold to b and bought from b."""
    volume = lambda seller: C.zero_if_null(F.sum(F.when(F.col("seller") == F.col(seller), F.col("volume"))))
    named = pairs.select(F.least("buyer", "seller").alias("a"), F.greatest("buyer", "seller").alias("b"), "seller", "volume")
    return named.groupBy("a", "b").agg(F.count("*").alias("pairs"), volume("a").alias("sold"), volume("b").alias("bought"))


def circular_trading(pairs: DataFrame) -> DataFrame:
    """One row per ring, its wallets in ascending order, from matched fill pairs.

    ``circular_volume`` is what can have gone round: the smallest of the three volumes
    sold from each wallet to the next, in both directions together.
    """
    links = materialize(trading_links(pairs), "links")
    partners = links.select(F.explode(F.array("a", "b")).alias("wallet")).groupBy("wallet").agg(F.count("*").alias("partners"))
    of = lambda name: partners.select(F.col("wallet").alias(name), F.struct("partners", "wallet").alias(f"of_{name}"))
    ends = F.col("of_a"), F.col("of_b")
    steps = links.join(of("a"), "a").join(of("b"), "b").select(
        F.least(*ends)["wallet"].alias("low"), F.greatest(*ends)["wallet"].alias("high"), F.struct(*links.columns).alias("link")
    )
    steps = materialize(steps, "steps")
    first, second = (steps.select("low", F.col("high").alias(end), F.col("link").alias(f"to_{end}")) for end in ("a", "b"))
    closed = first.join(second, "low").where("a < b").join(links.select("a", "b", F.struct(*links.columns).alias("across")), ["a", "b"])
    ring = closed.select(F.array_sort(F.array("to_a", "to_b", "across")).alias("ring"))
    ab, ac, bc = (F.col("ring")[k] for k in range(3))
    return ring.select(
        ab["a"].alias("wallet_a"), ab["b"].alias("wallet_b"), bc["b"].alias("wallet_c"),
        (ab["pairs"] + ac["pairs"] + bc["pairs"]).alias("pairs"),
        sum((link[way] for link in (ac, bc) for way in ("sold", "bought")), ab["sold"] + ab["bought"]).alias("volume"),
        (F.least(ab["sold"], bc["sold"], ac["bought"]) + F.least(ab["bought"], bc["bought"], ac["sold"])).alias("circular_volume"),
    )
