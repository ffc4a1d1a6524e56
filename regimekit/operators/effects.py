"""How much of each regime's edge is left once wallets and coins are accounted for.

A return is explained as the sum of a wallet, a coin and a regime effect by least
squares. The wallets, of which there can be very many, are taken out within Spark:
each task adds its wallets' share to the equations of coins and regimes. Those are
as many as an exchange has coins, and are solved on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.sources.tables import materialize

BASE = "Neutral"
OTHERS = ("Extreme Fear", "Fear", "Greed", "Extreme Greed")


def _equations(wallets: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Normal equations of ``size`` coins and the regimes, with wallet effects taken out,
    from a row for each wallet: lists of coin, regime, count and sum of returns."""
    width = size + len(OTHERS)

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width + 1))
        for frame in frames:
            for cells in frame["cells"]:
                coin, regime, n, y = (np.array([c[k] for c in cells]) for k in ("coin", "regime", "n", "y"))
                used, place = np.unique(np.concatenate([coin, size + regime[regime >= 0]]), return_inverse=True)
                x = np.zeros((len(cells), len(used)))
                x[np.arange(len(cells)), place[: len(cells)]] = 1
                x[np.flatnonzero(regime >= 0), place[len(cells) :]] = 1
                away = x - n @ x / n.sum()
                total[np.ix_(used, used)] += (away * n[:, None]).T @ away
                total[used, width] += away.T @ (y - n * y.sum() / n.sum())
        at = np.nonzero(total)
        yield pd.DataFrame({"i": at[0], "j": at[1], "v": total[at]})

    parts = wallets.mapInPandas(add, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    whole = np.zeros((width, width + 1))
    whole[parts["i"], parts["j"]] = parts["v"]
    return whole[:, :width], whole[:, width]


def regime_effect_adjusted(closed: DataFrame) -> DataFrame:
    """Per regime but Neutral: its closes, how far their mean return is from that of
    Neutral, and how far with wallets and coins held equal.

    Closes without a return or of another class are left out; those without an account
    count as one wallet. Without closes in Neutral there is nothing to compare with, and
    no row. If several solutions are equally good, the smallest is taken.
    """
    rows = closed.where(F.col("roi_trade").isNotNull() & F.col("classification").isin(BASE, *OTHERS))
    cells = rows.groupBy("account", "coin", "classification").agg(F.count("*").cast("double").alias("n"), F.sum("roi_trade").alias("y"))
    cells = materialize(cells, "cells")
    coins = cells.select("coin").distinct().withColumn("at", (F.row_number().over(Window.orderBy("coin")) - 1).cast("int"))
    coins = materialize(coins, "coins")
    regime = F.array_position(F.array(*(F.lit(r) for r in OTHERS)), F.col("classification")).cast("int") - 1
    listed = F.collect_list(F.struct(F.col("at").alias("coin"), regime.alias("regime"), "n", "y")).alias("cells")
    known = cells.join(coins, cells["coin"].eqNullSafe(coins["coin"]))
    left, right = _equations(known.groupBy("account").agg(listed), coins.count())
    scale = np.sqrt(np.where(left.diagonal() > 0, left.diagonal(), 1))
    effects = np.linalg.lstsq(left / np.outer(scale, scale), right / scale)[0] / scale
    adjusted = cells.sparkSession.createDataFrame(list(zip(OTHERS, effects[-len(OTHERS) :].tolist(), strict=True)), "classification string, adjusted_gap double")
    means = cells.groupBy("classification").agg(F.sum("n").cast("long").alias("close_trades"), (F.sum("y") / F.sum("n")).alias("mean"))
    base = means.where(F.col("classification") == BASE).select(F.col("mean").alias("base"))  # one row, or none
    return means.crossJoin(F.broadcast(base)).join(adjusted, "classification").select(
        "classification", "close_trades", (F.col("mean") - F.col("base")).alias("raw_gap"), "adjusted_gap"
    )
