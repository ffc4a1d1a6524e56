"""When a wallet's way of trading changed.

A wallet's days with closes are cut into stretches within which it trades alike. The
best cuts leave the least variation within stretches, with a price on each further
cut that keeps chance from making any. Days are summed up in Spark; a wallet's days,
which its history bounds, are cut in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.functions import columns as C

#: What describes a day: closes and USD per close as logarithms, shares as they are.
TRAITS = ["closes", "size", "short_share", "win_rate"]
#: Fewest days with closes in a stretch.
SHORTEST = 5


def best_cuts(x: np.ndarray, price: float, shortest: int = SHORTEST) -> list[int]:
    """Where to cut rows so that squared distances to the means of the stretches, and
    ``price`` for each cut, are least. A stretch has at least ``shortest`` rows."""
    total = np.concatenate([np.zeros((1, x.shape[1])), x.cumsum(axis=0)])
    squares = np.concatenate([[0.0], (x**2).sum(axis=1).cumsum()])
    cost, start = np.full(len(x) + 1, np.inf), np.zeros(len(x) + 1, int)
    cost[0] = -price
    for end in range(shortest, len(x) + 1):
        k = np.arange(end - shortest + 1)
        within = squares[end] - squares[k] - ((total[end] - total[k]) ** 2).sum(axis=1) / (end - k)
        every = cost[k] + within + price
        start[end] = every.argmin()
        cost[end] = every[start[end]]
    cuts, at = [], len(x)
    while np.isfinite(cost[at]) and start[at] > 0:
        at = int(start[at])
        cuts.append(at)
    return cuts[::-1]


def in_noise(x: np.ndarray) -> np.ndarray:
    """Each column in units of its variation from day to day, which a lasting change
    hardly adds to. Columns that never vary become 0."""
    noise = np.sqrt((np.diff(x, axis=0) ** 2).mean(axis=0) / 2)
    return np.divide(x - x.mean(axis=0), noise, out=np.zeros_like(x), where=noise > 1e-9)


def wallet_change_points(closed: DataFrame, strictness: float = 2.0) -> DataFrame:
    """(account, changed_on, days_before, days_after, and each trait before and after),
    one row for each change.

    ``changed_on`` is the first day of the new stretch; before and after are the means
    over the days of the stretches on both sides. A change counts if it explains more
    than ``strictness`` times the number of traits times the logarithm of the days.
    Wallets with fewer than ten days with closes have none. Null accounts are left out.
    """
    names = [f"{t}_{side}" for t in TRAITS for side in ("before", "after")]
    volume = C.zero_if_null(F.sum(C.clean_double(F.col("abs_notional"))))
    days = closed.where("account is not null").groupBy("account", "date").agg(
        F.count("*").cast("double").alias("closes"), (volume / F.count("*")).alias("size"),
        C.bool_share(F.col("exposure_side") == "Short").alias("short_share"), C.bool_share(F.col("is_win")).alias("win_rate"),
    )

    def changes(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("date", ignore_index=True)
        found = []
        if len(frame) >= 2 * SHORTEST:
            x = frame[TRAITS].to_numpy(float)
            cuts = best_cuts(in_noise(np.column_stack([np.log1p(x[:, :2]), x[:, 2:]])), strictness * len(TRAITS) * np.log(len(x)))
            edges = [0, *cuts, len(x)]
            for a, b, c in zip(edges, edges[1:], edges[2:], strict=False):
                means = np.column_stack([x[a:b].mean(axis=0), x[b:c].mean(axis=0)]).ravel()
                found.append((frame["account"][0], frame["date"][b], b - a, c - b, *means))
        return pd.DataFrame(found, columns=["account", "changed_on", "days_before", "days_after", *names])

    schema = f"account string, changed_on date, days_before int, days_after int, {', '.join(f'{n} double' for n in names)}"
    return days.groupBy("account").applyInPandas(changes, schema)
