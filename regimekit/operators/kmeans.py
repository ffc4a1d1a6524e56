"""Euclidean k-means from many random starts, which advance together.

The points stay in Spark. Each round is one aggregation over them for all
starts at once: every task compares its points with the centres of all starts
and hands on one sum for each cluster. The driver only holds the centres. First
centres are drawn one after the other, each with a probability in proportion to
the squared distance from those already drawn. Draws depend on a point's key and
the seed, so neither files nor partitions change them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.sources.tables import materialize

#: Points of a partition. Each round is one pass over the points, so more
#: partitions than this only add scheduling.
POINTS_PER_PARTITION = 50_000
#: Squared distance under which a centre counts as settled. Sums from several
#: partitions differ in their last digits from round to round.
SETTLED = 1e-20


@dataclass
class Fit:
    """The centres that one start settled on and the squared distances to them."""

    cost: float
    start: int
    centres: np.ndarray


def vectors(points: DataFrame, name: str, columns: Sequence[str]) -> tuple[DataFrame, int]:
    """(name, key, x) of the points, cached over a stored table, and their number."""
    x = F.array(*(F.col(c).cast("double") for c in columns))
    stored = materialize(points.select(name, F.xxhash64(name).alias("key"), x.alias("x")), "points")
    count = stored.count()
    return stored.coalesce(-(-max(count, 1) // POINTS_PER_PARTITION)).persist(), count


def squared(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances (points, starts, clusters) to centres (starts, clusters, features)."""
    total = np.zeros((len(x), *centres.shape[:2]))
    for k in range(x.shape[1]):
        total += (x[:, k, None, None] - centres[None, :, :, k]) ** 2
    return total


def uniform(keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """A number between 0 and 1 for each key and salt."""
    x = keys.astype(np.uint64)[:, None] ^ (salts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) / 2.0**53 + 2.0**-54


def first_centres(points: DataFrame, sizes: Sequence[int], seed: int) -> np.ndarray:
    """(starts, most clusters, features); clusters that a start lacks are infinite."""
    centres = None
    for step in range(max(sizes)):
        salts = (seed + np.arange(len(sizes))) * 1000 + step

        def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                x = np.stack(frame["x"])
                away = 1.0 if step == 0 else squared(x, centres).min(axis=2)
                with np.errstate(divide="ignore"):
                    wait = -np.log(uniform(frame["key"].to_numpy(), salts)) / away  # the shortest wait wins
                first = wait.argmin(axis=0)
                yield pd.DataFrame({"start": np.arange(len(sizes)), "wait": wait.min(axis=0), "x": list(x[first])})

        drawn = points.select("key", "x").mapInPandas(draw, "start int, wait double, x array<double>")
        rows = drawn.groupBy("start").agg(F.min_by("x", F.struct("wait", "x")).alias("x")).collect()
        found = np.array([r.x for r in sorted(rows)])[:, None]
        found[np.array(sizes) <= step] = np.inf
        centres = found if step == 0 else np.concatenate([centres, found], axis=1)
    return centres


def totals(points: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each start and cluster: its points, their squared distances and their sums."""
    starts, clusters, features = centres.shape
    names = ["n", "cost", *(f"x{k}" for k in range(features))]

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.stack(frame["x"])
            away = squared(x, centres)
            cell = (away.argmin(axis=2) + np.arange(starts) * clusters).ravel()
            weights = [None, away.min(axis=2).ravel(), *(np.repeat(c, starts) for c in x.T)]
            sums = [np.bincount(cell, w, starts * clusters).astype(float) for w in weights]
            yield pd.DataFrame({"cell": np.arange(starts * clusters), **dict(zip(names, sums, strict=True))})

    parts = points.select("x").mapInPandas(add, f"cell int, {', '.join(f'{n} double' for n in names)}")
    rows = sorted(parts.groupBy("cell").agg(*(F.sum(n) for n in names)).collect())
    table = np.array(rows, dtype=float)[:, 1:].reshape(starts, clusters, -1)
    return table[:, :, 0], table[:, :, 1].sum(axis=1), table[:, :, 2:]


def best_fits(points: DataFrame, sizes: Sequence[int], seed: int, max_iter: int = 300) -> dict[int, Fit]:
    """The fit of lowest cost for each number of clusters, from one start for each
    entry of ``sizes``.

    A start counts if it settles within ``max_iter`` rounds with no cluster empty;
    a number of clusters without such a start is left out. Equal costs: the
    earlier start.
    """
    centres, active, best = first_centres(points, sizes, seed), np.arange(len(sizes)), {}
    for _ in range(max_iter):
        if not len(active):
            break
        n, cost, sums = totals(points, centres[active])
        old = centres[active]
        with np.errstate(invalid="ignore", divide="ignore"):
            new = np.where(n[:, :, None] > 0, sums / n[:, :, None], old)
            moved = np.where(np.isinf(old), 0.0, (new - old) ** 2).sum(axis=2).max(axis=1)
        centres[active] = new
        for k in np.flatnonzero(moved <= SETTLED):
            start = int(active[k])
            size = sizes[start]
            fit = Fit(float(cost[k]), start, new[k, :size])
            if n[k, :size].all() and (size not in best or (fit.cost, start) < (best[size].cost, best[size].start)):
                best[size] = fit
        active = active[moved > SETTLED]
    return best


def assigned(points: DataFrame, name: str, fit: Fit) -> DataFrame:
    """(name, cluster): the nearest centre of each point, ties to the first."""

    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            near = squared(np.stack(frame["x"]), fit.centres[None]).argmin(axis=2)[:, 0]
            yield pd.DataFrame({name: frame[name], "cluster": near})

    kind = points.schema[name].dataType.simpleString()
    return points.select(name, "x").mapInPandas(nearest, f"`{name}` {kind}, cluster int")
