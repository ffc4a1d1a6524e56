"""Behavioural segments of wallets: features, scaling, k-means and archetypes.

The clustering input has one row per wallet and seven numeric features.
Scaling uses one global aggregate (population mean and deviation) joined
back as a single broadcast row. All random starts of k-means advance together
(see ``operators.kmeans``); the fit with the lowest within-cluster cost whose
clusters are all non-empty wins. Cluster ids are renumbered by their smallest
member account, so they do not depend on the order in which a start happened to
place its centres.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimekit.functions import columns as C
from regimekit.functions.stats import exact_median
from regimekit.operators import kmeans
from regimekit.sources.tables import materialize

FEATURES = [
    "log_trades",
    "log_active_days",
    "log_coins",
    "log_volume",
    "win_rate",
    "avg_roi",
    "short_share",
]

# Archetype names, checked in this order; the first rule that holds wins.
PRECISION_SNIPERS = "Precision Snipers"
VOLUME_FIRST_SHORTS = "Volume-First Short Specialists"
DIVERSIFIED_SCALERS = "Diversified Alpha Scalers"
SWING_TRADERS = "Opportunistic Swing Traders"


def wallet_features(wallets: DataFrame) -> DataFrame:
    """The seven clustering features of each wallet: log1p of trades, active
    days, coins and volume; win rate; mean return (null as 0); short share."""
    return wallets.select(
        "account",
        F.log1p(F.col("trades").cast("double")).alias("log_trades"),
        F.log1p(F.col("active_days").cast("double")).alias("log_active_days"),
        F.log1p(F.col("coins").cast("double")).alias("log_coins"),
        F.log1p(F.col("total_volume")).alias("log_volume"),
        F.col("win_rate"),
        F.coalesce(F.col("avg_roi"), F.lit(0.0)).alias("avg_roi"),
        F.col("short_share"),
    )


def feature_scaler(features: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """One row holding each feature's mean (``<f>_mean``) and population
    standard deviation (``<f>_sd``, null when the feature is constant)."""
    aggs = []
    for c in cols:
        aggs += [
            F.avg(c).alias(f"{c}_mean"),
            F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(f"{c}_sd"),
        ]
    return features.agg(*aggs)


def apply_scaler(features: DataFrame, scaler: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Z-score each feature with the given means and deviations; a feature
    that was constant when the scaler was fitted becomes 0. The scaler is a
    single row, broadcast to every task."""
    joined = features.crossJoin(F.broadcast(scaler))
    return joined.select(
        "account",
        *[
            F.coalesce(
                F.try_divide(F.col(c) - F.col(f"{c}_mean"), F.col(f"{c}_sd")), F.lit(0.0)
            ).alias(c)
            for c in cols
        ],
    )


def standardize_features(features: DataFrame) -> DataFrame:
    """Z-score every feature across all wallets with the population standard
    deviation; a feature constant across wallets becomes 0."""
    return apply_scaler(features, feature_scaler(features))


def renumber_clusters(assigned: DataFrame, raw: str = "_c") -> DataFrame:
    """Replace raw cluster ids by 0..k-1 in the order of each cluster's
    smallest member account. The mapping has one row per cluster."""
    firsts = assigned.groupBy(raw).agg(F.min("account").alias("_first"))
    mapping = firsts.select(
        raw, (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias("cluster")
    )
    return assigned.join(F.broadcast(mapping), raw).drop(raw)


def wallet_kmeans(
    scaled: DataFrame, k: int = 4, starts: int = 50, seed: int = 42, max_iter: int = 300
) -> DataFrame:
    """Assign each wallet one of ``k`` clusters by Euclidean k-means on its
    standardized features, best of ``starts`` random starts. Fewer than ``k``
    wallets is an error."""
    points, n = kmeans.vectors(scaled, "account", FEATURES)
    try:
        if n < k:
            raise ValueError(f"k-means needs at least {k} wallets, found {n}")
        fits = kmeans.best_fits(points, [k] * starts, seed, max_iter)
        if k not in fits:
            raise ValueError(f"no start found {k} non-empty clusters among {n} wallets")
        raw = kmeans.assigned(points, "account", fits[k]).withColumnRenamed("cluster", "_c")
        return materialize(renumber_clusters(materialize(raw)).select("account", "cluster"))
    finally:
        points.unpersist()


def kmeans_cost_by_k(
    scaled: DataFrame, ks: Sequence[int] = range(2, 11), starts: int = 10, seed: int = 42, max_iter: int = 300
) -> DataFrame:
    """Lowest within-cluster cost found for each ``k`` (up to the wallet
    count), from ``starts`` starts each, to choose the number of archetypes."""
    points, n = kmeans.vectors(scaled, "account", FEATURES)
    ks = [int(k) for k in ks if k <= n]
    fits = kmeans.best_fits(points, [k for k in ks for _ in range(starts)], seed, max_iter) if ks else {}
    points.unpersist()
    if missing := [k for k in ks if k not in fits]:
        raise ValueError(f"no start settled on {missing[0]} non-empty clusters among {n} wallets")
    return scaled.sparkSession.createDataFrame([(k, k, fits[k].cost) for k in ks], "k int, clusters int, cost double")


CLUSTER_MEASURES = [
    ("avg_trades", "trades"),
    ("avg_win_rate", "win_rate"),
    ("avg_roi", "avg_roi"),
    ("avg_short_share", "short_share"),
    ("avg_active_days", "active_days"),
    ("avg_coins", "coins"),
    ("avg_volume", "total_volume"),
]


def cluster_measures(wallets: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per cluster: wallets, total, mean and exact median wallet PnL, and the
    unweighted means of the wallet measures (means of means)."""
    members = wallets.join(assignment, "account")
    summary = members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("traders"),
        C.zero_if_null(F.sum("total_pnl")).alias("total_cluster_pnl"),
        F.avg("total_pnl").alias("avg_wallet_pnl"),
        *[F.avg(F.col(src).cast("double")).alias(name) for name, src in CLUSTER_MEASURES],
    )
    med = exact_median(members, ["cluster"], "total_pnl", "median_wallet_pnl")
    return summary.join(med, "cluster").select(
        "cluster",
        "traders",
        "total_cluster_pnl",
        "avg_wallet_pnl",
        "median_wallet_pnl",
        *[name for name, _ in CLUSTER_MEASURES],
    )


def label_rule(volume_median: Column) -> Column:
    """The archetype of a cluster row by the ordered rules; every comparison
    is strict and a null mean return fails the rules that test it."""
    roi = F.col("avg_roi")
    return (
        F.when((roi > F.lit(0.20)) & (F.col("avg_trades") < F.lit(500)), F.lit(PRECISION_SNIPERS))
        .when(
            (F.col("avg_short_share") > F.lit(0.75)) & (F.col("avg_volume") > volume_median),
            F.lit(VOLUME_FIRST_SHORTS),
        )
        .when((F.col("avg_coins") > F.lit(40)) & (roi > F.lit(0.04)), F.lit(DIVERSIFIED_SCALERS))
        .otherwise(F.lit(SWING_TRADERS))
    )


def with_cluster_labels(measures: DataFrame) -> DataFrame:
    """Add ``cluster_label``; the volume median is over clusters (k rows)."""
    median = measures.agg(F.median("avg_volume").alias("_vm"))
    labelled = measures.crossJoin(F.broadcast(median))
    return labelled.withColumn("cluster_label", label_rule(F.col("_vm"))).drop("_vm")


def cluster_summary(wallets: DataFrame, assignment: DataFrame) -> DataFrame:
    return with_cluster_labels(cluster_measures(wallets, assignment))


def cluster_labels(summary: DataFrame) -> DataFrame:
    return summary.select("cluster", "cluster_label")


def wallet_archetypes(scored_profile: DataFrame, assignment: DataFrame, labels: DataFrame) -> DataFrame:
    """The 20-column wallet table: profile, regime PnL, antifragility,
    cluster and that cluster's label (joined by cluster id, never by label)."""
    return scored_profile.join(assignment, "account").join(F.broadcast(labels), "cluster").select(
        *scored_profile.columns, "cluster", "cluster_label"
    )


def archetype_ranking(summary: DataFrame) -> DataFrame:
    """Clusters by mean wallet PnL, best first (ties by label, then id), with
    size and seven means rounded to 4 places after ranking."""
    w = Window.orderBy(F.desc_nulls_last("avg_wallet_pnl"), F.asc("cluster_label"), F.asc("cluster"))
    return summary.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "cluster_label",
        "traders",
        *[
            C.round_half_even(F.col(c)).alias(c)
            for c in (
                "avg_wallet_pnl",
                "avg_trades",
                "avg_win_rate",
                "avg_roi",
                "avg_short_share",
                "avg_coins",
            )
        ],
    )


def wallet_map(archetypes: DataFrame) -> DataFrame:
    """The bubble chart's points: label, x = short share, y = mean return,
    size = 25 * ln(1 + trades)."""
    return archetypes.select(
        "account",
        "cluster_label",
        F.col("short_share").alias("x"),
        F.col("avg_roi").alias("y"),
        (F.lit(25.0) * F.log1p(F.col("trades").cast("double"))).alias("size"),
    )


def cluster_centres(scaled: DataFrame, assignment: DataFrame) -> DataFrame:
    """Mean standardized feature vector of each cluster's members (k rows)."""
    return scaled.join(assignment, "account").groupBy("cluster").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in FEATURES]
    )


def nearest_centre(scaled: DataFrame, centres: DataFrame, labels: DataFrame) -> DataFrame:
    """Each wallet's nearest centre by Euclidean distance (ties to the lower
    id) with that cluster's label. The centre table has k rows and is
    broadcast, so each wallet is compared with k centres inside its task."""
    d2 = None
    for c in FEATURES:
        term = (F.col(c) - F.col(f"_m_{c}")) ** 2
        d2 = term if d2 is None else d2 + term
    pairs = scaled.crossJoin(F.broadcast(centres)).select("account", "cluster", d2.alias("_d2"))
    best = pairs.groupBy("account").agg(F.min(F.struct("_d2", "cluster")).alias("_b"))
    return best.select(
        "account", F.col("_b.cluster").alias("cluster"), F.sqrt(F.col("_b._d2")).alias("distance")
    ).join(F.broadcast(labels), "cluster").select("account", "cluster", "cluster_label", "distance")


def cluster_regime_summary(closed: DataFrame, archetypes: DataFrame) -> DataFrame:
    """Regime performance per wallet cluster.

    Closes are first reduced to one row per (wallet, class) with mergeable
    partial sums, map-side combined, so a wallet holding a large share of the
    fills is summed inside each task; only those partials are joined to the
    wallet table. Distinct traders then equal the number of partial rows.
    """
    partial = closed.where(F.col("account").isNotNull()).groupBy("account", "classification").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("closed_pnl").alias("_pnl"),
        F.count("closed_pnl").alias("_pnl_n"),
        F.sum(F.coalesce(F.col("is_win"), F.lit(False)).cast("long")).alias("_wins"),
        F.sum("roi_trade").alias("_roi"),
        F.count("roi_trade").alias("_roi_n"),
        F.sum("abs_notional").alias("_vol"),
    )
    tagged = partial.join(archetypes.select("account", "cluster", "cluster_label"), "account")
    n = F.sum("_n")
    return tagged.groupBy("cluster", "cluster_label", "classification").agg(
        n.alias("close_trades"),
        F.count(F.lit(1)).alias("traders"),
        C.zero_if_null(F.sum("_pnl")).alias("total_pnl"),
        F.try_divide(F.sum("_pnl"), F.sum("_pnl_n")).alias("avg_pnl"),
        (F.sum("_wins") / n).alias("win_rate"),
        F.try_divide(F.sum("_roi"), F.sum("_roi_n")).alias("avg_roi"),
        C.zero_if_null(F.sum("_vol")).alias("gross_volume"),
    )
