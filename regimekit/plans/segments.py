"""Segmentation jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

All of them share one computation: the wallet profile (one row per wallet,
materialized once), its standardized features, and the best-of-starts
k-means assignment. ``segmentation`` builds it once per call.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimekit.operators import segments as G
from regimekit.operators import wallets as W
from regimekit.plans import inputs
from regimekit.sources.tables import materialize, shared_work_dir, store

K = 4
STARTS = 50
SEED = 42


@dataclass
class Segmentation:
    profile: DataFrame  # wallet profile with regime PnL and antifragility (materialized)
    scaled: DataFrame  # standardized features
    assignment: DataFrame  # account, cluster
    summary: DataFrame  # cluster_summary with labels

    @property
    def labels(self) -> DataFrame:
        return G.cluster_labels(self.summary)

    @property
    def archetypes(self) -> DataFrame:
        return G.wallet_archetypes(self.profile, self.assignment, self.labels)


def segment_wallets(closed: DataFrame, k: int = K, starts: int = STARTS, seed: int = SEED) -> Segmentation:
    """Profile, scale and cluster the wallets of these closing trades."""
    profile = materialize(W.with_antifragility(W.wallet_regime_profile(closed)))
    scaled = G.standardize_features(G.wallet_features(profile))
    assignment = G.wallet_kmeans(scaled, k, starts, seed)
    summary = G.cluster_summary(profile, assignment)
    return Segmentation(profile, scaled, assignment, summary)


def segmentation(
    spark: SparkSession, tables_dir: str, k: int = K, starts: int = STARTS, seed: int = SEED
) -> Segmentation:
    return segment_wallets(inputs.closed(spark, tables_dir), k, starts, seed)


def _scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    wallets = W.wallet_metrics(inputs.closed(spark, tables_dir))
    return G.standardize_features(G.wallet_features(wallets))


def wallet_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven behavioural features of each wallet."""
    return G.wallet_features(W.wallet_metrics(inputs.closed(spark, tables_dir)))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet features z-scored with the population standard deviation."""
    return _scaled(spark, tables_dir)


def wallet_kmeans(
    spark: SparkSession, tables_dir: str, k: int = K, starts: int = STARTS, seed: int = SEED
) -> DataFrame:
    """Each wallet's behavioural cluster, best of many k-means starts."""
    return G.wallet_kmeans(_scaled(spark, tables_dir), k, starts, seed)


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: size, wallet PnL figures, mean measures and archetype label."""
    return segmentation(spark, tables_dir).summary


def cluster_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archetype label of each cluster."""
    return segmentation(spark, tables_dir).labels


def wallet_archetypes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the full 20-column wallet table with cluster and archetype label to
    ``out``, a new folder, and return the written rows."""
    return store(segmentation(spark, tables_dir).archetypes, out or shared_work_dir(spark, "wallets"))


def archetype_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archetypes by mean wallet PnL, rounded for the report."""
    return G.archetype_ranking(segmentation(spark, tables_dir).summary)


def wallet_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet, the points of the archetype bubble chart."""
    return G.wallet_map(segmentation(spark, tables_dir).archetypes)


def cluster_regime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regime performance per wallet archetype."""
    closed = inputs.closed(spark, tables_dir)
    seg = segment_wallets(closed)
    return G.cluster_regime_summary(closed, seg.archetypes)


def kmeans_cost_by_k(
    spark: SparkSession, tables_dir: str, k_min: int = 2, k_max: int = 10, starts: int = 10, seed: int = SEED
) -> DataFrame:
    """Lowest within-cluster cost found for each k, to choose the number of archetypes."""
    return G.kmeans_cost_by_k(_scaled(spark, tables_dir), range(k_min, k_max + 1), starts, seed)


def score_wallet_segments(
    spark: SparkSession,
    tables_dir: str,
    cutoff: date = date(2025, 1, 1),
    k: int = K,
    starts: int = STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign wallets active on or after ``cutoff`` to the clusters learned
    from closing trades before it, with the training scaling and labels."""
    closed = inputs.closed(spark, tables_dir)
    cut = F.lit(cutoff)
    train = segment_wallets(closed.where(F.col("date") < cut), k, starts, seed)
    train_features = G.wallet_features(train.profile)
    scaler = G.feature_scaler(train_features)
    centres = G.cluster_centres(train.scaled, train.assignment)
    later = W.wallet_metrics(closed.where(F.col("date") >= cut))
    scaled = G.apply_scaler(G.wallet_features(later), scaler)
    return G.nearest_centre(scaled, centres, train.labels)
