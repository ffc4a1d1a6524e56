"""Wallet segmentation: planted groups come back, and every wallet sits
nearest the mean of its own cluster."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regimekit.operators import kmeans
from regimekit.operators import segments as G
from regimekit.plans import inputs
from regimekit.plans import segments as P


def _planted(spark, per_group=12, seed=7):
    rng = random.Random(seed)
    rows, truth = [], {}
    for g in range(4):
        for i in range(per_group):
            account = f"0x{g}{i:03d}"
            centre = [10.0 * g if j == g else 0.0 for j in range(len(G.FEATURES))]
            rows.append((account, *[c + rng.uniform(-0.5, 0.5) for c in centre]))
            truth[account] = g
    cols = ", ".join(f"{c} double" for c in G.FEATURES)
    return spark.createDataFrame(rows, f"account string, {cols}"), truth


def test_kmeans_recovers_planted_groups(spark):
    scaled, truth = _planted(spark)
    got = {r.account: r.cluster for r in G.wallet_kmeans(scaled, k=4, starts=5, seed=42).collect()}
    assert set(got) == set(truth)
    for g in range(4):
        assert len({got[a] for a, t in truth.items() if t == g}) == 1
    assert sorted(set(got.values())) == [0, 1, 2, 3]
    assert got["0x0000"] == 0  # ids follow the smallest member account


def test_every_wallet_is_nearest_its_own_cluster_mean(spark, sf0001):
    scaled = P.standardize_features(spark, sf0001)
    assignment = G.wallet_kmeans(scaled, k=4, starts=5, seed=42)
    rows = scaled.join(assignment, "account").collect()
    x = np.array([[r[c] for c in G.FEATURES] for r in rows])
    c = np.array([r.cluster for r in rows])
    assert set(c) == {0, 1, 2, 3}
    means = np.array([x[c == k].mean(axis=0) for k in range(4)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(c)), c]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_a_better_start_wins_and_files_do_not_change_it(spark):
    scaled, _ = _planted(spark)
    again = scaled.repartition(5)
    costs = []
    for rows in (scaled, again):
        points, n = kmeans.vectors(rows, "account", G.FEATURES)
        assert n == 48
        costs.append({k: f.cost for k, f in kmeans.best_fits(points, [2, 4, 4, 4, 4, 4], seed=1).items()})
        points.unpersist()
    assert costs[0] == pytest.approx(costs[1]) and costs[0][4] < 48 * 7 / 12 * 1.5 < costs[0][2]


def test_equal_wallets_make_no_four_clusters(spark):
    cols = ", ".join(f"{c} double" for c in G.FEATURES)
    same = spark.createDataFrame([(f"0x{k}", *[1.0] * 7) for k in range(6)], f"account string, {cols}")
    with pytest.raises(ValueError, match="non-empty"):
        G.wallet_kmeans(same, k=4, starts=3)


def test_too_few_wallets_is_an_error(spark):
    scaled, _ = _planted(spark, per_group=1)
    small = scaled.limit(3)
    try:
        G.wallet_kmeans(small, k=4, starts=2)
    except ValueError as exc:
        assert "at least 4" in str(exc)
    else:
        raise AssertionError("expected an error for 3 wallets")


def test_cluster_summary_laws(spark, sf0001):
    seg = P.segmentation(spark, sf0001, starts=3)
    summary = seg.summary.collect()
    wallets = seg.profile.agg(F.count("*").alias("n"), F.sum("total_pnl").alias("t")).first()
    assert sum(r.traders for r in summary) == wallets.n
    assert abs(sum(r.total_cluster_pnl for r in summary) - wallets.t) < 1e-6 * max(1.0, abs(wallets.t))
    archetypes = seg.archetypes.select("cluster", "cluster_label").distinct().collect()
    labels = {r.cluster: r.cluster_label for r in summary}
    assert all(labels[r.cluster] == r.cluster_label for r in archetypes)


def test_cost_by_k_never_exceeds_the_one_cluster_cost(spark, sf0001):
    scaled = P.standardize_features(spark, sf0001)
    n = scaled.count()
    one = sum(scaled.agg(F.var_pop(c)).first()[0] * n for c in G.FEATURES)
    rows = G.kmeans_cost_by_k(scaled, range(2, 5), starts=2).collect()
    assert [r.k for r in rows] == [2, 3, 4]
    assert all(0.0 <= r.cost <= one + 1e-6 for r in rows)


@pytest.fixture(scope="module")
def segmented(spark, sf0001):
    return P.segmentation(spark, sf0001, starts=3)


def test_ranking_orders_all_archetypes_by_mean_pnl(segmented):
    ranked = G.archetype_ranking(segmented.summary).orderBy("rank").collect()
    means = [r.avg_wallet_pnl for r in ranked]
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4] and means == sorted(means, reverse=True)
    assert sum(r.traders for r in ranked) == segmented.profile.count()


def test_map_has_a_point_for_every_wallet(segmented):
    wallets = {r.account: r for r in segmented.profile.collect()}
    points = G.wallet_map(segmented.archetypes).collect()
    assert {p.account for p in points} == set(wallets) and len(points) == len(wallets)
    for p in points:
        w = wallets[p.account]
        assert (p.x, p.y) == (w.short_share, w.avg_roi) and math.isclose(p.size, 25 * math.log(1 + w.trades))


def test_archetypes_add_up_to_the_regimes(spark, sf0001, segmented):
    closed = inputs.closed(spark, sf0001)
    parts = G.cluster_regime_summary(closed, segmented.archetypes).groupBy("classification")
    found = {r[0]: r[1:] for r in parts.agg(F.sum("close_trades"), F.sum("total_pnl")).collect()}
    whole = closed.where("account is not null").groupBy("classification").agg(F.count("*"), F.sum("closed_pnl")).collect()
    assert found.keys() == {r[0] for r in whole}
    for name, closes, pnl in whole:
        assert found[name][0] == closes and math.isclose(found[name][1], pnl, rel_tol=1e-9, abs_tol=1e-6)


def test_later_wallets_get_the_nearest_earlier_cluster(spark):
    scaled, truth = _planted(spark)
    assignment = G.wallet_kmeans(scaled, k=4, starts=3)
    labels = assignment.select("cluster", F.concat(F.lit("label "), "cluster").alias("cluster_label")).distinct()
    later, later_truth = _planted(spark, per_group=3, seed=11)
    found = G.nearest_centre(later, G.cluster_centres(scaled, assignment), labels).collect()
    of = {r.account: r.cluster for r in assignment.collect()}
    assert len(found) == len(later_truth) == 12
    for r in found:
        assert r.cluster == next(of[a] for a, g in truth.items() if g == later_truth[r.account])
        assert r.cluster_label == f"label {r.cluster}" and 0 < r.distance < 2


def test_every_wallet_with_later_closes_is_scored(spark, sf0001):
    found = P.score_wallet_segments(spark, sf0001, starts=3)
    later = inputs.closed(spark, sf0001).where("date >= '2025-01-01' and account is not null").select("account").distinct()
    assert found.count() == later.count() == found.join(later, "account").count() > 0
