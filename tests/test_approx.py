"""Approximate and sampling jobs against exact brute-force answers."""

import bisect
import math

from pyspark.sql import functions as F

from regimekit.operators import wallets as W
from regimekit.plans import inputs
from regimekit.plans import regimes as P


def test_approx_traders_within_five_percent(spark, sf001):
    got = {r.classification: r for r in P.approx_traders_by_regime(spark, sf001).collect()}
    exact = inputs.closed(spark, sf001).groupBy("classification").agg(
        F.count_distinct("account").alias("t"), F.count("*").alias("n")
    )
    for r in exact.collect():
        assert got[r.classification].close_trades == r.n
        assert abs(got[r.classification].approx_traders - r.t) <= 0.05 * r.t


def test_approx_coin_traders_within_five_percent(spark, sf001):
    got = {r.coin: r for r in P.approx_coin_traders(spark, sf001).collect()}
    exact = inputs.fills(spark, sf001).groupBy("coin").agg(F.count_distinct("account").alias("t"), F.count("*").alias("n"))
    for r in exact.collect():
        assert got[r.coin].fills == r.n
        assert abs(got[r.coin].approx_wallets - r.t) <= 0.05 * r.t


def _rank_ok(values, v, target, tol):
    lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
    return lo - tol <= target <= hi + tol


def test_approx_regime_median_rank_within_one_percent(spark, sf001):
    got = {r.classification: r for r in P.approx_regime_median(spark, sf001).collect()}
    vals = {}
    for r in inputs.closed(spark, sf001).select("classification", "closed_pnl").collect():
        if r.closed_pnl is not None:
            vals.setdefault(r.classification, []).append(r.closed_pnl)
    for cls, vs in vals.items():
        vs.sort()
        row = got[cls]
        assert row.pnl_count == len(vs)
        assert _rank_ok(vs, row.approx_median_pnl, (len(vs) + 1) / 2, 0.01 * len(vs))


def test_approx_wallet_deciles_rank_within_one_percent(spark, sf001):
    rows = W.approx_wallet_pnl_quantiles(W.wallet_metrics(inputs.closed(spark, sf001))).collect()
    totals = sorted(r.total_pnl for r in W.wallet_metrics(inputs.closed(spark, sf001)).collect())
    assert [r.q for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    n = len(totals)
    for r in rows:
        assert r.wallets == n
        assert _rank_ok(totals, r.value, r.q * n, max(1.0, 0.01 * n))


def test_sample_is_reproducible_and_within_bounds(spark, sf001):
    a = P.sample_closing_trades(spark, sf001, 0.1, 7)
    b = P.sample_closing_trades(spark, sf001, 0.1, 7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    kept = {r.classification: r["count"] for r in a.groupBy("classification").count().collect()}
    for r in inputs.closed(spark, sf001).groupBy("classification").count().collect():
        n, f = r["count"], 0.1
        assert abs(kept.get(r.classification, 0) - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1


def test_sample_depends_on_content_and_keeps_each_class_in_bounds(spark, sf001):
    from regimekit.operators.regimes import sample_closing_trades
    from regimekit.plans import inputs

    closed = inputs.closed(spark, sf001).persist()
    sizes = {r[0]: r[1] for r in closed.groupBy("classification").count().collect()}
    for seed in (7, 49):
        once = sample_closing_trades(closed, 0.1, seed)
        again = sample_closing_trades(closed.repartition(5), 0.1, seed)
        assert sorted(map(str, once.collect())) == sorted(map(str, again.collect()))
        kept = {r[0]: r[1] for r in once.groupBy("classification").count().collect()}
        for name, n in sizes.items():
            assert abs(kept.get(name, 0) - n * 0.1) <= 3 * (n * 0.09) ** 0.5 + 1
    closed.unpersist()
