"""Intervals, sessions, rings and changes, against reference SQL, brute force and by hand."""

from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from regimekit.functions.stats import exact_quantiles
from regimekit.operators import activity_sql as SQL
from regimekit.operators import changes, rings, sessions
from regimekit.plans import inputs, regimes, wallets
from tests.oracle import assert_same

CASES = [
    (regimes.regime_median_intervals, SQL.REGIME_MEDIAN_INTERVALS_SQL),
    (regimes.session_regime_summary, SQL.SESSION_REGIME_SUMMARY_SQL),
    (wallets.trading_sessions, SQL.TRADING_SESSIONS_SQL),
    (wallets.circular_trading, SQL.CIRCULAR_TRADING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_quantiles_of_groups_at_their_own_shares(spark):
    rng = np.random.default_rng(1)
    values = {"a": rng.normal(size=5000).round(2), "b": np.arange(3.0), None: np.array([7.0])}
    rows = [(k, float(v)) for k, vs in values.items() for v in vs] + [("a", None), ("a", float("nan")), ("c", None)]
    shares = {"a": (0.013, 0.9), "b": (0.0, 1.0), None: (0.4, 0.6), "c": (0.5, 0.5)}
    found = exact_quantiles(
        spark.createDataFrame(rows, "k string, v double"), ["k"], "v",
        spark.createDataFrame([(k, *p) for k, p in shares.items()], "k string, low double, high double"), ["low", "high"], accuracy=100,
    )
    at = lambda k, p: np.sort(values[k])[max(1, int(np.ceil(round(p * len(values[k]), 6)))) - 1]
    assert {r.k: (r.low, r.high) for r in found.collect()} == {k: (at(k, shares[k][0]), at(k, shares[k][1])) for k in values}


def test_sessions_join_past_midnight_and_end_after_a_pause(spark):
    minute, midnight = 60_000, 86_400_000
    times = [midnight - 20 * minute, midnight + 10 * minute, midnight + 40 * minute, midnight + 70 * minute + 1]
    rows = [("a", t, k, 2.0 * k, 10.0, date(1970, 1, 1)) for k, t in enumerate(times)] + [(None, 5, 9, 1.0, 1.0, None), ("b", 5, 9, None, None, None)]
    fills = spark.createDataFrame(rows, "account string, timestamp_ms long, trade_id long, closed_pnl double, size_usd double, trade_date date")
    index = spark.createDataFrame([(date(1970, 1, 1), 1, "Fear")], "date date, timestamp long, classification string")
    found = sorted(sessions.trading_sessions(fills, index).collect(), key=lambda r: (r.account, r.started_at))
    assert [(r.account, r.classification, r.fills, r.closes, r.volume, r.pnl) for r in found] == [
        ("a", "Fear", 3, 2, 30.0, 6.0), ("a", "Fear", 1, 1, 10.0, 6.0), ("b", None, 1, 1, 0.0, 0.0),
    ]
    assert found[0].ended_at - found[0].started_at == timedelta(hours=1)
    assert found[2].started_at == datetime(1970, 1, 1, 0, 0, 0, 5000)


def test_rings_of_random_trades(spark):
    rng = np.random.default_rng(3)
    # Wallet 0 trades with everyone.
    trades = {(int(a), int(b)) for a, b in rng.integers(0, 30, (120, 2)) if a != b} | {(0, b) for b in range(1, 30)}
    rows = [(f"w{a:02}", f"w{b:02}", float(a + b)) for a, b in trades]
    found = {(r.wallet_a, r.wallet_b, r.wallet_c): r for r in rings.circular_trading(spark.createDataFrame(rows, "buyer string, seller string, volume double")).collect()}
    sold = {(s, b): v for b, s, v in rows}
    both = lambda x, y: (x, y) in sold or (y, x) in sold
    names = sorted({n for r in rows for n in r[:2]})
    wanted = [t for t in combinations(names, 3) if all(both(*p) for p in combinations(t, 2))]
    assert sorted(found) == wanted and wanted
    for a, b, c in wanted:
        ways = [[sold.get(step, 0.0) for step in way] for way in (((a, b), (b, c), (c, a)), ((b, a), (c, b), (a, c)))]
        assert found[a, b, c].circular_volume == sum(map(min, ways)) and found[a, b, c].volume == sum(map(sum, ways))


def test_cuts_are_the_best_of_all(spark):
    rng = np.random.default_rng(5)
    within = lambda x: ((x - x.mean(axis=0)) ** 2).sum()
    for _ in range(20):
        x, price = rng.normal(size=(11, 2)) + 3 * (np.arange(11) >= rng.integers(2, 9))[:, None], 4.0
        every = [c for n in range(5) for c in combinations(range(1, 11), n) if min(np.diff([0, *c, 11])) >= 2]
        cost = lambda cuts: sum(within(part) for part in np.split(x, cuts)) + price * len(cuts)
        assert changes.best_cuts(x, price, 2) == list(min(every, key=cost))


def test_a_lasting_change_is_found_and_chance_is_not(spark):
    rng, first, rows = np.random.default_rng(8), date(2024, 1, 1), []
    for day in range(120):
        for wallet in ("steady", "changed", None):
            late = wallet == "changed" and day >= 70
            for _ in range(int(rng.integers(3, 9))):
                size = float(np.exp(rng.normal(9 if late else 6, 0.5)))
                rows.append((wallet, first + timedelta(day), size, "Short" if rng.random() < (0.9 if late else 0.2) else "Long", bool(rng.random() < 0.5)))
    rows += [("new", first, 1.0, None, None)] * 3 + [("same", first + timedelta(d), 1.0, "Long", True) for d in range(30)]
    closed = spark.createDataFrame(rows, "account string, date date, abs_notional double, exposure_side string, is_win boolean")
    found = changes.wallet_change_points(closed).collect()
    assert [(r.account, r.changed_on, r.days_before, r.days_after) for r in found] == [("changed", first + timedelta(70), 70, 50)]
    assert found[0].short_share_before < 0.3 < 0.8 < found[0].short_share_after and found[0].size_after > 5 * found[0].size_before


def test_less_strict_finds_more(spark, sf001):
    strict, loose = (changes.wallet_change_points(inputs.closed(spark, sf001), s).collect() for s in (2.0, 0.5))
    assert len(loose) > len(strict) == wallets.wallet_change_points(spark, sf001).count()
    assert all(min(r.days_before, r.days_after) >= changes.SHORTEST for r in loose)
