"""Forecasts, adjusted regime effects and copied trades, against plain versions of them."""

import bisect
import math
from collections import defaultdict

import numpy as np
import pytest

from regimekit.operators import effects, forecasts, positions
from regimekit.operators.quality import dedupe_fills
from regimekit.plans import inputs, regimes, wallets
from regimekit.sources.fills import raw_fills, type_fills


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_forecasts_beat_the_base_rate(spark, request, which):
    closed = inputs.closed(spark, request.getfixturevalue(which))
    pnl = defaultdict(float)
    for r in closed.where("account is not null").select("account", "date", "closed_pnl").collect():
        pnl[r.account, r.date.year * 12 + r.date.month - 1] += r.closed_pnl or 0.0
    last = max(m for _, m in pnl) + 1
    first = {a: min(m for b, m in pnl if b == a) for a, _ in pnl}
    found = {(r.account, r.month.year * 12 + r.month.month - 1): r for r in forecasts.next_month_wallet_forecast(closed).collect()}
    assert found.keys() == {(a, m) for a, f in first.items() for m in range(f + 1, last + 1)}
    ours = base = 0.0
    for (account, month), r in found.items():
        before = [p > 0 for (_, m), p in pnl.items() if m < month]
        assert math.isclose(r.base_rate, sum(before) / len(before)) and 0 <= r.probability <= 1 and r.month.day == 1
        assert r.earned == (pnl[account, month] > 0 if (account, month) in pnl else None)
        if r.earned is not None:
            ours, base = ours + (r.probability - r.earned) ** 2, base + (r.base_rate - r.earned) ** 2
    assert ours < 0.95 * base


def test_later_months_change_no_forecast(spark, sf0001):
    closed = inputs.closed(spark, sf0001)
    read = lambda rows: {(r.month, r.account): r.probability for r in forecasts.next_month_wallet_forecast(rows).collect()}
    early, whole = read(closed.where("date < '2024-06-01'")), read(closed)
    assert early and all(math.isclose(p, whole[k]) for k, p in early.items())


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_adjusted_gaps_solve_the_least_squares(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    five = ["Neutral", *effects.OTHERS]
    rows = [r for r in inputs.closed(spark, tables_dir).select("account", "coin", "classification", "roi_trade").collect() if r.roi_trade is not None and r.classification in five]
    columns = [sorted({str(r[k]) for r in rows}) for k in ("account", "coin")] + [five[1:]]
    starts = np.cumsum([0, *map(len, columns)])
    x = np.zeros((len(rows), starts[-1]))
    for i, r in enumerate(rows):
        for c, start, value in zip(columns, starts, (str(r.account), str(r.coin), r.classification), strict=False):
            if value in c:
                x[i, start + c.index(value)] = 1
    y = np.array([r.roi_trade for r in rows])
    solved = dict(zip(effects.OTHERS, np.linalg.lstsq(x, y)[0][-4:], strict=True))
    mean = lambda name: y[[r.classification == name for r in rows]].mean()
    found = regimes.regime_effect_adjusted(spark, tables_dir).collect()
    assert {r.classification for r in found} == {r.classification for r in rows} - {"Neutral"}
    for r in found:
        assert abs(r.adjusted_gap - solved[r.classification]) < 1e-9
        assert math.isclose(r.raw_gap, mean(r.classification) - mean("Neutral"), abs_tol=1e-9)
        assert r.close_trades == sum(q.classification == r.classification for q in rows)


def test_nothing_to_compare_with_gives_no_row(spark):
    closed = "account string, coin string, classification string, roi_trade double"
    assert effects.regime_effect_adjusted(spark.createDataFrame([("a", "X", "Fear", 1.0)], closed)).count() == 0
    assert effects.regime_effect_adjusted(spark.createDataFrame([], closed)).count() == 0


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
@pytest.mark.parametrize("delay", [60_000, 40 * 86_400_000])
def test_copied_trades_equal_a_plain_search(spark, request, which, delay):
    fills = type_fills(dedupe_fills(raw_fills(spark, request.getfixturevalue(which))))
    traded = defaultdict(list)
    for r in fills.collect():
        traded[r.coin].append((r.timestamp_ms, r.trade_id, r.execution_price))
    for rows in traded.values():
        rows.sort()

    def later(coin, at):
        rows = traded[coin]
        k = bisect.bisect_left(rows, (at + delay,))
        return (rows[k] if k < len(rows) else rows[bisect.bisect_left(rows, (rows[-1][0],))])[2]

    prices = positions.price_after(fills, delay).collect()
    assert len(prices) == len({(c, t[0]) for c, rows in traded.items() for t in rows})
    assert all(r.later_price == later(r.coin, r.timestamp_ms) for r in prices)


def test_a_copier_trades_at_the_next_price(spark):
    minute = 60_000
    rows = [
        ("A", 0, "Open Long", 2.0, 10.0, 1), ("B", minute, "Buy", 1.0, 11.0, 2), ("A", 2 * minute, "Close Long", 1.5, 14.0, 3),
        ("C", 3 * minute, "Sell", 1.0, 13.0, 4), ("D", 0, "Open Short", 1.0, 10.0, 1), ("D", 3 * minute, "Close Short", 1.0, 13.0, 4),
        ("E", 0, "Close Long", 1.0, 10.0, 1),
    ]
    given = spark.createDataFrame(rows, "account string, timestamp_ms long, direction string, size_tokens double, execution_price double, trade_id long")
    other = {"size_usd": "double", "closed_pnl": "double", "side": "string", "start_position": "double", "transaction_hash": "string", "order_id": "long", "crossed": "boolean", "fee": "double", "timestamp_ist": "string", "received_at": "timestamp_ntz"}
    fills = given.selectExpr("*", "'X' as coin", *(f"cast(null as {kind}) as {name}" for name, kind in other.items()))
    found = {r.account: tuple(r)[1:] for r in positions.copy_trading_backtest(fills).collect()}
    assert found == {"A": (1, 6.0, 3.0, 16.5, 3.0 / 16.5), "D": (1, -3.0, -2.0, 11.0, -2.0 / 11.0)}


def test_every_account_with_round_trips_is_copied(spark, sf0001):
    found = wallets.copy_trading_backtest(spark, sf0001).collect()
    assert len({r.account for r in found}) == len(found) > 0 and all(r.round_trips > 0 for r in found)


def test_later_prices_are_found_without_reading_a_day_anew_for_each_fill(spark):
    fills = spark.range(5000).selectExpr("'X' as coin", "id * 10 as timestamp_ms", "id as trade_id", "cast(id as double) as execution_price")
    found = positions.price_after(fills, 15)
    # Frames without an end are summed up from scratch for every row.
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()
    assert all(r.later_price == min(r.timestamp_ms // 10 + 2, 4999) for r in found.collect())


def test_later_prices_take_two_passes_over_the_prices(spark):
    fills = spark.createDataFrame(
        [(None, 10, 1, 1.0), ("X", None, 2, 2.0), ("X", 10, 3, None), ("X", 20, 4, 5.0), ("X", 20, 4, 5.0)],
        "coin string, timestamp_ms long, trade_id long, execution_price double",
    )
    found = positions.price_after(fills, 5)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
    # Fills without a coin or a time have no later price.
    assert sorted(map(tuple, found.collect())) == [("X", 10, 5.0), ("X", 20, 5.0)]
