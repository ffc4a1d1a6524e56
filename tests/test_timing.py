"""Known classes, forward returns, lead and lag, drawdowns and open positions, against reference SQL and by hand."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from regimekit.operators import drawdown, timing
from regimekit.operators import timing_sql as SQL
from regimekit.plans import regimes, streams, wallets
from regimekit.streaming.fills_sql import STREAM_OPEN_POSITIONS_SQL
from tests.oracle import assert_same

EPOCH = datetime(1970, 1, 1)
CASES = [
    (regimes.regime_known_at_trade, SQL.REGIME_KNOWN_AT_TRADE_SQL),
    (regimes.regime_forward_returns, SQL.REGIME_FORWARD_RETURNS_SQL),
    (wallets.wallet_lead_lag, SQL.WALLET_LEAD_LAG_SQL),
    (wallets.wallet_max_drawdown, SQL.WALLET_MAX_DRAWDOWN_SQL),
    (streams.stream_open_positions, STREAM_OPEN_POSITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_later_publications_change_no_known_class(spark):
    said = [("2024-01-01", 100, "Fear"), ("2024-01-02", 200, "Greed"), ("2024-01-01", 300, "Neutral"), ("2024-01-02", 90_000, "Old"), (None, 50, "x"), ("2024-01-09", 60, "")]
    index = spark.createDataFrame(said, "date string, timestamp long, classification string").selectExpr("cast(date as date) as date", "timestamp", "classification")
    times = [99_999, 100_000, 199_999, 200_000, 300_000, 86_400_000, 89_999_999, 90_000_000, 10**12]
    fills = spark.createDataFrame([(t,) for t in times], "timestamp_ms long")
    found = {r.timestamp_ms: r.classification for r in timing.with_known_class(fills, index).collect()}
    assert found == dict(zip(times[1:], ["Fear", "Fear", "Greed", "Greed", "Greed", "Greed", "Old", "Old"], strict=True))


def test_falls_of_a_running_total(spark):
    day = 86_400_000
    rows = [("a", 1, 5.0), ("a", 2, -3.0), ("a", 2, 1.0), ("a", day, -2.0), ("a", 2 * day, 4.0), ("b", 1, -0.1), ("b", 2, -0.2), ("b", 3, 0.3), ("c", 1, 1.0), ("c", 2, 0.0), ("d", 1, None)]
    found = drawdown.wallet_max_drawdown(spark.createDataFrame(rows, "account string, timestamp_ms long, closed_pnl double")).collect()
    ms = lambda t: t and round((t - EPOCH).total_seconds() * 1000)
    assert {r.account: (r.total_pnl, r.max_drawdown, ms(r.peak_at), ms(r.trough_at), ms(r.recovered_at)) for r in found} == {
        "a": (5.0, 4.0, 1, day, 2 * day), "b": (0.0, 0.3, None, 2, 3), "c": (1.0, 0.0, None, None, None),
    }


def test_open_positions_resume_and_ignore_late_fills(spark, tmp_path, sf0001):
    whole = spark.read.parquet(f"{sf0001}/fills.parquet")
    late = F.xxhash64("trade_id") % 3 == 0  # so that later files hold earlier fills too
    parts = [whole.where(~late), whole.where(late), whole.where(late)]
    for part in parts:
        part.write.mode("append").parquet(str(tmp_path / "fills.parquet"))
        found = streams.stream_open_positions(spark, str(tmp_path), work=str(tmp_path / "work"))
    wanted = streams.stream_open_positions(spark, sf0001)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))


def test_an_order_after_several_of_one_leader_counts_once(spark):
    minute = 60_000
    rows = [("A", 1, 0), ("A", 2, 0), ("A", 3, 5 * minute - 1), ("B", 4, 5 * minute), ("B", 4, 6 * minute), ("A", 5, 7 * minute), ("B", 6, 20 * minute), ("C", 7, 40 * minute)]
    fills = spark.createDataFrame(rows, "account string, order_id long, timestamp_ms long").selectExpr("*", "'X' as coin", "'Buy' as side")
    found = timing.wallet_lead_lag(fills)
    assert {tuple(r) for r in found.collect()} == {("A", "B", 1, 0.5, 3, 1, 1.0), ("B", "A", 1, 0.25, 1, 3, -1.0)}
    # Pairs of wallets outnumber the fills, so they are not dealt by the wallets' long names.
    assert not re.search(r"hashpartitioning\((leader|follower)#", found._jdf.queryExecution().executedPlan().toString())
