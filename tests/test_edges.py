"""Regime differences by reference SQL, and fill pairs by hand."""

import pytest

from regimekit.operators import edges, edges_sql
from regimekit.plans import regimes, wallets
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd_dir"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (wallets.wallet_regime_consistency, edges_sql.WALLET_REGIME_CONSISTENCY_SQL),
        (regimes.regime_edge_significance, edges_sql.REGIME_EDGE_SIGNIFICANCE_SQL),
        (wallets.antifragile_walk_forward, edges_sql.ANTIFRAGILE_WALK_FORWARD_SQL),
    ],
    ids=["consistency", "significance", "walk-forward"],
)
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_pairs_need_two_accounts_and_opposite_sides(spark):
    fills = spark.createDataFrame(
        [
            (1, "A", "buy", "2024-01-01", -5.0, 1.0), (1, "B", "SELL", None, 5.0, float("nan")), (1, "A", "SELL", None, 5.0, 9.0),
            (2, "A", "BUY", None, 7.0, None), (2, None, "SELL", "2024-01-01", 7.0, 1.0), (3, "A", "BUY", None, 7.0, None),
            (3, "C", "Sell", "2024-01-01", 7.0, 2.0), (4, "A", "BUY", "2024-01-02", 1.0, 1.0), (4, "C", "SELL", "2024-01-02", 1.0, 1.0),
        ],
        "trade_id long, account string, side string, day string, size_usd double, pnl double",
    ).selectExpr(
        "*", "'h' as transaction_hash", "'X' as coin", "1.0D as execution_price", "1.0D as size_tokens", "1L as timestamp_ms",
        "cast(day as date) as trade_date", "nanvl(pnl, null) as closed_pnl",
    )
    sentiment = spark.sql("select date'2024-01-01' as date, 5 as value, 'Fear' as classification")
    found = edges.counterparty_fill_pairs(edges.fill_pairs(fills), sentiment).collect()
    assert sorted(map(tuple, found)) == [("Fear", "A", "B", 1, 5.0, 1.0, 0.0), ("Fear", "A", "C", 1, 7.0, 0.0, 2.0)]
