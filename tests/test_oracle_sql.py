"""Every job that has reference SQL, compared with it on the small and the odd tables."""

import pytest

from regimekit.operators import quality_sql as QS
from regimekit.operators import transitions_sql as TS
from regimekit.operators import wallets_sql as WS
from regimekit.operators import regimes_sql as RS
from regimekit.plans import prepare, quality, regimes, streams, transitions, wallets
from regimekit.plans import segments
from regimekit.sources import sources_sql as SS
from regimekit.streaming import fills_sql as STS
from tests.oracle import assert_same

CASES = [
    (prepare.load_fills, SS.LOAD_FILLS_SQL),
    (prepare.load_fear_greed, SS.LOAD_FEAR_GREED_SQL),
    (prepare.upsert_fear_greed, SS.UPSERT_FEAR_GREED_SQL),
    (prepare.dedupe_fills, QS.DEDUPE_FILLS_SQL),
    (prepare.enrich_fills, SS.ENRICH_FILLS_SQL),
    (prepare.closing_trades, SS.CLOSING_TRADES_SQL),
    (prepare.trade_date, SS.TRADE_DATE_SQL),
    (prepare.exposure_side, SS.EXPOSURE_SIDE_SQL_QUERY),
    (prepare.trade_measures, SS.TRADE_MEASURES_SQL),
    (prepare.attach_regime, SS.ATTACH_REGIME_SQL),
    (prepare.unmatched_trades, QS.UNMATCHED_TRADES_SQL),
    (prepare.matched_trade_rows, QS.MATCHED_TRADE_ROWS_SQL),
    (quality.data_health, QS.DATA_HEALTH_SQL),
    (quality.row_funnel, QS.ROW_FUNNEL_SQL),
    (quality.quarantine_bad_fills, QS.QUARANTINE_BAD_FILLS_SQL),
    (quality.fill_quality_report, QS.FILL_QUALITY_REPORT_SQL),
    (quality.direction_side_audit, QS.DIRECTION_SIDE_AUDIT_SQL),
    (quality.late_fill_report, QS.LATE_FILL_REPORT_SQL),
    (quality.missing_sentiment_days, QS.MISSING_SENTIMENT_DAYS_SQL),
    (regimes.regime_summary_with_updates, RS.REGIME_SUMMARY_WITH_UPDATES_SQL),
    (regimes.fee_adjusted_regime_summary, RS.FEE_ADJUSTED_REGIME_SUMMARY_SQL),
    (regimes.top_wallet_share, RS.TOP_WALLET_SHARE_SQL),
    (transitions.daily_metrics, TS.DAILY_METRICS_SQL),
    (transitions.daily_sentiment, TS.DAILY_SENTIMENT_SQL),
    (transitions.regime_transitions, TS.REGIME_TRANSITIONS_SQL),
    (transitions.transition_summary, TS.TRANSITION_SUMMARY_SQL),
    (transitions.best_transition, TS.BEST_TRANSITION_SQL),
    (transitions.top_transitions, TS.TOP_TRANSITIONS_SQL),
    (transitions.sentiment_pnl_trend, TS.SENTIMENT_PNL_TREND_SQL),
    (transitions.trend_line, TS.TREND_LINE_SQL),
    (transitions.rolling_daily_pnl, TS.ROLLING_DAILY_PNL_SQL),
    (transitions.regime_streaks, TS.REGIME_STREAKS_SQL),
    (transitions.sentiment_transition_matrix, TS.SENTIMENT_TRANSITION_MATRIX_SQL),
    (wallets.wallet_metrics, WS.WALLET_METRICS_SQL),
    (wallets.wallet_regime_pnl, WS.WALLET_REGIME_PNL_SQL),
    (wallets.wallet_regime_profile, WS.WALLET_REGIME_PROFILE_SQL),
    (wallets.antifragility_score, WS.ANTIFRAGILITY_SCORE_SQL),
    (wallets.top_antifragile_wallets, WS.TOP_ANTIFRAGILE_WALLETS_SQL),
    (wallets.wallet_regime_side, WS.WALLET_REGIME_SIDE_SQL),
    (wallets.wallet_daily_pnl, WS.WALLET_DAILY_PNL_SQL),
    (wallets.top_wallets_by_regime, WS.TOP_WALLETS_BY_REGIME_SQL),
    (segments.wallet_features, WS.WALLET_FEATURES_SQL),
    (segments.standardize_features, WS.STANDARDIZE_FEATURES_SQL),
    (streams.stream_fills_ingest, STS.STREAM_FILLS_INGEST_SQL),
    (streams.stream_regime_summary, STS.STREAM_REGIME_SUMMARY_SQL),
    (streams.stream_daily_metrics, STS.STREAM_DAILY_METRICS_SQL),
    (streams.stream_wallet_metrics, STS.STREAM_WALLET_METRICS_SQL),
    (streams.stream_unmatched_fills, STS.STREAM_UNMATCHED_FILLS_SQL),
    (streams.stream_hourly_coin_volume, STS.STREAM_HOURLY_COIN_VOLUME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)
