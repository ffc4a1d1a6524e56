"""Reference SQL (DuckDB dialect) for the wallet analyses, used as their test."""

from regimekit.operators.enrich_sql import PREPARED_INPUTS_SQL

WALLET_SQL = PREPARED_INPUTS_SQL + """
, wc as (select * from closed where account is not null),
wallet_metrics as (
  select account,
         coalesce(sum(closed_pnl), 0) as total_pnl,
         count(*)::bigint as trades,
         avg(case when is_win then 1.0 else 0.0 end)::double as win_rate,
         avg(closed_pnl) as avg_pnl,
         coalesce(sum(abs_notional), 0) as total_volume,
         avg(roi_trade) as avg_roi,
         avg(case when exposure_side = 'Short' then 1.0 else 0.0 end)::double as short_share,
         count(distinct date)::bigint as active_days,
         count(distinct coin)::bigint as coins
  from wc group by account
),
wallet_regime_pnl as (
  select account,
         coalesce(sum(closed_pnl) filter (where classification = 'Extreme Fear'), 0) as extreme_fear,
         coalesce(sum(closed_pnl) filter (where classification = 'Fear'), 0) as fear,
         coalesce(sum(closed_pnl) filter (where classification = 'Neutral'), 0) as neutral,
         coalesce(sum(closed_pnl) filter (where classification = 'Greed'), 0) as greed,
         coalesce(sum(closed_pnl) filter (where classification = 'Extreme Greed'), 0) as extreme_greed
  from wc group by account
),
wallet_regime_profile as (
  select m.*, r.extreme_fear, r.fear, r.neutral, r.greed, r.extreme_greed
  from wallet_metrics m join wallet_regime_pnl r using (account)
),
scored as (
  select *, extreme_fear + fear as fear_bucket_pnl, greed + extreme_greed as greed_bucket_pnl,
         ((extreme_fear + fear) - (greed + extreme_greed)) / nullif(total_pnl, 0) as antifragility_score
  from wallet_regime_profile
)
"""

WALLET_METRICS_SQL = WALLET_SQL + "select * from wallet_metrics"

WALLET_REGIME_PNL_SQL = WALLET_SQL + "select * from wallet_regime_pnl"

WALLET_REGIME_PROFILE_SQL = WALLET_SQL + "select * from wallet_regime_profile"

ANTIFRAGILITY_SCORE_SQL = WALLET_SQL + (
    "select account, total_pnl, fear_bucket_pnl, greed_bucket_pnl, antifragility_score from scored"
)

TOP_ANTIFRAGILE_WALLETS_SQL = WALLET_SQL + """
select * from (
  select (row_number() over (order by antifragility_score desc nulls last, account))::int as rank,
         account, round_even(total_pnl, 4) as total_pnl, round_even(fear_bucket_pnl, 4) as fear_bucket_pnl,
         round_even(greed_bucket_pnl, 4) as greed_bucket_pnl,
         round_even(antifragility_score, 4) as antifragility_score, round_even(short_share, 4) as short_share
  from scored where total_pnl > 0
) where rank <= 5
"""

WALLET_REGIME_SIDE_SQL = WALLET_SQL + """
select account, classification, exposure_side,
       count(*)::bigint as close_trades,
       coalesce(sum(closed_pnl), 0) as total_pnl,
       avg(closed_pnl) as avg_pnl,
       avg(case when is_win then 1.0 else 0.0 end)::double as win_rate,
       avg(roi_trade) as avg_roi,
       coalesce(sum(abs_notional), 0) as gross_volume
from wc group by 1, 2, 3
"""

WALLET_DAILY_PNL_SQL = WALLET_SQL + """
, d as (
  select account, date, classification, coalesce(sum(closed_pnl), 0) as total_pnl,
         count(*)::bigint as close_trades, coalesce(sum(abs_notional), 0) as volume
  from wc group by 1, 2, 3
)
select a.*, (select sum(b.total_pnl) from d b where b.account = a.account and b.date <= a.date) as cumulative_pnl
from d a
"""

TOP_WALLETS_BY_REGIME_SQL = WALLET_SQL + """
, per as (
  select classification, account, coalesce(sum(closed_pnl), 0) as total_pnl, count(*)::bigint as close_trades
  from wc group by 1, 2
)
select * from (
  select classification,
         (row_number() over (partition by classification order by total_pnl desc, account))::int as rank,
         account, total_pnl, close_trades
  from per
) where rank <= 10
"""

FEATURES_SQL = WALLET_SQL + """
, wallet_features as (
  select account, ln(1 + trades) as log_trades, ln(1 + active_days) as log_active_days,
         ln(1 + coins) as log_coins, ln(1 + total_volume) as log_volume, win_rate,
         coalesce(avg_roi, 0) as avg_roi, short_share
  from wallet_metrics
)
"""

WALLET_FEATURES_SQL = FEATURES_SQL + "select * from wallet_features"


def _z(c: str) -> str:
    return (
        f"case when min({c}) over () = max({c}) over () then 0.0 "
        f"else ({c} - avg({c}) over ()) / stddev_pop({c}) over () end as {c}"
    )


STANDARDIZE_FEATURES_SQL = FEATURES_SQL + "select account, " + ", ".join(
    _z(c)
    for c in ("log_trades", "log_active_days", "log_coins", "log_volume", "win_rate", "avg_roi", "short_share")
) + " from wallet_features"
