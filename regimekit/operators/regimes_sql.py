"""Reference SQL (DuckDB dialect) for the regime analyses, used as their test."""

from regimekit.operators.enrich_sql import PREPARED_INPUTS_SQL

PERFORMANCE_SQL = """
  count(*)::bigint as close_trades,
  count(distinct account)::bigint as traders,
  coalesce(sum(closed_pnl), 0) as total_pnl,
  avg(closed_pnl) as avg_pnl,
  median(closed_pnl) as median_pnl,
  avg(case when is_win then 1.0 else 0.0 end)::double as win_rate,
  avg(roi_trade) as avg_roi,
  coalesce(sum(abs_notional), 0) as gross_volume"""

REGIME_SUMMARY_SQL = PREPARED_INPUTS_SQL + f"""
select classification, {PERFORMANCE_SQL},
       coalesce(sum(closed_pnl), 0) / nullif(coalesce(sum(abs_notional), 0), 0) * 1000000 as pnl_per_million_volume
from closed group by classification
"""

SIDE_REGIME_SUMMARY_SQL = PREPARED_INPUTS_SQL + """
select classification, exposure_side,
  count(*)::bigint as close_trades,
  coalesce(sum(closed_pnl), 0) as total_pnl,
  avg(closed_pnl) as avg_pnl,
  avg(case when is_win then 1.0 else 0.0 end)::double as win_rate,
  avg(roi_trade) as avg_roi,
  coalesce(sum(abs_notional), 0) as gross_volume
from closed group by classification, exposure_side
"""

EDGE_MATRIX_SQL = PREPARED_INPUTS_SQL + """
, side as (
  select classification, exposure_side, avg(roi_trade) as avg_roi
  from closed group by 1, 2
)
select r.regime, r.ordinal::int as ordinal,
  (select s.avg_roi from side s where s.classification = r.regime and s.exposure_side = 'Long') as long_avg_roi,
  (select s.avg_roi from side s where s.classification = r.regime and s.exposure_side = 'Short') as short_avg_roi
from regimes r
"""

SIDE_CONTRAST_SQL = PREPARED_INPUTS_SQL + """
, side as (
  select exposure_side, coalesce(sum(closed_pnl), 0) as total_pnl, avg(roi_trade) as avg_roi
  from closed where classification = 'Extreme Greed' group by 1
)
select 'Extreme Greed' as regime,
  (select total_pnl from side where exposure_side = 'Short') as short_total_pnl,
  (select avg_roi from side where exposure_side = 'Short') as short_avg_roi,
  (select total_pnl from side where exposure_side = 'Long') as long_total_pnl,
  (select avg_roi from side where exposure_side = 'Long') as long_avg_roi
"""

REGIME_RANKING_SQL = PREPARED_INPUTS_SQL + """
, s as (select classification, avg(closed_pnl) as avg_pnl from closed group by 1)
select classification, avg_pnl,
  (row_number() over (order by avg_pnl desc nulls last, classification collate "binary"))::int as rank
from s
"""

REGIME_HIGHLIGHTS_SQL = PREPARED_INPUTS_SQL + """
, s as (
  select classification, avg(closed_pnl) as avg_pnl, avg(roi_trade) as avg_roi,
         coalesce(sum(closed_pnl), 0) as total_pnl
  from closed group by 1
),
t as (select * from s order by avg_pnl desc nulls last, classification limit 1),
l as (select * from s order by total_pnl desc nulls last, classification limit 1)
select (select classification from t) as top_regime,
       (select avg_pnl from t) as top_avg_pnl,
       (select avg_roi from t) as top_avg_roi,
       (select classification from l) as largest_regime,
       (select total_pnl from l) as largest_total_pnl,
       case when (select count(*) from s) > 0 then 'Fear' end as named_regime,
       (select total_pnl from s where classification = 'Fear') as named_total_pnl
"""

BUCKET_SUMMARY_SQL = PREPARED_INPUTS_SQL + f"""
select r.bucket, {PERFORMANCE_SQL}
from closed c join regimes r on r.regime = c.classification
group by r.bucket
"""

MONTHLY_REGIME_SUMMARY_SQL = PREPARED_INPUTS_SQL + """
select date_trunc('month', date)::date as month, classification,
  count(*)::bigint as close_trades,
  count(distinct account)::bigint as traders,
  coalesce(sum(closed_pnl), 0) as total_pnl,
  avg(closed_pnl) as avg_pnl,
  avg(case when is_win then 1.0 else 0.0 end)::double as win_rate,
  avg(roi_trade) as avg_roi,
  coalesce(sum(abs_notional), 0) as gross_volume
from closed group by 1, 2
"""

COIN_REGIME_SUMMARY_SQL = PREPARED_INPUTS_SQL + f"""
select coin, classification, {PERFORMANCE_SQL}
from closed group by coin, classification
"""

LATEST_INDEX_SQL = """
fg_latest as (
  select r.timestamp, r.value, r.classification, r.date
  from (
    select arg_max({'timestamp': timestamp, 'value': value, 'classification': classification, 'date': date},
                   timestamp) as r
    from (select timestamp, value, classification, date from fear_greed
          union all select timestamp, value, classification, date from fear_greed_updates)
    where date is not null and date <> ''
    group by cast(date as date)
  )
),
"""

REGIME_SUMMARY_WITH_UPDATES_SQL = REGIME_SUMMARY_SQL.replace(
    "with typed_fills as (", "with " + LATEST_INDEX_SQL + "typed_fills as (", 1
).replace("  from fear_greed\n  where date is not null", "  from fg_latest\n  where date is not null", 1)

FEE_ADJUSTED_REGIME_SUMMARY_SQL = PREPARED_INPUTS_SQL.replace(
    "t.size_usd, t.pnl as closed_pnl,", "t.size_usd, t.fee, t.pnl as closed_pnl,", 1
) + """
select classification, count(*)::bigint as close_trades,
       coalesce(sum(closed_pnl), 0) as total_pnl,
       coalesce(sum(case when closed_pnl is not null then fee end), 0) as total_fees,
       coalesce(sum(closed_pnl - coalesce(fee, 0)), 0) as net_pnl,
       avg(closed_pnl - coalesce(fee, 0)) as avg_net_pnl,
       avg(case when closed_pnl - coalesce(fee, 0) > 0 then 1.0 else 0.0 end)::double as net_win_rate
from closed group by classification
"""

TOP_WALLET_SHARE_SQL = PREPARED_INPUTS_SQL + """
, per as (
  select classification, account, count(*)::bigint as n, coalesce(sum(closed_pnl), 0) as pnl
  from closed where account is not null group by 1, 2
),
top as (
  select * from (
    select *, row_number() over (partition by classification order by n desc, account) as r from per
  ) where r = 1
),
totals as (
  select classification, count(*)::bigint as close_trades, coalesce(sum(closed_pnl), 0) as total_pnl
  from closed group by 1
)
select t.classification, t.close_trades, t.total_pnl, p.account as top_account,
       coalesce(p.n, 0)::bigint as top_closes, coalesce(p.n, 0) / t.close_trades as top_close_share,
       p.pnl / nullif(t.total_pnl, 0) as top_pnl_share
from totals t left join top p on p.classification is not distinct from t.classification
"""
