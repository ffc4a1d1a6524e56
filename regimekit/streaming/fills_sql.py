"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

A stream that has consumed the whole export must equal these batch results.
"""

from regimekit.operators.enrich_sql import PREPARED_INPUTS_SQL
from regimekit.operators.quality_sql import DEDUPE_FILLS_SQL
from regimekit.operators.regimes_sql import REGIME_SUMMARY_SQL
from regimekit.operators.wallets_sql import WALLET_METRICS_SQL

STREAM_REGIME_SUMMARY_SQL = REGIME_SUMMARY_SQL

STREAM_WALLET_METRICS_SQL = WALLET_METRICS_SQL

INCREMENTAL_FILLS_LOAD_SQL = DEDUPE_FILLS_SQL

STREAM_FILLS_INGEST_SQL = f"""
with d as ({DEDUPE_FILLS_SQL})
select account, coin, size_usd, side, timestamp_ist, direction,
       case when isnan(closed_pnl) then null else closed_pnl end as closed_pnl,
       trade_id, timestamp_ms, received_at,
       case when timestamp_ist is null or timestamp_ist = '' then null
            else cast(strptime(timestamp_ist, '%d-%m-%Y %H:%M') as date) end as trade_date
from d
"""

STREAM_DAILY_METRICS_SQL = PREPARED_INPUTS_SQL + """
select date,
       coalesce(sum(closed_pnl), 0) as total_pnl,
       count(*)::bigint as close_trades,
       count(distinct account)::bigint as traders,
       coalesce(sum(abs_notional), 0) as volume,
       avg(roi_trade) as avg_roi,
       avg(case when exposure_side = 'Short' then 1.0 else 0.0 end)::double as short_share
from closed group by date
"""

STREAM_UNMATCHED_FILLS_SQL = PREPARED_INPUTS_SQL + """
select trade_id, account, timestamp_ist, received_at, trade_date,
       case when trade_date is null then 'no_time' else 'no_sentiment' end as reason
from typed_fills t
where not exists (select 1 from sentiment s where s.date = t.trade_date and s.classification is not null)
"""

STREAM_HOURLY_COIN_VOLUME_SQL = """
select date_trunc('hour', make_timestamp(timestamp_ms * 1000)) as hour, coin,
       count(*)::bigint as fills, coalesce(sum(abs(size_usd)), 0) as volume
from fills group by 1, 2
"""

DAILY_RESULTS_REFRESH_SQL = """
with f as (
  select * exclude (received_at), min(received_at) < '2025-07-01' as early from fills group by all
), per as (
  select strptime(timestamp_ist, '%d-%m-%Y %H:%M')::date as date, count(*) as n, count(*) filter (early) as old_n,
         sum(case when not isnan(closed_pnl) then closed_pnl end) as pnl,
         sum(case when not isnan(closed_pnl) then closed_pnl end) filter (early) as old_pnl
  from f where timestamp_ist <> '' and closed_pnl is distinct from 0 group by 1
), i as (
  select date, timestamp, classification, true as old from fear_greed
  union all select date, timestamp, classification, false from fear_greed_updates
), typed as (select date::date as date, timestamp, nullif(classification, '') as c, old from i where date <> ''),
o as (select date, c from typed where old qualify row_number() over (partition by date order by timestamp desc, c nulls last) = 1),
w as (select date, c from typed qualify row_number() over (partition by date order by timestamp desc, c nulls last) = 1),
r as (
  select date, o.c as old_classification, w.c as new_classification,
         case when o.c is null then 0 else old_n end as old_close_trades, case when w.c is null then 0 else n end as new_close_trades,
         case when o.c is null then 0 else coalesce(old_pnl, 0) end as old_total_pnl,
         case when w.c is null then 0 else coalesce(pnl, 0) end as new_total_pnl
  from per left join o using (date) left join w using (date)
)
select * from r where old_close_trades + new_close_trades > 0
  and (old_classification is distinct from new_classification or old_close_trades <> new_close_trades)
"""

STREAM_OPEN_POSITIONS_SQL = """
with prices as (
  select coin, execution_price from fills
  qualify row_number() over (partition by coin order by timestamp_ms desc, trade_id desc, execution_price desc) = 1
), moves as (
  select account, coin, timestamp_ms, trade_id,
         round(start_position + case lower(side) when 'buy' then size_tokens else -size_tokens end, 6) as position
  from fills where account is not null and lower(side) in ('buy', 'sell')
), latest as (
  select * from moves
  qualify row_number() over (partition by account, coin order by timestamp_ms desc, trade_id desc, position desc) = 1
)
select account, coin, position, position * execution_price as exposure_usd, epoch_ms(timestamp_ms) as last_fill_at
from latest join prices using (coin) where position <> 0
"""
