"""Reference SQL (DuckDB dialect) for the data-quality and health jobs, used as their test."""

from regimekit.operators.enrich_sql import EXPOSURE_SIDE_SQL, PREPARED_INPUTS_SQL

DIRECTIONS_SQL = (
    "('open long', 'close long', 'open short', 'close short', 'buy', 'sell', 'long > short', "
    "'short > long', 'settlement', 'spot dust conversion', 'auto-deleveraging', "
    "'liquidated isolated short', 'liquidated cross long', 'liquidated cross short', "
    "'partial close long', 'partial close short')"
)

CHECKS_SQL = PREPARED_INPUTS_SQL + f"""
, checked as (
  select f.*,
    (account is null or account = '') as no_account,
    (timestamp_ist is null or timestamp_ist = '') as no_time,
    (timestamp_ist <> '' and try_strptime(timestamp_ist, '%d-%m-%Y %H:%M') is null) as bad_time,
    (closed_pnl is null or isnan(closed_pnl)) as no_pnl,
    (size_usd is null or size_usd = 0) as no_notional,
    coalesce(size_usd < 0, false) as negative_notional,
    (direction is null or lower(trim(direction)) not in {DIRECTIONS_SQL}) as unknown_direction
  from fills f
)
"""

QUARANTINE_BAD_FILLS_SQL = CHECKS_SQL + """
, r as (
  select *, list_sort(list_filter([
      case when bad_time then 'bad_time' end, case when negative_notional then 'negative_notional' end,
      case when no_account then 'no_account' end, case when no_notional then 'no_notional' end,
      case when no_pnl then 'no_pnl' end, case when no_time then 'no_time' end,
      case when unknown_direction then 'unknown_direction' end], lambda x: x is not null)) as reasons
  from checked
)
select trade_id, account, timestamp_ist, direction, size_usd, closed_pnl, received_at, reasons
from r where len(reasons) > 0
"""

FILL_QUALITY_REPORT_SQL = CHECKS_SQL + """
, c as (
  select count_if(no_account)::bigint as no_account, count_if(no_time)::bigint as no_time,
         count_if(bad_time)::bigint as bad_time, count_if(no_pnl)::bigint as no_pnl,
         count_if(no_notional)::bigint as no_notional, count_if(negative_notional)::bigint as negative_notional,
         count_if(unknown_direction)::bigint as unknown_direction, count(*)::bigint as total
  from checked
),
g as (select count(*)::bigint as groups from (select distinct * exclude (received_at) from fills)),
u as (
  select count(*)::bigint as unmatched_day from typed_fills t
  where not exists (select 1 from sentiment s where s.date = t.trade_date and s.classification is not null)
)
select * from (
  unpivot (select c.*, c.total - g.groups as repeat_copies, u.unmatched_day from c, g, u)
  on columns(*) into name "check" value "rows"
)
"""

DIRECTION_SIDE_AUDIT_SQL = PREPARED_INPUTS_SQL + f"""
, e as (select direction, side, (pnl is null or pnl <> 0) as is_close from typed_fills)
select direction, side, count(*)::bigint as fills, count_if(is_close)::bigint as closes,
       any_value(x) as exposure_side
from (select e.*, {EXPOSURE_SIDE_SQL} as x from e) group by direction, side
"""

LATE_FILL_REPORT_SQL = """
select received_at::date as received_date, count(*)::bigint as fills,
       count_if(epoch(received_at) - timestamp_ms / 1000.0 > 3600)::bigint as late_fills,
       max(epoch(received_at) - timestamp_ms / 1000.0) / 3600.0 as max_delay_hours
from fills group by 1
"""

MISSING_SENTIMENT_DAYS_SQL = PREPARED_INPUTS_SQL + """
select t.trade_date, count(*)::bigint as fills,
       exists (select 1 from sentiment s where s.date = t.trade_date) as has_row
from typed_fills t
where t.trade_date is not null
  and not exists (select 1 from sentiment s where s.date = t.trade_date and s.classification is not null)
group by t.trade_date
"""

DATA_HEALTH_SQL = PREPARED_INPUTS_SQL + """
select (select count(*) from typed_fills)::bigint as trade_rows,
       (select count(distinct date) from sentiment)::bigint as sentiment_days,
       (select count(t.trade_date) from typed_fills t left join sentiment s on s.date = t.trade_date)::bigint
         as matched_trade_rows,
       (select count(*) from typed_fills t where not exists
          (select 1 from sentiment s where s.date = t.trade_date and s.classification is not null))::bigint
         as unmatched_trade_rows,
       (select count(distinct account) from fills)::bigint as wallets,
       (select count(distinct coin) from fills)::bigint as coins,
       (select min(trade_date) from typed_fills) as first_trade_date,
       (select max(trade_date) from typed_fills) as last_trade_date
"""

ROW_FUNNEL_SQL = PREPARED_INPUTS_SQL + """
select (select count(*) from fills)::bigint as trade_rows,
       (select count(*) from fear_greed)::bigint as sentiment_rows,
       (select count(*) from enriched)::bigint as matched_rows,
       (select count(*) from closed)::bigint as closing_rows
"""

UNMATCHED_TRADES_SQL = PREPARED_INPUTS_SQL + """
select count(*)::bigint as unmatched_trade_rows from typed_fills t
where not exists (select 1 from sentiment s where s.date = t.trade_date and s.classification is not null)
"""

MATCHED_TRADE_ROWS_SQL = PREPARED_INPUTS_SQL + """
select count(t.trade_date)::bigint as matched_trade_rows
from typed_fills t left join sentiment s on s.date = t.trade_date
"""

DEDUPE_FILLS_SQL = """
select account, coin, execution_price, size_tokens, size_usd, side, timestamp_ist, start_position, direction,
       closed_pnl, transaction_hash, order_id, crossed, fee, trade_id, timestamp_ms, min(received_at) as received_at
from fills group by all
"""
