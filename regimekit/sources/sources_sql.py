"""Reference SQL (DuckDB dialect) for the loading and preparation jobs, used as their test."""

from regimekit.operators.enrich_sql import EXPOSURE_SIDE_SQL, PREPARED_INPUTS_SQL

LOAD_FEAR_GREED_SQL = """
select cast(date as date) as date, try_cast(trim(value) as double) as value,
       nullif(classification, '') as classification
from fear_greed where date is not null and date <> ''
"""

LOAD_FILLS_SQL = """
select account, coin, execution_price, size_tokens, size_usd, side, timestamp_ist, start_position, direction,
       case when isnan(closed_pnl) then null else closed_pnl end as closed_pnl,
       transaction_hash, order_id, crossed, fee, trade_id, timestamp_ms, received_at,
       case when timestamp_ist is null or timestamp_ist = '' then null
            else cast(strptime(timestamp_ist, '%d-%m-%Y %H:%M') as date) end as trade_date
from fills
"""

UPSERT_FEAR_GREED_SQL = """
with u as (
  select timestamp, value, classification, date from fear_greed
  union all
  select timestamp, value, classification, date from fear_greed_updates
),
t as (select cast(date as date) as d, timestamp, value, classification from u where date is not null and date <> ''),
w as (select d, arg_max({'v': value, 'c': classification, 't': timestamp}, timestamp) as r from t group by d)
select d as date, try_cast(trim(r.v) as double) as value, nullif(r.c, '') as classification, r.t as timestamp
from w
"""

TRADE_DATE_SQL = PREPARED_INPUTS_SQL + "select trade_id, timestamp_ist, trade_date from typed_fills"

EXPOSURE_SIDE_SQL_QUERY = f"select trade_id, direction, side, {EXPOSURE_SIDE_SQL} as exposure_side from fills"

TRADE_MEASURES_SQL = PREPARED_INPUTS_SQL + """
select trade_id, size_usd, pnl as closed_pnl, abs(size_usd) as abs_notional,
       (pnl is null or pnl <> 0) as is_close, coalesce(pnl > 0, false) as is_win,
       pnl / nullif(abs(size_usd), 0) as roi_trade
from typed_fills
"""

ATTACH_REGIME_SQL = PREPARED_INPUTS_SQL + "select trade_id, account, date, classification, value from enriched"

ENRICH_FILLS_SQL = PREPARED_INPUTS_SQL + "select * from enriched"

CLOSING_TRADES_SQL = PREPARED_INPUTS_SQL + "select * from closed"
