"""Reference SQL (DuckDB dialect) for the prepared inputs.

``PREPARED_INPUTS_SQL`` is a ``WITH`` prefix over the views ``fills`` and
``fear_greed`` that defines ``typed_fills``, ``sentiment``, ``enriched`` and
``closed``; the reference SQL of every analysis starts with it. It states the
same rules as the Spark operators in plain SQL and serves as their test.
"""

EXPOSURE_SIDE_SQL = """
case
  when lower(coalesce(direction, 'nan')) in ('buy', 'open long', 'close short', 'settlement')
       or contains(lower(coalesce(direction, 'nan')), 'long > short') then 'Long'
  when lower(coalesce(direction, 'nan')) in ('sell', 'open short', 'close long', 'spot dust conversion')
       or contains(lower(coalesce(direction, 'nan')), 'short > long')
       or contains(lower(coalesce(direction, 'nan')), 'auto-deleveraging')
       or contains(lower(coalesce(direction, 'nan')), 'liquidated isolated short') then 'Short'
  when contains(lower(coalesce(direction, 'nan')), 'close short')
       or (not contains(lower(coalesce(direction, 'nan')), 'short')
           and lower(coalesce(side, 'nan')) = 'buy') then 'Long'
  else 'Short'
end"""

PREPARED_INPUTS_SQL = f"""
with typed_fills as (
  select f.*,
         case when isnan(f.closed_pnl) then null else f.closed_pnl end as pnl,
         case when f.timestamp_ist is null or f.timestamp_ist = '' then null
              else cast(strptime(f.timestamp_ist, '%d-%m-%Y %H:%M') as date) end as trade_date
  from fills f
),
sentiment as (
  select cast(date as date) as date,
         try_cast(trim(value) as double) as value,
         nullif(classification, '') as classification
  from fear_greed
  where date is not null and date <> ''
),
enriched as (
  select t.trade_id, t.account, t.coin, s.date, s.classification, s.value,
         t.direction, t.side, {EXPOSURE_SIDE_SQL} as exposure_side,
         t.size_usd, t.pnl as closed_pnl, abs(t.size_usd) as abs_notional,
         (t.pnl is null or t.pnl <> 0) as is_close,
         coalesce(t.pnl > 0, false) as is_win,
         t.pnl / nullif(abs(t.size_usd), 0) as roi_trade
  from typed_fills t
  join sentiment s on s.date = t.trade_date and s.classification is not null
),
closed as (
  select * from enriched where is_close
)
"""

ENRICH_FILLS_SQL = PREPARED_INPUTS_SQL + "select * from enriched"

CLOSING_TRADES_SQL = PREPARED_INPUTS_SQL + "select * from closed"
