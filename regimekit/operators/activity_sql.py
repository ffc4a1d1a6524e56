"""Reference queries of ``operators.intervals``, ``operators.sessions`` and
``operators.rings`` in DuckDB's dialect."""

from regimekit.operators.enrich_sql import PREPARED_INPUTS_SQL

REGIME_MEDIAN_INTERVALS_SQL = PREPARED_INPUTS_SQL + """
, r as (select classification as c, coalesce(account, '') as wallet, closed_pnl as x, is_win::int as win from closed),
m as (select c, median(x) as med, count(*) as n, count(x) as v, count(distinct wallet) as wallets, avg(win) as rate from r group by c),
s as (select r.*, med, n, v, rate, case when x < med then 1.0 when x = med then 0.5 when x > med then 0.0 end as below from r join m using (c)),
p as (select c, avg(below) as share from s group by c),
w as (
  select c, wallet, any_value(n) as n, any_value(v) as v, count(x) as vi,
         sum(win) - count(*) * any_value(rate) as dw, coalesce(sum(below), 0) - count(x) * coalesce(any_value(share), 0) as db
  from s join p using (c) group by c, wallet
), e as (
  select c, case when count(*) > 1 then 1.96 * sqrt(sum(dw * dw) * count(*) / (count(*) - 1)) / any_value(n) end as we,
         case when count(*) filter (vi > 0) > 1
              then 1.96 * sqrt(sum(db * db) * count(*) filter (vi > 0) / (count(*) filter (vi > 0) - 1)) / any_value(v) end as be
  from w group by c
), o as (select c, x, row_number() over (partition by c order by x) as k from r where x is not null),
b as (
  select c, max(x) filter (k = greatest(1, ceil(round(greatest(0.5 - be, 0) * v, 6)))) as low,
         max(x) filter (k = greatest(1, ceil(round(least(0.5 + be, 1) * v, 6)))) as high
  from o join e using (c) join m using (c) group by c
)
select c as classification, n as close_trades, wallets, med as median_pnl, low as median_low, high as median_high, rate as win_rate,
       case when we is not null then greatest(rate - we, 0) end as win_rate_low, case when we is not null then least(rate + we, 1) end as win_rate_high
from m join e using (c) left join b using (c)
"""

_SESSIONS_SQL = PREPARED_INPUTS_SQL + """
, same as (select distinct * exclude (received_at) from typed_fills where account is not null),
marked as (
  select *, coalesce(timestamp_ms > lag(timestamp_ms) over (partition by account order by timestamp_ms, trade_id) + 1800000, true)::int as fresh from same
), numbered as (select *, sum(fresh) over (partition by account order by timestamp_ms, trade_id rows unbounded preceding) as session from marked),
days as (
  select cast(date as date) as d, classification from fear_greed where date <> '' and classification <> ''
  qualify row_number() over (partition by cast(date as date) order by timestamp desc, classification) = 1
), sessions as (
  select account, min(timestamp_ms) as a, max(timestamp_ms) as b, count(*) as fills, count(*) filter (pnl is null or pnl <> 0) as closes,
         coalesce(sum(abs(size_usd)) filter (not isnan(size_usd)), 0) as volume, coalesce(sum(pnl), 0) as pnl,
         first(trade_date order by timestamp_ms, trade_id, trade_date nulls first) as d
  from numbered group by account, session
)
"""

TRADING_SESSIONS_SQL = _SESSIONS_SQL + """
select account, epoch_ms(a) as started_at, epoch_ms(b) as ended_at, classification, fills, closes, volume, pnl from sessions left join days using (d)
"""

SESSION_REGIME_SUMMARY_SQL = _SESSIONS_SQL + """
select classification, count(*) as sessions, count(distinct account) as wallets, avg(b - a) / 60000 as avg_minutes, avg(fills) as avg_fills,
       avg(volume) as avg_volume, avg(pnl) as avg_pnl, avg((pnl > 0)::int) filter (closes > 0) as win_share
from sessions join days using (d) group by classification
"""

CIRCULAR_TRADING_SQL = """
with same as (select distinct * exclude (received_at) from fills where account is not null),
sold as (
  select s.account as x, b.account as y, count(*) as n, coalesce(sum(abs(b.size_usd)) filter (not isnan(b.size_usd)), 0) as v
  from same b join same s using (trade_id, transaction_hash, coin, execution_price, size_tokens, timestamp_ms)
  where upper(b.side) = 'BUY' and upper(s.side) = 'SELL' and b.account <> s.account group by all
), every as (select x, y, sum(n) as n, sum(v) as v from (select * from sold union all select y, x, 0, 0 from sold) group by x, y)
select p.x as wallet_a, p.y as wallet_b, q.y as wallet_c, (p.n + q.n + r.n + p2.n + q2.n + r2.n)::bigint as pairs,
       p.v + q.v + r.v + p2.v + q2.v + r2.v as volume, least(p.v, q.v, r.v) + least(p2.v, q2.v, r2.v) as circular_volume
from every p join every q on q.x = p.y and p.x < p.y and q.x < q.y join every r on r.x = q.y and r.y = p.x
join every p2 on p2.x = p.y and p2.y = p.x join every q2 on q2.x = q.y and q2.y = q.x join every r2 on r2.x = r.y and r2.y = r.x
"""
