"""Reference queries of ``operators.timing`` and ``operators.drawdown`` in DuckDB's dialect."""

from regimekit.operators.enrich_sql import PREPARED_INPUTS_SQL

REGIME_KNOWN_AT_TRADE_SQL = PREPARED_INPUTS_SQL + """
, said as (
  select distinct cast(date as date) as d, timestamp as t, classification as c
  from (select date, timestamp, classification from fear_greed union all select date, timestamp, classification from fear_greed_updates)
  where date <> '' and classification <> ''
), steps as (
  select w.t * 1000 as at, s.c from (select distinct t from said) w join said s on s.t <= w.t
  qualify row_number() over (partition by w.t order by s.d desc, s.t desc, s.c) = 1
), known as (
  select s.c as classification, count(*) as n, avg(pnl) as p, avg(coalesce(pnl > 0, false)::int) as w, avg(pnl / nullif(abs(size_usd), 0)) as r
  from typed_fills f asof join steps s on f.timestamp_ms >= s.at
  where pnl is null or pnl <> 0 group by s.c
), dated as (
  select classification, count(*) as n, avg(closed_pnl) as p, avg(is_win::int) as w, avg(roi_trade) as r from closed group by classification
)
select coalesce(k.classification, d.classification) as classification,
       coalesce(k.n, 0) as known_close_trades, k.p as known_avg_pnl, k.w as known_win_rate, k.r as known_avg_roi,
       coalesce(d.n, 0) as dated_close_trades, d.p as dated_avg_pnl, d.w as dated_win_rate, d.r as dated_avg_roi
from known k full join dated d on k.classification = d.classification
"""

REGIME_FORWARD_RETURNS_SQL = PREPARED_INPUTS_SQL + """
, days as (
  select cast(date as date) as d, classification as c from fear_greed where date <> '' and classification <> ''
  qualify row_number() over (partition by cast(date as date) order by timestamp desc, classification) = 1
), moves as (
  select d, lag(c) over (order by d) as from_class, c as to_class from days qualify from_class is not null
), prices as (
  select coin, trade_date as d, execution_price as p from typed_fills where trade_date is not null
  qualify row_number() over (partition by coin, trade_date order by timestamp_ms desc, trade_id desc, execution_price desc) = 1
), daily as (
  select a.d, n.days, avg(b.p / a.p - 1) as r
  from prices a cross join (select unnest([1, 7, 30])::int as days) n join prices b on a.coin = b.coin and b.d = a.d + n.days
  where a.p > 0 and b.p > 0 group by a.d, n.days
)
select from_class, to_class, days, count(*) as moves, avg(r) as avg_return, avg((r > 0)::int) as rise_share
from daily join moves using (d) group by from_class, to_class, days
"""

WALLET_LEAD_LAG_SQL = """
with orders as (
  select account, coin, lower(side) as side, order_id, min(timestamp_ms) as at
  from fills where account is not null and lower(side) in ('buy', 'sell') group by all
), pairs as (
  select a.account as leader, b.account as follower, count(distinct (b.coin, b.side, b.order_id)) as led_orders, count(*) as led_pairs
  from orders a join orders b on a.coin = b.coin and a.side = b.side and b.at > a.at and b.at <= a.at + 300000 and a.account <> b.account
  group by a.account, b.account
)
select p.leader, p.follower, p.led_orders, p.led_orders / (select count(*) from orders o where o.account = p.follower) as led_share,
       p.led_pairs, coalesce(r.led_pairs, 0) as reverse_pairs,
       (p.led_pairs - coalesce(r.led_pairs, 0)) / sqrt(p.led_pairs + coalesce(r.led_pairs, 0)) as lead_score
from pairs p left join pairs r on r.leader = p.follower and r.follower = p.leader
"""

WALLET_MAX_DRAWDOWN_SQL = """
with same as (select distinct * exclude (received_at) from fills),
changes as (
  select account, timestamp_ms as t, sum(round(closed_pnl, 6)::decimal(28, 6)) as pnl
  from same where account is not null and closed_pnl <> 0 and not isnan(closed_pnl) group by account, timestamp_ms
), totals as (select account, t, sum(pnl) over (partition by account order by t) as total from changes),
peaks as (select *, greatest(0, max(total) over (partition by account order by t)) as peak from totals),
worst as (select * from peaks qualify row_number() over (partition by account order by total - peak, t) = 1)
select w.account, (select sum(pnl) from changes c where c.account = w.account)::double as total_pnl, (w.peak - w.total)::double as max_drawdown,
       epoch_ms((select max(t) from totals x where x.account = w.account and x.t < w.t and x.total = w.peak and w.total < w.peak)) as peak_at,
       epoch_ms(case when w.total < w.peak then w.t end) as trough_at,
       epoch_ms((select min(t) from totals x where x.account = w.account and x.t > w.t and x.total >= w.peak and w.total < w.peak)) as recovered_at
from worst w
"""
