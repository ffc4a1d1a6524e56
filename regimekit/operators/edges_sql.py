"""Reference queries of ``operators.edges`` in DuckDB's dialect."""

from regimekit.operators.enrich_sql import PREPARED_INPUTS_SQL

_FIVE = "('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed')"

WALLET_REGIME_CONSISTENCY_SQL = PREPARED_INPUTS_SQL + f"""
, per as (
  select account, classification in {_FIVE} as known, count(*) as n,
         avg(case when closed_pnl > 0 then 1.0 else 0.0 end) as win, avg(roi_trade) as roi
  from closed where account is not null group by account, classification
)
select account, count(*) filter (known)::int as regimes,
       case when count(win) filter (known) > 1 then max(win) filter (known) - min(win) filter (known) end as win_rate_spread,
       case when count(roi) filter (known) > 1 then max(roi) filter (known) - min(roi) filter (known) end as avg_roi_spread,
       min(n) filter (known) as min_closes
from per group by account
"""

REGIME_EDGE_SIGNIFICANCE_SQL = PREPARED_INPUTS_SQL + f"""
, r as (
  select coalesce(account, '') as wallet, classification as c, roi_trade as x,
         list_position(['Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed'], classification) as o
  from closed where roi_trade is not null and classification in {_FIVE}
), m as (select c, o, avg(x) as mean, count(*) as n from r group by c, o),
p as (select a.c as a, b.c as b, a.mean as ma, b.mean as mb, a.n as na, b.n as nb from m a join m b on a.o < b.o),
f as (
  select a, b, ma, mb, wallet, sum(case when c = a then (x - ma) / na else -(x - mb) / nb end) as z
  from p join r on r.c in (a, b) group by a, b, ma, mb, wallet
), s as (
  select a, b, ma - mb as gap, count(*) as w,
         case when count(*) > 1 then sqrt(count(*) / (count(*) - 1) * sum(z * z)) end as e
  from f group by a, b, ma, mb
)
select a as regime_a, b as regime_b, gap as roi_gap, w as wallets,
       case when e < 1e-12 then 0 else e end as standard_error,
       case when e >= 1e-12 then gap / e end as t_value
from s
"""

ANTIFRAGILE_WALK_FORWARD_SQL = PREPARED_INPUTS_SQL + """
, c as (select *, date_trunc('month', date)::date as month from closed where account is not null),
months as (select distinct month from c where month > (select min(month) from c)),
scored as (
  select m.month, c.account, sum(closed_pnl) as total,
         coalesce(sum(closed_pnl) filter (classification in ('Extreme Fear', 'Fear')), 0)
         - coalesce(sum(closed_pnl) filter (classification in ('Greed', 'Extreme Greed')), 0) as edge
  from months m join c on c.month < m.month group by m.month, c.account
),
picks as (
  select month, account from scored where total > 0
  qualify row_number() over (partition by month order by round(edge / total, 9) desc, account) <= 5
),
r as (select c.*, p.account is not null as p from c left join picks p using (month, account))
select month, (select count(*) from picks k where k.month = m.month) as picked,
       count(distinct account) filter (p) as active,
       count(*) filter (p) as picked_closes, coalesce(sum(closed_pnl) filter (p), 0) as picked_pnl,
       avg(is_win::int) filter (p) as picked_win_rate, avg(roi_trade) filter (p) as picked_avg_roi,
       count(*) filter (not p) as other_closes, coalesce(sum(closed_pnl) filter (not p), 0) as other_pnl,
       avg(is_win::int) filter (not p) as other_win_rate, avg(roi_trade) filter (not p) as other_avg_roi
from months m join r using (month) group by month
"""
