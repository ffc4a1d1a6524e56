"""Reference SQL (DuckDB dialect) for the transition analyses, used as their test."""

from regimekit.operators.enrich_sql import PREPARED_INPUTS_SQL

DAILY_SQL = PREPARED_INPUTS_SQL + """
, daily0 as (
  select date,
         coalesce(sum(closed_pnl), 0) as total_pnl,
         count(*)::bigint as close_trades,
         count(distinct account)::bigint as traders,
         coalesce(sum(abs_notional), 0) as volume,
         avg(roi_trade) as avg_roi,
         avg(case when exposure_side = 'Short' then 1.0 else 0.0 end)::double as short_share
  from closed group by date
),
daily1 as (
  select d.*, s.classification, s.value
  from daily0 d left join sentiment s on s.date = d.date
),
daily as (
  select *,
         lag(classification) over (order by date, classification nulls first, value nulls first)
           as prev_classification
  from daily1
),
daily_metrics as (
  select date, total_pnl, close_trades, traders, volume, avg_roi, short_share,
         classification, value, prev_classification,
         case when classification is not null
              then coalesce(prev_classification, 'Start') || ' -> ' || classification end as transition
  from daily
),
transition_summary as (
  select transition, count(*)::bigint as days, avg(total_pnl) as avg_daily_pnl, avg(avg_roi) as avg_roi
  from daily_metrics where transition is not null group by transition
),
points as (select value as x, total_pnl as y from daily_metrics where value is not null and total_pnl is not null),
published as (
  select date, classification,
         row_number() over (order by date, classification, value nulls first) as seq
  from sentiment where classification is not null
)
"""

DAILY_METRICS_SQL = DAILY_SQL + "select * from daily_metrics"

DAILY_SENTIMENT_SQL = DAILY_SQL + "select date, total_pnl, classification, value from daily_metrics"

REGIME_TRANSITIONS_SQL = DAILY_SQL + (
    "select date, classification, prev_classification, transition from daily_metrics"
)

TRANSITION_SUMMARY_SQL = DAILY_SQL + "select * from transition_summary"

BEST_TRANSITION_SQL = DAILY_SQL + """
, best as (
  select * from transition_summary where days >= 2
  order by avg_daily_pnl desc nulls last, transition limit 1
)
select (select transition from best) as transition, (select days from best) as days,
       (select avg_daily_pnl from best) as avg_daily_pnl, (select avg_roi from best) as avg_roi
"""

TOP_TRANSITIONS_SQL = DAILY_SQL + """
select * from (
  select (row_number() over (order by avg_daily_pnl desc nulls last, transition))::int as rank,
         transition, days, round_even(avg_daily_pnl, 4) as avg_daily_pnl, round_even(avg_roi, 4) as avg_roi
  from transition_summary where days >= 2
) where rank <= 10
"""

SENTIMENT_PNL_TREND_SQL = DAILY_SQL + """
select count(*)::bigint as points,
       case when count(*) >= 2 and var_pop(x) > 0 then regr_slope(y, x) end as slope,
       case when count(*) >= 2 and var_pop(x) > 0 then regr_intercept(y, x) end as intercept
from points
"""

TREND_LINE_SQL = DAILY_SQL + """
, fit as (
  select regr_slope(y, x) as slope, regr_intercept(y, x) as intercept, min(x) as lo, max(x) as hi
  from points having count(*) >= 2 and var_pop(x) > 0
)
select i::int as i, lo + i * (hi - lo) / 99.0 as x, slope * (lo + i * (hi - lo) / 99.0) + intercept as y
from fit, range(0, 100) t(i)
"""

ROLLING_DAILY_PNL_SQL = PREPARED_INPUTS_SQL + """
, d as (select date, coalesce(sum(closed_pnl), 0) as total_pnl, count(*)::bigint as close_trades
        from closed group by date)
select a.date, a.total_pnl, a.close_trades,
       (select sum(b.total_pnl) from d b where b.date between a.date - interval 6 day and a.date) as pnl_7d,
       (select sum(b.close_trades) from d b where b.date between a.date - interval 6 day and a.date)::bigint
         as closes_7d
from d a
"""

REGIME_STREAKS_SQL = DAILY_SQL + """
, flagged as (
  select *, case when lag(classification) over (order by seq) = classification then 0 else 1 end as new_run
  from published
),
numbered as (select *, sum(new_run) over (order by seq) as streak from flagged),
streaks as (
  select streak, min(date) as start_date, max(date) as end_date, min(classification) as classification,
         count(*)::bigint as days
  from numbered group by streak
)
select s.start_date, s.end_date, s.classification, s.days,
       (select count(*) from closed c
         where c.date between s.start_date and s.end_date and c.classification = s.classification)::bigint
         as close_trades,
       coalesce((select sum(closed_pnl) from closed c
         where c.date between s.start_date and s.end_date and c.classification = s.classification), 0)
         as total_pnl
from streaks s
"""

SENTIMENT_TRANSITION_MATRIX_SQL = DAILY_SQL + """
, pairs as (
  select lag(classification) over (order by seq) as from_class, classification as to_class from published
),
counted as (
  select from_class, to_class, count(*)::bigint as pairs from pairs where from_class is not null group by 1, 2
)
select from_class, to_class, pairs, pairs / sum(pairs) over (partition by from_class) as share from counted
"""
