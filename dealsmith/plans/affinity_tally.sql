-- Interactions and summed highest levels per category and minute or hour window.
with e as (select distinct on (event_id) * from interactions where category is not null and action in ('view', 'favourite', 'purchase')),
w as (select *, coalesce(max(case when action = 'favourite' then 1 else 0 end) over (partition by user_name, category
        order by ts, event_id rows between unbounded preceding and 1 preceding), 0) as fav_before from e),
x as (select *, case when action = 'favourite' then 5 when action = 'purchase' and fav_before = 1 then 10 else 1 end as lvl from w),
y as (select *, max(lvl) over (partition by user_name, category order by ts, event_id
        rows between unbounded preceding and current row) as after from x),
g as (select 'minute' as grain, date_trunc('minute', ts) as window_start, * from y
      union all select 'hour', date_trunc('hour', ts), * from y),
p as (select window_start, grain, category, user_name, count(*) as n, max(after) as top from g group by all)
select window_start, grain, category, sum(n)::bigint as interactions, sum(top) / 10.0 as affinity from p group by all
