-- Visits of each user: an event over ten minutes after the one before it starts a new one.
with e as (select distinct on (event_id) * from interactions),
g as (select *, coalesce(ts - lag(ts) over w > interval 10 minutes, true)::int as starts from e window w as (partition by user_name order by ts)),
s as (select *, sum(starts) over (partition by user_name order by ts) as session from g)
select user_name, min(ts) as session_start, max(ts) as session_end, count(*) as events,
  count(*) filter (action = 'favourite') as favourites, count(*) filter (action = 'purchase') as purchases,
  count(distinct category) as categories
from s group by user_name, session
