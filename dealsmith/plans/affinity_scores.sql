-- The affinity walk per (user, category): the highest level reached.
with e as (select distinct on (event_id) * from interactions where category is not null and action in ('view', 'favourite', 'purchase')),
w as (select *, coalesce(max(case when action = 'favourite' then 1 else 0 end) over (partition by user_name, category
        order by ts, event_id rows between unbounded preceding and 1 preceding), 0) as fav_before from e)
select user_name, category,
  max(case when action = 'favourite' then 5 when action = 'purchase' and fav_before = 1 then 10 else 1 end) / 10.0 as score
from w group by all
