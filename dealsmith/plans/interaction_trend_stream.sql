-- Views, favourites and purchases per category and minute.
with e as (select distinct on (event_id) * from interactions where category is not null and action in ('view', 'favourite', 'purchase'))
select date_trunc('minute', ts) as window_start, category,
  count(*) filter (where action = 'view') as views, count(*) filter (where action = 'favourite') as favourites,
  count(*) filter (where action = 'purchase') as purchases
from e group by all
