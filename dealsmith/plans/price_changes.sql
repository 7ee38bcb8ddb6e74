-- Every change of a deal's price between consecutive timed versions.
with t as (select id, try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') as changed_at, min(price) as new_price
           from flat_deals where price is not null and try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') is not null
           group by all),
m as (select *, lag(new_price) over (partition by id order by changed_at) as old_price from t)
select id, changed_at, old_price, new_price,
  case when old_price <> 0 then (new_price - old_price) / old_price end as change
from m where old_price is not null and old_price <> new_price
