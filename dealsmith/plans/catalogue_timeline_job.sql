-- The state of the catalogue at the end of every day, per parent category.  Decimals keep the means exact.
with v as (select *, try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') as u, try_strptime(expires_at, '%Y-%m-%dT%H:%M:%SZ') as expires from flat_deals),
days as (select unnest(range(date '2016-01-04', date '2016-05-01', interval 1 day))::date as day),
first_seen as (select id, min(u)::date as appeared from v where u is not null group by id),
state as (select day, v.* from days join v on v.u < day + interval 1 day
          qualify row_number() over (partition by day, id order by try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') desc nulls last, price asc nulls last, number_sold desc nulls last, title asc nulls last, category asc nulls last, sub_category asc nulls last, discount_percentage asc nulls last, provider_name asc nulls last, merchant_id asc nulls last, url asc nulls last, online asc nulls last, expires_at asc nulls last, created_at asc nulls last, merchant_name asc nulls last, description asc nulls last, fine_print asc nulls last) = 1),
edges as (select distinct slug, parent_slug as parent from category_nodes where parent_slug is not null)
select day, parent, count(*) as live_deals, count(*) filter (appeared = day) as new_deals, avg(price::decimal(38, 15)) as avg_price, avg(discount_percentage::decimal(38, 15)) as avg_discount
from state join first_seen using (id) join edges on slug = sub_category
where expires is null or expires >= day + interval 1 day
group by all
