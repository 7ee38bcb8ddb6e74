-- Every user's ten best deals among all deals in the categories they have an affinity to.
with cur as (select * from (select *, row_number() over (partition by id order by try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') desc nulls last, price asc nulls last, number_sold desc nulls last, title asc nulls last, category asc nulls last, sub_category asc nulls last, discount_percentage asc nulls last, provider_name asc nulls last, merchant_id asc nulls last, url asc nulls last, online asc nulls last, expires_at asc nulls last, created_at asc nulls last, merchant_name asc nulls last, description asc nulls last, fine_print asc nulls last) as rn from flat_deals) where rn = 1),
e as (select distinct on (event_id) * from interactions where category is not null and action in ('view', 'favourite', 'purchase')),
f as (select user_name, category, min((ts, event_id)) filter (action = 'favourite') as fav, max((ts, event_id)) filter (action = 'purchase') as bought
      from e group by all),
s as (select user_name, category, case when bought > fav then 1.0 when fav is not null then 0.5 else 0.1 end::double as score from f),
o as (select id, sub_category as category, coalesce(discount_percentage, 0.0) as discount_percentage, coalesce(price, 0.0) as price from cur)
select user_name, rank, id, category, score, discount_percentage, price from (
  select *, row_number() over (partition by user_name order by score desc, discount_percentage desc, price, id)::int as rank
  from s join o using (category)) where rank <= 10
