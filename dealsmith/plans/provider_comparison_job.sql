-- What different providers charge for one merchant's deals in one category.
with cur as (select * from (select *, row_number() over (partition by id order by try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') desc nulls last, price asc nulls last, number_sold desc nulls last, title asc nulls last, category asc nulls last, sub_category asc nulls last, discount_percentage asc nulls last, provider_name asc nulls last, merchant_id asc nulls last, url asc nulls last, online asc nulls last, expires_at asc nulls last, created_at asc nulls last, merchant_name asc nulls last, description asc nulls last, fine_print asc nulls last) as rn from flat_deals) where rn = 1),
o as (select merchant_id, sub_category as category, provider_name, min((price, id)) as offer, count(*) as deals from cur
      where merchant_id <> 0 and sub_category is not null and provider_name is not null and price > 0 group by all)
select merchant_id, category, row_number() over (p order by offer[1], provider_name)::int as rank, provider_name, offer[2] as id, offer[1] as price, deals,
  offer[1] - min(offer[1]) over p as extra_cost
from o window p as (partition by merchant_id, category) qualify count(*) over p > 1
