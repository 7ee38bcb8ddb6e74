-- At each price, the three current deals with the highest discounts.
with cur as (select * from (select *, row_number() over (partition by id order by try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') desc nulls last, price asc nulls last, number_sold desc nulls last, title asc nulls last, category asc nulls last, sub_category asc nulls last, discount_percentage asc nulls last, provider_name asc nulls last, merchant_id asc nulls last, url asc nulls last, online asc nulls last, expires_at asc nulls last, created_at asc nulls last, merchant_name asc nulls last, description asc nulls last, fine_print asc nulls last) as rn from flat_deals) where rn = 1),
o as (select id, coalesce(price, 0.0) as price, coalesce(discount_percentage, 0.0) as discount_percentage from cur)
select price, rank, id, discount_percentage from (
  select *, row_number() over (partition by price order by discount_percentage desc, id)::int as rank from o)
where rank <= 3
