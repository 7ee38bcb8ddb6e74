-- All current deals expiring within a week after 2016-02-16 12:00, soonest first.
with cur as (select * from (select *, row_number() over (partition by id order by try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') desc nulls last, price asc nulls last, number_sold desc nulls last, title asc nulls last, category asc nulls last, sub_category asc nulls last, discount_percentage asc nulls last, provider_name asc nulls last, merchant_id asc nulls last, url asc nulls last, online asc nulls last, expires_at asc nulls last, created_at asc nulls last, merchant_name asc nulls last, description asc nulls last, fine_print asc nulls last) as rn from flat_deals) where rn = 1),
o as (select id, sub_category, title, coalesce(price, 0.0) as price, coalesce(discount_percentage, 0.0) as d,
             try_strptime(expires_at, '%Y-%m-%dT%H:%M:%SZ') as expires from cur)
select id, sub_category, title, expires as expires_at, '$' || printf('%.2f', price) as price_text,
  printf('%.2f', d * 100) || '%' as discount_text
from o
where expires > timestamp '2016-02-16 12:00:00' and expires <= timestamp '2016-02-23 12:00:00'
order by expires, d desc, id
