-- Claimed discounts of current deals and the drop from each deal's highest price.
with cur as (select * from (select *, row_number() over (partition by id order by try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') desc nulls last, price asc nulls last, number_sold desc nulls last, title asc nulls last, category asc nulls last, sub_category asc nulls last, discount_percentage asc nulls last, provider_name asc nulls last, merchant_id asc nulls last, url asc nulls last, online asc nulls last, expires_at asc nulls last, created_at asc nulls last, merchant_name asc nulls last, description asc nulls last, fine_print asc nulls last) as rn from flat_deals) where rn = 1)
select id, provider_name, price, highest_price, discount_percentage as claimed_discount, 1 - price / highest_price as real_discount
from cur join (select id, max(price) as highest_price from flat_deals group by id) using (id)
where price > 0 and discount_percentage is not null
