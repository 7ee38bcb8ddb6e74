-- Per merchant: the current deals' count, total sold, mean discount and price range.
with cur as (select * from (select *, row_number() over (partition by id order by try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') desc nulls last, price asc nulls last, number_sold desc nulls last, title asc nulls last, category asc nulls last, sub_category asc nulls last, discount_percentage asc nulls last, provider_name asc nulls last, merchant_id asc nulls last, url asc nulls last, online asc nulls last, expires_at asc nulls last, created_at asc nulls last, merchant_name asc nulls last, description asc nulls last, fine_print asc nulls last) as rn from flat_deals) where rn = 1)
select merchant_id, count(*) as deals, sum(coalesce(number_sold, 0))::bigint as total_sold,
       avg(discount_percentage) as avg_discount, min(price) as min_price, max(price) as max_price
from cur where merchant_id is not null and merchant_id <> 0
group by merchant_id
