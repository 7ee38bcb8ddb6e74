-- Providers of current gadget_audio deals with details from each one's best-selling deal.
with cur as (select * from (select *, row_number() over (partition by id order by try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') desc nulls last, price asc nulls last, number_sold desc nulls last, title asc nulls last, category asc nulls last, sub_category asc nulls last, discount_percentage asc nulls last, provider_name asc nulls last, merchant_id asc nulls last, url asc nulls last, online asc nulls last, expires_at asc nulls last, created_at asc nulls last, merchant_name asc nulls last, description asc nulls last, fine_print asc nulls last) as rn from flat_deals) where rn = 1),
best as (select * from (select *, coalesce(number_sold, 0) as ns,
           row_number() over (partition by provider_name order by coalesce(number_sold, 0) desc, id) as pr
         from cur where sub_category = 'gadget_audio') where pr = 1)
select row_number() over (order by ns desc, provider_name asc nulls last, id)::int as rank, provider_name, ns as number_sold,
       merchant_name, merchant_address, merchant_locality, merchant_region, merchant_country,
       merchant_latitude, merchant_longitude, merchant_phone_number
from best
