-- Per parent category: current deals, priced deals, mean price and discount, highest discount.
with cur as (select * from (select *, row_number() over (partition by id order by try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') desc nulls last, price asc nulls last, number_sold desc nulls last, title asc nulls last, category asc nulls last, sub_category asc nulls last, discount_percentage asc nulls last, provider_name asc nulls last, merchant_id asc nulls last, url asc nulls last, online asc nulls last, expires_at asc nulls last, created_at asc nulls last, merchant_name asc nulls last, description asc nulls last, fine_print asc nulls last) as rn from flat_deals) where rn = 1),
edges as (select distinct slug, parent_slug as parent from category_nodes where parent_slug is not null)
select e.parent, count(*) as deals, count(c.price) as priced, avg(c.price) as avg_price,
       avg(c.discount_percentage) as avg_discount, max(c.discount_percentage) as max_discount
from cur c join edges e on c.sub_category = e.slug
group by e.parent
