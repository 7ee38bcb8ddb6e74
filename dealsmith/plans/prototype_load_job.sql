-- Complete, distinct narrow deals per focus parent (0 when none).
with edges as (select distinct slug, parent_slug from category_nodes where parent_slug in ('shop-goods', 'eat-drink', 'outings')),
narrow as (select distinct f.id, e.parent_slug as category, f.sub_category, f.title, f.description, f.fine_print, f.number_sold,
             f.url, f.price, f.discount_percentage, f.provider_name, f.online, f.expires_at, f.created_at, f.updated_at, f.merchant_id
           from flat_deals f join edges e on f.sub_category = e.slug
           where f.id is not null and f.sub_category is not null and f.title is not null and f.description is not null
             and f.fine_print is not null and f.number_sold is not null and f.url is not null and f.price is not null
             and f.discount_percentage is not null and f.provider_name is not null and f.online is not null
             and f.expires_at is not null and f.created_at is not null and f.updated_at is not null and f.merchant_id is not null)
select p.parent_category, count(n.id)::bigint as unique_deals
from (values ('shop-goods'), ('eat-drink'), ('outings')) p(parent_category)
left join narrow n on n.category = p.parent_category group by all
