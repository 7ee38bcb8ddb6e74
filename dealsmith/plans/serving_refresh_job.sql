-- Row counts of the serving views built from current deals with a child slug.
with cur as (select * from (select *, row_number() over (partition by id order by try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') desc nulls last, price asc nulls last, number_sold desc nulls last, title asc nulls last) as rn from flat_deals) where rn = 1),
edges as (select distinct slug, parent_slug as parent from category_nodes where parent_slug is not null),
d as (select c.*, e.parent from cur c join edges e on c.sub_category = e.slug)
select 'deals_by_id' as view_name, count(*) as row_count from d
union all select 'deals_by_discount', count(*) from d
union all select 'deals_by_price', count(*) from d
union all select 'merchants', count(distinct merchant_id) from d where merchant_id <> 0
union all select 'providers_by_category', count(*) from (select distinct provider_name, parent from d)
