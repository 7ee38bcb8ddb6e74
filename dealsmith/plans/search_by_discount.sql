-- The ten best discounts of at least 70% among current gadget_audio deals, for display.
with cur as (select * from (select *, row_number() over (partition by id order by try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') desc nulls last, price asc nulls last, number_sold desc nulls last, title asc nulls last, category asc nulls last, sub_category asc nulls last, discount_percentage asc nulls last, provider_name asc nulls last, merchant_id asc nulls last, url asc nulls last, online asc nulls last, expires_at asc nulls last, created_at asc nulls last, merchant_name asc nulls last, description asc nulls last, fine_print asc nulls last) as rn from flat_deals) where rn = 1),
o as (select id, sub_category, title, coalesce(price, 0.0) as price, coalesce(discount_percentage, 0.0) as d,
             description, fine_print from cur where sub_category = 'gadget_audio')
select rank, id, title, coalesce(l.label, o.sub_category) as label,
       '$' || printf('%.2f', price) as price_text, printf('%.2f', d * 100) || '%' as discount_text,
       regexp_replace(coalesce(description, ''), '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!?][^>]*>', '', 'g') as description,
       regexp_replace(coalesce(fine_print, ''), '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!?][^>]*>', '', 'g') as fine_print
from (select *, row_number() over (order by d desc, price, id)::int as rank from o where d >= 0.7) o
left join category_labels l on l.slug = o.sub_category
where rank <= 10
