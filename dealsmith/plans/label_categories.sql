-- Each slug used by deals with its display label, or itself.
select s.slug, coalesce(l.label, s.slug) as label
from (select distinct sub_category as slug from flat_deals where sub_category is not null) s
left join category_labels l on l.slug = s.slug
