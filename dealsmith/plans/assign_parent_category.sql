-- Records whose slug is a child slug, with that slug's parent.
select f.id, f.sub_category, e.parent
from flat_deals f join (select distinct slug, parent_slug as parent from category_nodes where parent_slug is not null) e
  on f.sub_category = e.slug
