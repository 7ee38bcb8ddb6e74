-- Each parent with the sorted distinct list of its children.
with parents as (
  select slug as parent from category_nodes where parent_slug is null
  union select parent_slug from category_nodes where parent_slug is not null),
kids as (select parent_slug as parent, list_sort(list(distinct slug)) as children
         from category_nodes where parent_slug is not null group by parent_slug)
select p.parent, coalesce(k.children, []::varchar[]) as children from parents p left join kids k using (parent)
