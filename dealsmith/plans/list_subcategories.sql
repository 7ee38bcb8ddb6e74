-- Every child slug with its parent.
select distinct slug, parent_slug as parent from category_nodes where parent_slug is not null
