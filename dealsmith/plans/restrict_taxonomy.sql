-- The edges under the focus parents.
select distinct parent_slug as parent, slug from category_nodes
where parent_slug in ('shop-goods', 'eat-drink', 'outings')
