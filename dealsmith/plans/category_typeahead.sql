-- Every display label once.
select distinct label from category_labels
