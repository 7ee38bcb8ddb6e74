-- Per user, the sorted distinct categories.
select user_name, list_sort(list(distinct category)) as categories from interactions where category is not null group by all
