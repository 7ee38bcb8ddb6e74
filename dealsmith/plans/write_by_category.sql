-- Rows per written category folder; null and '' share the default folder.
select nullif(category, '') as category, count(*) as row_count from flat_deals group by all
