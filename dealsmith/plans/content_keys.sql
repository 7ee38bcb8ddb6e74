-- SHA-256 of each distinct title.
select sha256(title) as hash_key, title as value from (select distinct title from flat_deals where title is not null)
