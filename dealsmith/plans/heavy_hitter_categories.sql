-- Categories with at least 5% of the interactions (exact counts).
with e as (select distinct on (event_id) * from interactions where category is not null),
c as (select category, count(*) as est_count from e group by all)
select * from c where est_count >= 0.05 * (select count(*) from e)
