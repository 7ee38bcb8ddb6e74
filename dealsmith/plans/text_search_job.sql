-- The ten most relevant current deals for each of three searches.
with cur as (select * from (select *, row_number() over (partition by id order by try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') desc nulls last, price asc nulls last, number_sold desc nulls last, title asc nulls last, category asc nulls last, sub_category asc nulls last, discount_percentage asc nulls last, provider_name asc nulls last, merchant_id asc nulls last, url asc nulls last, online asc nulls last, expires_at asc nulls last, created_at asc nulls last, merchant_name asc nulls last, description asc nulls last, fine_print asc nulls last) as rn from flat_deals) where rn = 1),
d as (select id, title, regexp_extract_all(lower(coalesce(title, '') || ' ' || regexp_replace(coalesce(description, ''), '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!?][^>]*>', '', 'g')), '[\p{L}\p{Nd}]+') as words from cur),
t as (select count(*) as n_deals, avg(len(words)) as mean from d),
p as (select id, len(words) as l, unnest(words) as word from d),
f as (select id, l, word, count(*) as f from p group by all),
n as (select word, count(*) as n from f group by word),
s as (select search, unnest(list_distinct(regexp_extract_all(lower(search), '[\p{L}\p{Nd}]+'))) as word
      from (values ('family weekend'), ('Guided NIGHT session'), ('crème')) v(search)),
r as (select search, id, round(sum(ln(1 + (n_deals - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)), 6) as score
      from s join f using (word) join n using (word), t group by search, id)
select search, rank, id, title, score from (select *, row_number() over (partition by search order by score desc, id)::int as rank from r)
join d using (id) where rank <= 10
