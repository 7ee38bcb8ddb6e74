-- What the landed pages of each requested category hold, repeat and miss.
with p as (select *, case when json_valid(body) then coalesce(json_type(body::json) = 'OBJECT' and json_type(json_extract(body, '$.deals')) = 'ARRAY', false)
             else false end as readable from api_pages),
r as (select *, (json_extract(body, '$.query.total')->>'$')::bigint as total from p where readable),
x as (select category_slug, fetched_at, json_extract(body, '$.deals[' || i || '].deal') as deal
      from (select *, unnest(range(json_array_length(json_extract(body, '$.deals'))::bigint)) as i from r)),
e as (select category_slug, count(*) as entries, count(distinct deal->>'id') as distinct_deals, count(deal->>'id') as with_id,
        count(*) filter (try_strptime(deal->>'expires_at', '%Y-%m-%dT%H:%M:%SZ') <= fetched_at) as expired
      from x where json_type(deal) = 'OBJECT' and len(json_keys(deal)) > 0 group by all),
t as (select category_slug, min(total) as lowest_total, max(total) as highest_total from r group by all)
select category_slug, pages, unreadable_pages, coalesce(entries, 0) as entries, coalesce(distinct_deals, 0) as distinct_deals,
  coalesce(with_id - distinct_deals, 0) as repeated_entries, coalesce(expired, 0) as expired_entries, lowest_total, highest_total,
  case when highest_total is not null then greatest(highest_total - coalesce(distinct_deals, 0), 0) end as missing_deals
from (select category_slug, count(*) as pages, count(*) filter (not readable) as unreadable_pages from p group by all)
left join e using (category_slug) left join t using (category_slug)
