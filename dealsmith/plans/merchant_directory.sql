-- One row per merchant id from its latest deal entry.
with entries as (select p.page_id, p.fetched_at, i::int as pos, json_extract(p.body, '$.deals[' || i || '].deal') as deal
  from (select *, unnest(range(json_array_length(json_extract(body, '$.deals'))::bigint)) as i from api_pages
        where json_valid(body) and json_type(body::json) = 'OBJECT' and json_type(json_extract(body, '$.deals')) = 'ARRAY') p),
deals as (select * from entries where deal is not null and json_type(deal) = 'OBJECT' and len(json_keys(deal)) > 0),
m as (select (deal->'merchant'->>'id')::bigint as merchant_id, try_strptime(deal->>'updated_at', '%Y-%m-%dT%H:%M:%SZ') as u,
        fetched_at, page_id, pos, deal->'merchant' as mo from deals)
select merchant_id, mo->>'name' as name, mo->>'address' as address, mo->>'region' as region, mo->>'postal_code' as postal_code,
  mo->>'country' as country, (mo->>'latitude')::double as latitude, (mo->>'longitude')::double as longitude,
  mo->>'phone_number' as phone_number, mo->>'url' as url
from (select *, row_number() over (partition by merchant_id order by u desc nulls last, fetched_at desc, page_id desc, pos desc) as rn
      from m where merchant_id is not null and merchant_id <> 0) where rn = 1
