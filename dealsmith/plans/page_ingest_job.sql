-- Landed API pages as flat 25-column records, missing merchant text blank.
with entries as (select p.page_id, p.fetched_at, i::int as pos, json_extract(p.body, '$.deals[' || i || '].deal') as deal
  from (select *, unnest(range(json_array_length(json_extract(body, '$.deals'))::bigint)) as i from api_pages
        where json_valid(body) and json_type(body::json) = 'OBJECT' and json_type(json_extract(body, '$.deals')) = 'ARRAY') p),
deals as (select * from entries where deal is not null and json_type(deal) = 'OBJECT' and len(json_keys(deal)) > 0)
select (deal->>'id')::bigint as id, deal->>'category_slug' as category, deal->>'category_slug' as sub_category,
  deal->>'short_title' as title, deal->>'description' as description, deal->>'fine_print' as fine_print,
  (deal->>'number_sold')::bigint as number_sold, deal->>'untracked_url' as url, (deal->>'price')::double as price,
  (deal->>'discount_percentage')::double as discount_percentage, deal->>'provider_name' as provider_name,
  (deal->>'online')::boolean as online, deal->>'expires_at' as expires_at, deal->>'created_at' as created_at,
  deal->>'updated_at' as updated_at, (deal->'merchant'->>'id')::bigint as merchant_id,
  coalesce(deal->'merchant'->>'name', '') as merchant_name, coalesce(deal->'merchant'->>'address', '') as merchant_address, coalesce(deal->'merchant'->>'locality', '') as merchant_locality, coalesce(deal->'merchant'->>'region', '') as merchant_region,
  coalesce(deal->'merchant'->>'postal_code', '') as merchant_postal_code, coalesce(deal->'merchant'->>'country', '') as merchant_country, case when (deal->'merchant'->>'latitude')::double is null or (deal->'merchant'->>'latitude')::double = 0 then '' else ((deal->'merchant'->>'latitude')::double)::varchar end as merchant_latitude, case when (deal->'merchant'->>'longitude')::double is null or (deal->'merchant'->>'longitude')::double = 0 then '' else ((deal->'merchant'->>'longitude')::double)::varchar end as merchant_longitude,
  coalesce(deal->'merchant'->>'phone_number', '') as merchant_phone_number
from deals
