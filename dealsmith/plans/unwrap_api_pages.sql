-- One row per present, non-empty deal entry of the readable pages.
with entries as (select p.page_id, p.fetched_at, i::int as pos, json_extract(p.body, '$.deals[' || i || '].deal') as deal
  from (select *, unnest(range(json_array_length(json_extract(body, '$.deals'))::bigint)) as i from api_pages
        where json_valid(body) and json_type(body::json) = 'OBJECT' and json_type(json_extract(body, '$.deals')) = 'ARRAY') p),
deals as (select * from entries where deal is not null and json_type(deal) = 'OBJECT' and len(json_keys(deal)) > 0)
select page_id, pos, (deal->>'id')::bigint as id, deal->>'category_slug' as category_slug, deal->>'short_title' as short_title,
  (deal->>'price')::double as price, (deal->>'discount_percentage')::double as discount_percentage,
  deal->>'updated_at' as updated_at, (deal->'merchant'->>'id')::bigint as merchant_id
from deals
