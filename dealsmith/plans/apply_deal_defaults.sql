-- Typed deal fields with the catalogue's defaults for null, '' or zero values.
select id,
  case when category is null or category = '' then 'invalid category' else category end as category,
  sub_category,
  case when price is null or price = 0 then 0.0 else price end as price,
  case when discount_percentage is null or discount_percentage = 0 then 0.0 else discount_percentage end as discount_percentage,
  case when number_sold is null or number_sold = 0 then 0 else number_sold end::bigint as number_sold,
  case when merchant_id is null or merchant_id = 0 then 9999999999999 else merchant_id end::bigint as merchant_id,
  case when try_cast(merchant_latitude as double) is null or try_cast(merchant_latitude as double) = 0 then 0.0
       else try_cast(merchant_latitude as double) end as merchant_latitude,
  case when try_cast(merchant_longitude as double) is null or try_cast(merchant_longitude as double) = 0 then 0.0
       else try_cast(merchant_longitude as double) end as merchant_longitude,
  coalesce(try_strptime(expires_at, '%Y-%m-%dT%H:%M:%SZ'), timestamp '2040-12-31 00:00:00') as expires_at,
  coalesce(try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ'), timestamp '2015-12-31 00:00:00') as created_at,
  coalesce(try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ'), timestamp '2016-01-15 00:00:00') as updated_at
from flat_deals
