-- The typed 24-column clean schema, without defaults.
select id, category, sub_category, title, description, fine_print, number_sold, url, price, discount_percentage,
  provider_name, online, try_strptime(expires_at, '%Y-%m-%dT%H:%M:%SZ') as expires_at, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') as created_at,
  try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') as updated_at, merchant_id, merchant_name, merchant_address, merchant_locality,
  merchant_region, merchant_country, try_cast(merchant_latitude as double) as merchant_latitude,
  try_cast(merchant_longitude as double) as merchant_longitude, merchant_phone_number
from flat_deals
