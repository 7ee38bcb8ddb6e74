-- The merchant side of every record with a real merchant.
select id as deal_id, merchant_id, merchant_name, merchant_address, merchant_locality, merchant_region,
  merchant_postal_code, merchant_country, merchant_latitude, merchant_longitude, merchant_phone_number
from flat_deals where merchant_id is not null and merchant_id <> 0
