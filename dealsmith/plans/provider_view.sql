-- Category, provider, nine merchant columns and sales of every record.
select category, provider_name, merchant_address, merchant_country, merchant_id, merchant_latitude, merchant_locality,
  merchant_longitude, merchant_name, merchant_phone_number, merchant_region, number_sold
from flat_deals
