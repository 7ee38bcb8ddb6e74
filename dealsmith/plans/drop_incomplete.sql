-- Records without a null in any of the 25 columns.
select id, updated_at, expires_at, number_sold from flat_deals
where id is not null and category is not null and sub_category is not null and title is not null
  and description is not null and fine_print is not null and number_sold is not null and url is not null
  and price is not null and discount_percentage is not null and provider_name is not null and online is not null
  and expires_at is not null and created_at is not null and updated_at is not null and merchant_id is not null
  and merchant_name is not null and merchant_address is not null and merchant_locality is not null
  and merchant_region is not null and merchant_postal_code is not null and merchant_country is not null
  and merchant_latitude is not null and merchant_longitude is not null and merchant_phone_number is not null
