-- Rows hit by each cleaning rule.
with kids as (select distinct slug from category_nodes where parent_slug is not null),
t as (select f.*, k.slug is not null as known from flat_deals f left join kids k on f.sub_category = k.slug),
c as (select
  count(*) filter (where price is null or price = 0) as missing_price,
  count(*) filter (where discount_percentage is null or discount_percentage = 0) as missing_discount,
  count(*) filter (where number_sold is null or number_sold = 0) as missing_sold,
  count(*) filter (where merchant_id is null or merchant_id = 0) as missing_merchant,
  count(*) filter (where try_cast(merchant_latitude as double) is null or try_cast(merchant_longitude as double) is null) as bad_coordinates,
  count(*) filter (where try_strptime(expires_at, '%Y-%m-%dT%H:%M:%SZ') is null) as bad_expiry,
  count(*) filter (where try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') is null) as bad_created,
  count(*) filter (where try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') is null) as bad_updated,
  count(*) filter (where category is null or category = '') as invalid_category,
  count(*) filter (where sub_category is not null and sub_category <> '' and not known) as unknown_slug,
  count(*) - (select count(*) from (select distinct * from flat_deals)) as duplicate_rows
  from t)
unpivot c on columns(*) into name rule value rows
