-- The five merchants nearest to each user, by the distance to every one of their deals.
with cur as (select * from (select *, row_number() over (partition by id order by try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') desc nulls last, price asc nulls last, number_sold desc nulls last, title asc nulls last, category asc nulls last, sub_category asc nulls last, discount_percentage asc nulls last, provider_name asc nulls last, merchant_id asc nulls last, url asc nulls last, online asc nulls last, expires_at asc nulls last, created_at asc nulls last, merchant_name asc nulls last, description asc nulls last, fine_print asc nulls last) as rn from flat_deals) where rn = 1),
d as (select merchant_id, try_cast(merchant_latitude as double) as lat, try_cast(merchant_longitude as double) as lon from cur where merchant_id <> 0),
m as (select *, count(*) over (partition by merchant_id) as deals from d where lat between -90 and 90 and lon between -180 and 180),
p as (select time_of_creation, merchant_id, any_value(deals) as deals, min(2 * 6371 * asin(sqrt(least(1.0,
        pow(sin(radians(lat - latitude) / 2), 2) + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(lon - longitude) / 2), 2))))) as distance_km
      from user_profiles, m where latitude between -90 and 90 and longitude between -180 and 180 group by all)
select time_of_creation, rank, merchant_id, distance_km, deals from (
  select *, row_number() over (partition by time_of_creation order by distance_km, merchant_id)::int as rank from p) where rank <= 5
