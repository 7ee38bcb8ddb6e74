-- Purchases per category and one-degree cell, shared among all profiles with the buyer's name.
with msgs as (select msg_id, arrived_at, value, json_extract_string(value, '$.name') as name,
    from_json(json_extract(value, '$.subscribed_to'), '["VARCHAR"]') as subscribed_to,
    case when regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]{14}')
         then try_strptime(json_extract_string(value, '$.timestamp'), '%Y%m%d%H%M%S') end as event_time
  from subscription_msgs where json_valid(value) and json_type(value::json) = 'OBJECT'),
p as (select lower(trim(name)) as person, unnest(subscribed_to) as category from (select distinct on (value) * from msgs) where name is not null and event_time is not null),
u as (select lower(trim(full_name)) as person, latitude between -90 and 90 and longitude between -180 and 180 as sound, latitude, longitude,
        count(*) over (partition by lower(trim(full_name))) as profiles from user_profiles)
select case when sound then floor(latitude)::int end as lat_cell, case when sound then floor(longitude)::int end as lon_cell, category,
  sum(coalesce(1.0 / profiles, 1.0))::double as purchases
from p left join u using (person) where category is not null group by all
