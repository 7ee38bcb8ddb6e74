-- Every purchase with the buyer's last view or favourite of its category at or before it.
with msgs as (select msg_id, arrived_at, value, json_extract_string(value, '$.name') as name,
    from_json(json_extract(value, '$.subscribed_to'), '["VARCHAR"]') as subscribed_to,
    case when regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]{14}')
         then try_strptime(json_extract_string(value, '$.timestamp'), '%Y%m%d%H%M%S') end as event_time
  from subscription_msgs where json_valid(value) and json_type(value::json) = 'OBJECT'),
p as (select distinct name, event_time, category from (select name, event_time, unnest(subscribed_to) as category from msgs where name is not null and event_time is not null) where category is not null),
t as (select distinct on (event_id) * from interactions where category is not null and action in ('view', 'favourite')),
j as (select p.*, max((ts, event_id, action)) as touch from p left join t on t.user_name = p.name and t.category = p.category and t.ts <= p.event_time group by all)
select name as user_name, event_time as purchase_time, category, touch[2] as event_id, touch[3] as action,
  floor(epoch(event_time - touch[1]))::bigint as seconds_before
from j
