-- Every message with a name and a valid time as a purchase.
with msgs as (select msg_id, arrived_at, value, json_extract_string(value, '$.name') as name,
    from_json(json_extract(value, '$.subscribed_to'), '["VARCHAR"]') as subscribed_to,
    case when regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]{14}')
         then try_strptime(json_extract_string(value, '$.timestamp'), '%Y%m%d%H%M%S') end as event_time
  from subscription_msgs where json_valid(value) and json_type(value::json) = 'OBJECT')
select msg_id, name, strftime(event_time, '%Y%m%d%H%M%S')::bigint as purchase_time,
  coalesce(array_to_string(subscribed_to, ' '), '') as purchased
from msgs where name is not null and event_time is not null
