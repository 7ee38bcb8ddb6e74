-- One row per listed slug of each message, with its position.
with msgs as (select msg_id, arrived_at, value, json_extract_string(value, '$.name') as name,
    from_json(json_extract(value, '$.subscribed_to'), '["VARCHAR"]') as subscribed_to,
    case when regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]{14}')
         then try_strptime(json_extract_string(value, '$.timestamp'), '%Y%m%d%H%M%S') end as event_time
  from subscription_msgs where json_valid(value) and json_type(value::json) = 'OBJECT')
select msg_id, i::int as pos, subscribed_to[i + 1] as category, event_time
from (select *, unnest(range(len(subscribed_to))) as i from msgs where subscribed_to is not null)
