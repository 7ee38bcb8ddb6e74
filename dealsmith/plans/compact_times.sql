-- Each message's event time, display text and compact number.
with msgs as (select msg_id, arrived_at, value, json_extract_string(value, '$.name') as name,
    from_json(json_extract(value, '$.subscribed_to'), '["VARCHAR"]') as subscribed_to,
    case when regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]{14}')
         then try_strptime(json_extract_string(value, '$.timestamp'), '%Y%m%d%H%M%S') end as event_time
  from subscription_msgs where json_valid(value) and json_type(value::json) = 'OBJECT')
select s.msg_id, m.event_time, strftime(m.event_time, '%H:%M:%S %Y-%m-%d') as time_text,
  strftime(m.event_time, '%Y%m%d%H%M%S')::bigint as compact
from subscription_msgs s left join msgs m on m.msg_id = s.msg_id
