-- Trend rows of the two minutes up to 2016-02-16 12:00:00.
with msgs as (select msg_id, arrived_at, value, json_extract_string(value, '$.name') as name,
    from_json(json_extract(value, '$.subscribed_to'), '["VARCHAR"]') as subscribed_to,
    case when regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]{14}')
         then try_strptime(json_extract_string(value, '$.timestamp'), '%Y%m%d%H%M%S') end as event_time
  from subscription_msgs where json_valid(value) and json_type(value::json) = 'OBJECT'), events as (select d.event_time, unnest(d.subscribed_to) as category
  from (select distinct on (value) * from msgs where event_time is not null) d),
t as (select make_timestamp((floor(epoch_us(event_time) / 3000000) * 3000000)::bigint) as ts, category, count(*) as count from events group by all)
select * from t where ts > timestamp '2016-02-16 12:00:00' - interval 120 second and ts <= timestamp '2016-02-16 12:00:00'
