-- The top 20 slugs of every 30-second window starting every 3 seconds.
with msgs as (select msg_id, arrived_at, value, json_extract_string(value, '$.name') as name,
    from_json(json_extract(value, '$.subscribed_to'), '["VARCHAR"]') as subscribed_to,
    case when regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]{14}')
         then try_strptime(json_extract_string(value, '$.timestamp'), '%Y%m%d%H%M%S') end as event_time
  from subscription_msgs where json_valid(value) and json_type(value::json) = 'OBJECT'), events as (select d.event_time, unnest(d.subscribed_to) as category
  from (select distinct on (value) * from msgs where event_time is not null) d),
w as (select make_timestamp((floor(epoch_us(event_time) / 3000000) * 3000000 - k * 3000000)::bigint) as window_start, category
      from events, range(10) r(k)),
c as (select window_start, category, count(*) as count from w group by all)
select window_start, rank, category, count from (
  select *, row_number() over (partition by window_start order by count desc, category)::int as rank from c) where rank <= 20
