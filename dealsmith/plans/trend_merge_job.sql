-- Hourly purchases per category; a message counts by its first arrival, before or after the cut.
with msgs as (select min(arrived_at) < timestamp '2016-02-16 12:00:00' as early, value,
    from_json(json_extract(value, '$.subscribed_to'), '["VARCHAR"]') as slugs,
    case when regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]{14}')
         then try_strptime(json_extract_string(value, '$.timestamp'), '%Y%m%d%H%M%S') end as event_time
  from subscription_msgs where json_valid(value) and json_type(value::json) = 'OBJECT' group by value),
events as (select early, date_trunc('hour', event_time) as hour_start, unnest(slugs) as category from msgs where event_time is not null)
select hour_start, category, count(*) filter (early) as batch_count, count(*) filter (not early) as live_count, count(*) as total
from events where category is not null group by all
