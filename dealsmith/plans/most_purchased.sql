-- The 20 categories purchased most in the 30 seconds up to 2016-02-16 12:00:00.
with msgs as (select msg_id, arrived_at, value, json_extract_string(value, '$.name') as name,
    from_json(json_extract(value, '$.subscribed_to'), '["VARCHAR"]') as subscribed_to,
    case when regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]{14}')
         then try_strptime(json_extract_string(value, '$.timestamp'), '%Y%m%d%H%M%S') end as event_time
  from subscription_msgs where json_valid(value) and json_type(value::json) = 'OBJECT'), events as (select d.event_time, unnest(d.subscribed_to) as category
  from (select distinct on (value) * from msgs where event_time is not null) d),
c as (select category as slug, count(*) as count from events
      where event_time > timestamp '2016-02-16 12:00:00' - interval 30 second and event_time <= timestamp '2016-02-16 12:00:00'
      group by all)
select rank, slug, coalesce(l.label, slug) as label, count
from (select *, row_number() over (order by count desc, slug)::int as rank from c) c
left join category_labels l using (slug) where rank <= 20
