-- Each message's categories as readable text.
with msgs as (select msg_id, arrived_at, value, json_extract_string(value, '$.name') as name,
    from_json(json_extract(value, '$.subscribed_to'), '["VARCHAR"]') as subscribed_to,
    case when regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]{14}')
         then try_strptime(json_extract_string(value, '$.timestamp'), '%Y%m%d%H%M%S') end as event_time
  from subscription_msgs where json_valid(value) and json_type(value::json) = 'OBJECT'),
named as (select m.msg_id, list(coalesce(l.label, u.slug) order by u.i) filter (where u.slug is not null) as names
  from msgs m left join (select msg_id, unnest(range(len(subscribed_to))) as i, unnest(subscribed_to) as slug from msgs) u
    on u.msg_id = m.msg_id
  left join category_labels l on l.slug = u.slug group by m.msg_id)
select msg_id, case when names is null or len(names) = 0 then ''
                    when len(names) = 1 then names[1]
                    else array_to_string(names[1:len(names) - 1], ', ') || ', and ' || names[len(names)] end as categories_text
from named
