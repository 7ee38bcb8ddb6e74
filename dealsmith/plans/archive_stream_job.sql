-- Every message verbatim in both archive areas.
select 'history' as area, msg_id, arrived_at::date as arrival_date, value from subscription_msgs
union all
select 'cached', msg_id, arrived_at::date, value from subscription_msgs
