-- Every message as received.
select msg_id, topic_partition, arrived_at, value from subscription_msgs
