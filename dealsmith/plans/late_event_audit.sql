-- Per hour: events, events later than 30 s, largest lateness in seconds.
with e as (select distinct on (event_id) * from interactions)
select date_trunc('hour', ts) as hour_start, count(*) as events,
  count(*) filter (where epoch_us(ingested_at) - epoch_us(ts) > 30000000) as late,
  greatest(max(floor((epoch_us(ingested_at) - epoch_us(ts)) / 1000000)), 0)::bigint as max_lateness_seconds
from e group by all
