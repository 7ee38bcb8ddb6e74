-- The first 100 users by name, join time and id.
with u as (select full_name, time_of_creation, latitude, longitude,
  make_timestamp(((('0x' || lower(substr(time_of_creation, 16, 3) || substr(time_of_creation, 10, 4) || substr(time_of_creation, 1, 8)))::hugeint
                   - 122192928000000000) // 10000 * 1000)::bigint) as joined from user_profiles)
select rank, full_name, joined, latitude, longitude from (
  select *, row_number() over (order by full_name, joined, time_of_creation)::int as rank from u) where rank <= 100
