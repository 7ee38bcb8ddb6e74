-- Account creation time held in each version-1 UUID.
select time_of_creation,
  make_timestamp(((('0x' || lower(substr(time_of_creation, 16, 3) || substr(time_of_creation, 10, 4) || substr(time_of_creation, 1, 8)))::hugeint
                   - 122192928000000000) // 10000 * 1000)::bigint) as joined
from user_profiles
