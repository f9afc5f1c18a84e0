-- Users snapshot rows with every NULL replaced by its type's zero value.
select user_id, coalesce(username, '') as username, coalesce(email, '') as email,
       coalesce(age, cast(0 as smallint)) as age, coalesce(country, '') as country,
       coalesce(created_at, timestamp '1970-01-01 00:00:00') as created_at,
       coalesce(modified_at, timestamp '1970-01-01 00:00:00') as modified_at,
       cast(0 as bigint) as _version, cast(0 as tinyint) as _is_deleted,
       timestamptz '2025-03-01 00:00:00+00' as _synced_at
from app_users
