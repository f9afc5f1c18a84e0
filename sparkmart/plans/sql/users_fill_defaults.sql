-- User log rows with declared defaults for missing columns and NULLs in non-nullable ones.
select user_id, coalesce(username, '') as username, email, age, country,
       coalesce(created_at, timestamp '2025-04-01 00:00:00') as created_at,
       coalesce(modified_at, timestamp '2025-04-01 00:00:00') as modified_at,
       cast(null as varchar) as display_name, _version, _is_deleted, _synced_at
from ({{users_replica_log}})
