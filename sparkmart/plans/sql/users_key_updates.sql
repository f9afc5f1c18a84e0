-- Live users when a key-changing update also tombstones the old key.
with log as ({{users_replica_log}}),
recs as (
    select * from change_feed
    where table_name = 'public.app_users' and op = 'U' and "before" is not null
      and case when json_valid("after") then json_type("after") end = 'OBJECT'
), moved as (
    select try_cast(json_extract_string("before", '$.user_id') as bigint) as user_id,
           version as _version, synced_at as _synced_at
    from recs
    where try_cast(json_extract_string("before", '$.user_id') as bigint)
          is distinct from try_cast("after" ->> '$.user_id' as bigint)
), candidates as (
    select user_id, username, email, age, country, created_at, modified_at,
           cast(0 as bigint) as _version, cast(0 as tinyint) as _is_deleted,
           timestamptz '2025-03-01 00:00:00+00' as _synced_at
    from app_users
    union all
    select * from log
    union all
    select user_id, null, null, null, null, null, null, _version, cast(1 as tinyint), _synced_at
    from moved
), ranked as (
    select *, row_number() over (
        partition by user_id
        order by _version desc, _is_deleted desc, _synced_at desc,
                 username, email, age, country, created_at, modified_at) as rn
    from candidates
)
select user_id, username, email, age, country, created_at, modified_at, _version, _synced_at
from ranked where rn = 1 and _is_deleted = 0
