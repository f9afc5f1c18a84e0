-- Users live at 2025-03-15 12:00 UTC from the snapshot and changes committed by then.
with log as (
with recs as (
    select *, case when op = 'D' then "before" else "after" end as img
    from change_feed
    where table_name = 'public.app_users' and op in ('I', 'U', 'D')
      and commit_ts <= timestamptz '2025-03-15 12:00:00+00'
), valid as (
    select * from recs where img is not null and case when json_valid(img) then json_type(img) end = 'OBJECT'
)
select
    try_cast(img ->> '$.user_id' as bigint) as user_id,
    img ->> '$.username' as username,
    img ->> '$.email' as email,
    try_cast(img ->> '$.age' as smallint) as age,
    img ->> '$.country' as country,
    try_cast(img ->> '$.created_at' as timestamp) as created_at,
    try_cast(img ->> '$.modified_at' as timestamp) as modified_at,
    version as _version,
    cast(case when op = 'D' then 1 else 0 end as tinyint) as _is_deleted,
    synced_at as _synced_at
from valid

), candidates as (
    select user_id, username, email, age, country, created_at, modified_at,
           cast(0 as bigint) as _version, cast(0 as tinyint) as _is_deleted,
           timestamptz '2025-03-01 00:00:00+00' as _synced_at
    from app_users
    union all
    select * from log
), ranked as (
    select *, row_number() over (
        partition by user_id
        order by _version desc, _is_deleted desc, _synced_at desc,
                 username, email, age, country, created_at, modified_at) as rn
    from candidates
)
select user_id, username, email, age, country, created_at, modified_at, _version, _synced_at
from ranked where rn = 1 and _is_deleted = 0
