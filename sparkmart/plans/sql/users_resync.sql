-- Users replica rebuilt from a fresh snapshot at 2025-03-16 UTC, later changes applied on top.
with recs as (
    select *, case when op = 'D' then "before" else "after" end as img
    from change_feed
    where table_name = 'public.app_users' and op in ('I', 'U', 'D')
), valid as (
    select * from recs where img is not null and case when json_valid(img) then json_type(img) end = 'OBJECT'
), log as (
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
        synced_at as _synced_at,
        commit_ts
    from valid
), before_cut as (
    select user_id, username, email, age, country, created_at, modified_at,
           cast(0 as bigint) as _version, cast(0 as tinyint) as _is_deleted,
           timestamptz '2025-03-01 00:00:00+00' as _synced_at
    from app_users
    union all
    select user_id, username, email, age, country, created_at, modified_at, _version, _is_deleted, _synced_at
    from log where commit_ts < timestamptz '2025-03-16 00:00:00+00'
), ranked_before as (
    select *, row_number() over (
        partition by user_id
        order by _version desc, _is_deleted desc, _synced_at desc,
                 username, email, age, country, created_at, modified_at) as rn
    from before_cut
), fresh as (
    select * from ranked_before where rn = 1 and _is_deleted = 0
), cut as (
    select max(version) as v from change_feed where commit_ts < timestamptz '2025-03-16 00:00:00+00'
), candidates as (
    select user_id, username, email, age, country, created_at, modified_at,
           (select v from cut) as _version, cast(0 as tinyint) as _is_deleted,
           timestamptz '2025-03-16 00:00:00+00' as _synced_at
    from fresh
    union all
    select distinct user_id, null, null, null, null, null, null, (select v from cut), cast(1 as tinyint),
           timestamptz '2025-03-16 00:00:00+00'
    from before_cut where user_id not in (select user_id from fresh)
    union all
    select user_id, username, email, age, country, created_at, modified_at, _version, _is_deleted, _synced_at
    from log where commit_ts >= timestamptz '2025-03-16 00:00:00+00'
), ranked as (
    select *, row_number() over (
        partition by user_id
        order by _version desc, _is_deleted desc, _synced_at desc,
                 username, email, age, country, created_at, modified_at) as rn
    from candidates
)
select user_id, username, email, age, country, created_at, modified_at, _version, _is_deleted, _synced_at
from ranked where rn = 1
