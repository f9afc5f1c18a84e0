-- One stamped row per valid published user change record, repeats kept.
with recs as (
    select *, case when op = 'D' then "before" else "after" end as img
    from change_feed
    where table_name = 'public.app_users' and op in ('I', 'U', 'D')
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
