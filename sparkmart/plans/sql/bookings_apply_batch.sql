-- Latest row per booking over snapshot and every change, tombstones kept, amount typed.
with recs as (
    select *, case when op = 'D' then "before" else "after" end as img
    from change_feed
    where table_name = 'public.bookings' and op in ('I', 'U', 'D')
), valid as (
    select * from recs where img is not null and case when json_valid(img) then json_type(img) end = 'OBJECT'
), log as (
    select
        try_cast(img ->> '$.booking_id' as bigint) as booking_id,
        try_cast(img ->> '$.user_id' as bigint) as user_id,
        img ->> '$.market_code' as market_code,
        try_cast(img ->> '$.ts' as timestamp) as ts,
        img ->> '$.amount' as amount,
        img ->> '$.currency' as currency,
        img ->> '$.status' as status,
        try_cast(img ->> '$.modified_at' as timestamp) as modified_at,
        version as _version,
        cast(case when op = 'D' then 1 else 0 end as tinyint) as _is_deleted,
        synced_at as _synced_at
    from valid
), candidates as (
    select booking_id, user_id, market_code, ts, amount, currency, status, modified_at,
           cast(0 as bigint) as _version, cast(0 as tinyint) as _is_deleted,
           timestamptz '2025-03-01 00:00:00+00' as _synced_at
    from bookings
    union all
    select * from log
), ranked as (
    select *, row_number() over (
        partition by booking_id
        order by _version desc, _is_deleted desc, _synced_at desc,
                 user_id, market_code, ts, amount, currency, status, modified_at) as rn
    from candidates
)
select booking_id, user_id, market_code, ts, try_cast(trim(amount) as decimal(38, 2)) as amount,
       currency, status, modified_at, _version, _is_deleted, _synced_at
from ranked where rn = 1
