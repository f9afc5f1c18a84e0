-- Type-2 intervals of bookings over status, amount, market and service time.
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
        partition by booking_id, _version
        order by _is_deleted desc, _synced_at desc,
                 user_id, market_code, ts, amount, currency, status, modified_at) as rn
    from candidates
), h as (
    select r.*, coalesce(f.commit_ts, timestamptz '2025-03-01 00:00:00+00') as start_ts
    from ranked r
    left join (select distinct version, commit_ts from change_feed
               where table_name = 'public.bookings') f
      on r._version = f.version and r._version <> 0
    where r.rn = 1
), live as (
    select *, lag(struct_pack(status, amount, market_code, ts))
                  over (partition by booking_id order by _version) as prev
    from h where _is_deleted = 0
), opens as (
    select booking_id, _version, start_ts, status, amount, market_code, ts, true as opens
    from live
    where prev is null or prev is distinct from struct_pack(status, amount, market_code, ts)
), events as (
    select * from opens
    union all
    select booking_id, _version, start_ts, null, null, null, null, false from h where _is_deleted = 1
), nxt as (
    select *, lead(start_ts) over (partition by booking_id order by _version) as valid_to from events
)
select booking_id, _version as from_version, start_ts as valid_from, valid_to,
       status, amount, market_code, ts, valid_to is null as is_current
from nxt where opens
