-- The upsert with the extract's new channel column kept; untouched rows get NULL channel.
with d as (select distinct * from booking_batch),
n as (
    select booking_id, user_id, market_code, ts, amount, currency, status, note, modified_at, channel
    from (select *, row_number() over (
              partition by booking_id order by modified_at desc nulls last,
              user_id, market_code, ts, amount, currency, status, note, channel) as rn
          from d)
    where rn = 1
)
select *, cast(null as varchar) as channel from bookings
where booking_id not in (select booking_id from n)
union all
select * from n
