-- Bookings with every row replaced by the extract's latest row for the same booking_id.
with d as (
    select distinct booking_id, user_id, market_code, ts, amount, currency, status, note,
           modified_at
    from booking_batch
), n as (
    select booking_id, user_id, market_code, ts, amount, currency, status, note, modified_at
    from (select *, row_number() over (
              partition by booking_id order by modified_at desc nulls last,
              user_id, market_code, ts, amount, currency, status, note) as rn
          from d)
    where rn = 1
)
select * from bookings where booking_id not in (select booking_id from n)
union all
select * from n
