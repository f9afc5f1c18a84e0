-- Insert and update records of bookings derived from the first snapshot and the later extract.
with d as (
    select distinct booking_id, user_id, market_code, ts, amount, currency, status, note,
           modified_at
    from booking_batch
), n as (
    select * from (
        select *, row_number() over (
            partition by booking_id order by modified_at desc nulls last,
            user_id, market_code, ts, amount, currency, status, note) as rn
        from d) where rn = 1
), j as (
    select n.booking_id, o.booking_id is null as is_new,
           list_filter([
               case when n.user_id is distinct from o.user_id then 'user_id' end,
               case when n.market_code is distinct from o.market_code then 'market_code' end,
               case when n.ts is distinct from o.ts then 'ts' end,
               case when n.amount is distinct from o.amount then 'amount' end,
               case when n.currency is distinct from o.currency then 'currency' end,
               case when n.status is distinct from o.status then 'status' end,
               case when n.note is distinct from o.note then 'note' end,
               case when n.modified_at is distinct from o.modified_at then 'modified_at' end
           ], lambda x: x is not null) as changed
    from n left join bookings o on n.booking_id = o.booking_id
)
select booking_id, case when is_new then 'I' else 'U' end as op,
       case when is_new then cast([] as varchar[]) else changed end as changed
from j where is_new or len(changed) > 0
