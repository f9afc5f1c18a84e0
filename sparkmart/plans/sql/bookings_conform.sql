-- Bookings whose values all fit their declared types, with the amount as decimal(38,2).
with t as (
    select *, try_cast(trim(amount) as decimal(38, 2)) as amount_d from bookings
)
select booking_id, user_id, market_code, ts, amount_d as amount, currency, status, modified_at
from t
where booking_id is not null and currency is not null and status is not null
  and modified_at is not null
  and not (amount is not null and amount_d is null)
