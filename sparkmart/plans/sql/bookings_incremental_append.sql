-- Bookings plus every extract row modified after the snapshot's newest modification.
select * from bookings
union all
select booking_id, user_id, market_code, ts, amount, currency, status, note, modified_at
from booking_batch where modified_at > (select max(modified_at) from bookings)
