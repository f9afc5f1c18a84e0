-- Bookings followed by every row of the second extract, its extra column left out.
select * from bookings
union all
select booking_id, user_id, market_code, ts, amount, currency, status, note, modified_at
from booking_batch
