-- The copy table after emptying it and loading the second extract without its extra column.
select booking_id, user_id, market_code, ts, amount, currency, status, note, modified_at
from booking_batch
