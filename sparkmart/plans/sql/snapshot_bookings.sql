-- Bookings snapshot rows: declared columns, version 0, not deleted, the load time.
select booking_id, user_id, market_code, ts, amount, currency, status, modified_at,
       cast(0 as bigint) as _version, cast(0 as tinyint) as _is_deleted,
       timestamptz '2025-03-01 00:00:00+00' as _synced_at
from bookings
