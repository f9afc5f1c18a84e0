-- Pending live bookings copied as cancellations stamped with the next feed version.
select booking_id, user_id, 'cancelled' as status, modified_at as source_modified_at,
       (select max(version) from change_feed) + 1 as _version, cast(0 as tinyint) as _is_deleted,
       timestamptz '2025-04-01 00:00:00+00' as _synced_at
from ({{bookings_current}})
where lower(trim(status)) = 'pending'
