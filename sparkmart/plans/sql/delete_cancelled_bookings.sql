-- Bookings left after deleting cancelled ones served before 2025-01-01 (unknown stays).
select * from bookings
where not coalesce(lower(trim(status)) = 'cancelled' and ts < timestamp '2025-01-01 00:00:00', false)
