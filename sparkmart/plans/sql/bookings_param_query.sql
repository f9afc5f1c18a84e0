-- Chosen columns of confirmed or pending bookings served from 2025-01-01 on.
select booking_id, user_id, amount from bookings
where status in ('confirmed', 'pending') and ts >= timestamp '2025-01-01 00:00:00'
