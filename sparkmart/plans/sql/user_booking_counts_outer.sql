-- Live bookings per user from a full outer join of live users and live bookings.
select coalesce(u.user_id, b.user_id) as user_id, any_value(u.username) as username,
       count(b.booking_id) as n_bookings
from ({{users_current}}) u full outer join ({{bookings_current}}) b on u.user_id = b.user_id
group by coalesce(u.user_id, b.user_id)
