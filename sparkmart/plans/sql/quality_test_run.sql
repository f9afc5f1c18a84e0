-- Failing rows of the data tests over the current users and bookings.
with u as ({{users_current}}), b as ({{bookings_current}})
select 'not_null_user_id' as test, booking_id as row_key, cast(null as varchar) as value
from b where user_id is null
union all
select 'unique_username', user_id, username from u
where username in (select username from u group by username having count(*) > 1)
union all
select 'accepted_status', booking_id, status from b
where status is null or status not in ('confirmed', 'pending', 'cancelled', 'refunded')
union all
select 'relationship_user', booking_id, cast(user_id as varchar) from b
where user_id is not null and user_id not in (select user_id from u where user_id is not null)
union all
select 'positive_amount', booking_id, cast(amount as varchar) from b where amount < 0
