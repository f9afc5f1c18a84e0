-- Live bookings joined to live users, status decoded into a group.
select b.booking_id, b.user_id, u.username, u.country,
       case lower(trim(b.status)) when 'pending' then 'open' when 'confirmed' then 'done'
            when 'cancelled' then 'void' when 'refunded' then 'void' else 'other' end as status_group
from ({{bookings_current}}) b join ({{users_current}}) u on b.user_id = u.user_id
