-- Live bookings whose user is not live, and whether that user was deleted or never existed.
select b.booking_id, b.user_id,
       case when l.user_id is not null then 'deleted' else 'never_existed' end as reason
from ({{bookings_current}}) b
left join ({{users_latest_versions}}) l on b.user_id = l.user_id
where b.user_id is not null
  and b.user_id not in (select user_id from ({{users_current}}) where user_id is not null)
