-- Per replica: log rows, distinct keys, live keys and tombstoned keys.
with u as ({{users_latest_versions}}),
     ulog as ({{users_replica_log}}),
     b as (
        select booking_id from ({{bookings_current}})
     ),
     blog as (
        select * from change_feed
        where table_name = 'public.bookings' and op in ('I', 'U', 'D')
          and case when json_valid(case when op = 'D' then "before" else "after" end)
                   then json_type(case when op = 'D' then "before" else "after" end) end = 'OBJECT'
     ),
     bkeys as (
        select booking_id as k from bookings
        union all
        select try_cast((case when op = 'D' then "before" else "after" end) ->> '$.booking_id' as bigint)
        from blog
     ),
     alog as (
        select * from change_feed
        where table_name = 'public.audit_log' and op in ('I', 'U', 'D')
          and case when json_valid(case when op = 'D' then "before" else "after" end)
                   then json_type(case when op = 'D' then "before" else "after" end) end = 'OBJECT'
     )
select 'app_users' as destination_table,
       (select count(*) from app_users) + (select count(*) from ulog) as log_rows,
       (select count(*) from u) as keys,
       (select count(*) from u where _is_deleted = 0) as live,
       (select count(*) from u where _is_deleted = 1) as tombstoned
union all
select 'bookings', (select count(*) from bkeys), (select count(distinct k) from bkeys),
       (select count(*) from b), (select count(distinct k) from bkeys) - (select count(*) from b)
union all
select 'audit_log', (select count(*) from alog), null, null, null
