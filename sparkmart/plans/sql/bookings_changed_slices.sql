-- Bookings per service date and weekly slice, after the extract's rows have replaced older ones.
with b as (
    {{bookings_incremental_upsert}}
)
select cast(ts as date) as day,
       cast(floor(date_diff('microsecond', timestamp '2024-05-01 00:00:00', ts) / (7 * 86400000000.0)) as int) as slice,
       count(*) as n
from b
where ts >= timestamp '2024-05-01 00:00:00' and ts < timestamp '2025-05-01 00:00:00'
group by all
