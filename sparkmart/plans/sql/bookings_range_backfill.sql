-- Bookings per service date in [2024-05-01, 2025-05-01), with the date's weekly slice number.
select cast(ts as date) as day,
       cast(floor(date_diff('microsecond', timestamp '2024-05-01 00:00:00', ts) / (7 * 86400000000.0)) as int) as slice,
       count(*) as n
from bookings
where ts >= timestamp '2024-05-01 00:00:00' and ts < timestamp '2025-05-01 00:00:00'
group by all
