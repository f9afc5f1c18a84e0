-- Eight- and six-digit integer date keys of each booking's service time.
select booking_id,
       cast(strftime(ts, '%Y%m%d') as int) as date_id,
       cast(strftime(ts, '%y%m%d') as int) as date_id_short
from bookings
