-- The stream's final live bookings equal the batch result.
select * from ({{bookings_current}})
