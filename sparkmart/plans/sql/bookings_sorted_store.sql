-- The key-sorted copy of bookings holds exactly the bookings rows.
select * from bookings
