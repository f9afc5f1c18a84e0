-- The streamed upsert's final model equals the one-shot upsert.
select * from ({{bookings_incremental_upsert}})
