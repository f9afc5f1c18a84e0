-- The stream's replica rows per destination and op equal those of one batch.
select * from ({{mirror_batch_sync}})
