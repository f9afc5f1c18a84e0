-- Distinct changes and keys per table, UTC commit day and op.
with d as (
    select distinct version, table_name, op, row_key, commit_ts, "before", "after" from change_feed
)
select table_name, cast(timezone('UTC', commit_ts) as date) as day, op,
       count(*) as changes, count(distinct row_key) as keys
from d group by all
