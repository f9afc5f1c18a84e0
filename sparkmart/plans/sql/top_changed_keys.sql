-- The twenty most often changed keys of each table, ties to the smaller key.
with d as (
    select distinct version, table_name, op, row_key, commit_ts, "before", "after"
    from change_feed where row_key is not null
), c as (
    select table_name, row_key, count(*) as changes from d group by all
), r as (
    select *, row_number() over (partition by table_name order by changes desc, row_key) as rank
    from c
)
select table_name, cast(rank as int) as rank, row_key, changes from r where rank <= 20
