-- Per mirror: its tables, valid records applied, newest version and arrival, and lag.
with valid as (
    select * from change_feed
    where op in ('I', 'U', 'D')
      and (case when op = 'D' then "before" else "after" end) is not null
      and case when json_valid(case when op = 'D' then "before" else "after" end) then json_type(case when op = 'D' then "before" else "after" end) end = 'OBJECT'
), per_mirror as (
    select m.mirror_name, list_sort(list(distinct m.destination_table)) as tables,
           count(v.version) as applied, max(v.version) as last_version,
           max(v.synced_at) as last_synced_at, max(v.commit_ts) as last_commit
    from mirror_tables m left join valid v on v.table_name = m.source_table
    group by m.mirror_name
)
select mirror_name, tables, applied, last_version, last_synced_at,
       cast(floor((epoch_us((select max(commit_ts) from change_feed)) - epoch_us(last_commit))
                  / 1000000) as bigint) as lag_seconds
from per_mirror
