-- Age of each replica's newest loaded row at 2025-03-31 06:00 UTC against warn and error limits.
with valid as (
    select * from change_feed
    where op in ('I', 'U', 'D')
      and (case when op = 'D' then "before" else "after" end) is not null
      and case when json_valid(case when op = 'D' then "before" else "after" end) then json_type(case when op = 'D' then "before" else "after" end) end = 'OBJECT'
), loads as (
    select m.destination_table, v.synced_at as s
    from mirror_tables m join valid v on v.table_name = m.source_table
    union all
    select destination_table, timestamptz '2025-03-01 00:00:00+00' from mirror_tables where do_snapshot
), latest as (
    select m.destination_table, max(l.s) as loaded_at
    from mirror_tables m
    left join loads l on l.destination_table = m.destination_table
                     and l.s <= timestamptz '2025-03-31 06:00:00+00'
    group by m.destination_table
), aged as (
    select destination_table, loaded_at,
           cast(floor((epoch_us(timestamptz '2025-03-31 06:00:00+00') - epoch_us(loaded_at)) / 1000000)
                as bigint) as age_seconds
    from latest
)
select destination_table, loaded_at, age_seconds,
       case when age_seconds is null or age_seconds > 86400 then 'error'
            when age_seconds > 43200 then 'warn' else 'pass' end as status
from aged
