-- Published change records that cannot be applied, with the reason.
select f.table_name, f.version, f.op, f.synced_at,
       case when f.op is null or f.op not in ('I', 'U', 'D') then 'unknown op'
            when (case when f.op = 'D' then f."before" else f."after" end) is null then 'missing image'
            else 'image is not a JSON object' end as reason
from change_feed f
where f.table_name in (select source_table from mirror_tables)
  and not coalesce(f.op in ('I', 'U', 'D')
                   and case when json_valid(case when f.op = 'D' then f."before" else f."after" end)
                            then json_type(case when f.op = 'D' then f."before" else f."after" end) end = 'OBJECT',
                   false)
