-- Replica rows appended per destination and op by applying the whole feed once.
select m.destination_table, f.op, count(*) as rows
from change_feed f join mirror_tables m on f.table_name = m.source_table
where f.op in ('I', 'U', 'D')
  and case when json_valid(case when f.op = 'D' then f."before" else f."after" end)
           then json_type(case when f.op = 'D' then f."before" else f."after" end) end = 'OBJECT'
group by all
