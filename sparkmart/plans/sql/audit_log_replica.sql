-- Audit log rows present after applying adds and removals of whole rows.
with d as (
    select distinct version, table_name, op, row_key, commit_ts, "before", "after"
    from change_feed
    where table_name = 'public.audit_log' and op in ('I', 'U', 'D')
      and (case when op = 'D' then "before" else "after" end) is not null
      and case when json_valid(case when op = 'D' then "before" else "after" end) then json_type(case when op = 'D' then "before" else "after" end) end = 'OBJECT'
), moves as (
    select "after" as img, 1 as d from d where op in ('I', 'U')
    union all
    select "before", -1 from d
    where op in ('U', 'D') and "before" is not null and case when json_valid("before") then json_type("before") end = 'OBJECT'
), rows as (
    select try_cast(img ->> '$.actor_id' as bigint) as actor_id, img ->> '$.action' as action,
           try_cast(img ->> '$.at' as timestamp) as "at", img ->> '$.detail' as detail, d
    from moves
)
select actor_id, action, "at", detail, cast(sum(d) as bigint) as n
from rows group by all having sum(d) > 0
