-- Resets of each container's CPU counter, with its sample count and time span.
with s as (
    select distinct container, ts, value from metric_samples
    where metric = 'cpu_seconds_total' and value is not null
), l as (
    select *, lag(value) over (partition by container order by ts) as prev from s
)
select container, count(*) filter (where value < prev) as resets, count(*) as samples,
       min(ts) as first_ts, max(ts) as last_ts
from l group by container
