-- Peak and mean resident memory per container and UTC day, with the earliest time of the peak.
with s as (
    select distinct container, ts, value from metric_samples
    where metric = 'memory_rss_bytes' and value is not null
), d as (
    select *, cast(timezone('UTC', ts) as date) as day from s
)
select container, day, max(value) / 1000000.0 as peak_mb,
       min(ts) filter (where value = (select max(value) from d d2
                                      where d2.container = d.container and d2.day = d.day)) as peak_ts,
       avg(value) / 1000000.0 as mean_mb, count(*) as samples
from d group by container, day
