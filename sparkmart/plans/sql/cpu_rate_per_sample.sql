-- Per CPU sample: the counter's rate over the trailing minute, resets undone.
with s as (
    select distinct container, ts, value from metric_samples
    where metric = 'cpu_seconds_total' and value is not null
), pairs as (
    select a.container, a.ts,
           count(*) as n,
           min(b.ts) as t0,
           sum(case when b.prev_ts is not null and epoch_us(b.prev_ts) > epoch_us(a.ts) - 60000000
                    then case when b.value >= b.prev then b.value - b.prev else b.value end
                    else 0 end) as inc
    from s a
    join (select *, lag(value) over (partition by container order by ts) as prev,
                 lag(ts) over (partition by container order by ts) as prev_ts from s) b
      on a.container = b.container and b.ts <= a.ts and epoch_us(b.ts) > epoch_us(a.ts) - 60000000
    group by a.container, a.ts
)
select container, ts,
       case when n >= 2 then inc / ((epoch_us(ts) - epoch_us(t0)) / 1000000.0) end as rate
from pairs
