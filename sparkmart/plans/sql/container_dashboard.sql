-- Per container and whole minute: CPU rate over the window (t - 60 s, t] and memory in MB.
with s as (
    select distinct container, metric, ts, value from metric_samples where value is not null
), c as (
    select container, ts, value,
           lag(value) over (partition by container order by ts) as prev
    from s where metric = 'cpu_seconds_total'
), steps as (
    select container, metric, ts, value,
           to_timestamp(ceil(epoch_us(ts) / 60000000.0) * 60) as step_ts
    from s
), cpu as (
    select c.container, st.step_ts, c.ts,
           case when c.prev is null then 0 when c.value >= c.prev then c.value - c.prev
                else c.value end as d
    from c join steps st on st.container = c.container and st.ts = c.ts
                        and st.metric = 'cpu_seconds_total'
), cpu_agg as (
    select container, step_ts, count(*) as n, sum(d) - arg_min(d, ts) as inc,
           (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 as span
    from cpu group by all
), mem as (
    select container, step_ts, arg_max(value, ts) / 1000000.0 as memory_mb
    from steps where metric = 'memory_rss_bytes' group by all
), keys as (select distinct container, step_ts from steps)
select k.container, k.step_ts,
       case when a.n >= 2 then a.inc / a.span end as cpu_rate, m.memory_mb
from keys k left join cpu_agg a using (container, step_ts) left join mem m using (container, step_ts)
