-- One-minute roll-ups per container and metric of non-null samples, copies counted once.
with s as (
    select distinct container, metric, ts, value from metric_samples where value is not null
)
select container, metric, time_bucket(interval '1 minute', ts) as window_start,
       count(*) as n, max(value) as max_value, arg_max(value, ts) as last_value
from s group by all
