-- Gaps longer than 7.5 s between consecutive scrapes of a series, with missed scrapes.
with s as (
    select distinct container, metric, ts from metric_samples
), n as (
    select container, metric, ts as gap_start,
           lead(ts) over (partition by container, metric order by ts) as gap_end
    from s
)
select container, metric, gap_start, gap_end,
       cast(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 5000000.0 + 0.5) - 1 as int) as missed
from n
where gap_end is not null and epoch_us(gap_end) - epoch_us(gap_start) > 7500000
