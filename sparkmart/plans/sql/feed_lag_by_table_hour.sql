-- Replication lag per source table and UTC commit hour.
with f as (
    select table_name,
           date_trunc('hour', timezone('UTC', commit_ts)) as hour,
           (epoch_us(synced_at) - epoch_us(commit_ts)) / 1000000.0 as lag
    from change_feed
)
select table_name, timezone('UTC', hour) as hour, count(*) as records,
       avg(lag) as mean_lag_s, max(lag) as max_lag_s, count(*) filter (where lag > 3600) as late
from f group by table_name, hour
