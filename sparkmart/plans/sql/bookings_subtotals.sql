-- Rolled-up live booking counts and amounts by market, currency and status.
with b as (
    select upper(trim(market_code)) as market, currency, lower(trim(status)) as status, amount
    from ({{bookings_current}})
)
select market, currency, status,
       cast(grouping(market) + grouping(currency) + grouping(status) as int) as level,
       count(*) as n, cast(sum(amount) as decimal(38, 2)) as amount_total
from b group by rollup (market, currency, status)
