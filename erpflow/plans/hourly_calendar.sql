-- Hourly calendar from the hour of the earliest to the hour of the latest order item record stamp.
with b as (select date_trunc('hour', min(recordstamp)) as lo, date_trunc('hour', max(recordstamp)) as hi from vbap)
select cast(t.ts as date) as date, strftime(t.ts, '%H:%M:%S') as time, t.ts,
       cast(year(t.ts) as integer) as year, cast(quarter(t.ts) as integer) as quarter,
       cast(month(t.ts) as integer) as month, strftime(t.ts, '%b') as month_name,
       cast(day(t.ts) as integer) as day_of_month, cast(dayofweek(t.ts) as integer) as day_of_week,
       cast(weekofyear(t.ts) as integer) as week, cast(dayofyear(t.ts) as integer) as day_of_year,
       cast(hour(t.ts) as integer) as hour
from b, generate_series(b.lo, b.hi, interval 1 hour) t(ts)
