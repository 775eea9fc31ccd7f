-- Daily date dimension 20 years either side of 2024-10-17, widened to every order creation date.
with b as (
  select least(date '2004-10-17', coalesce(min(erdat), date '2004-10-17')) as lo,
         greatest(date '2044-10-17', coalesce(max(erdat), date '2044-10-17')) as hi
  from vbak
), d as (
  select cast(g.day as date) as date from b, generate_series(b.lo, b.hi, interval 1 day) g(day)
)
select date, cast(strftime(date, '%Y%m%d') as integer) as date_key, cast(year(date) as integer) as year,
       case when month(date) <= 6 then 1 else 2 end as semester, cast(quarter(date) as integer) as quarter,
       cast(month(date) as integer) as month, lpad(cast(weekofyear(date) as varchar), 2, '0') as week,
       cast(date - make_date(year(date), case when month(date) <= 6 then 1 else 7 end, 1) + 1 as integer)
         as day_of_semester,
       cast(date - cast(date_trunc('quarter', date) as date) + 1 as integer) as day_of_quarter,
       cast(day(date) as integer) as day_of_month, cast(dayofyear(date) as integer) as day_of_year,
       cast(isodow(date) as integer) as day_of_week, isodow(date) >= 6 as is_weekend,
       (year(date) % 4 = 0 and year(date) % 100 <> 0) or year(date) % 400 = 0 as is_leap_year,
       weekofyear(make_date(year(date), 12, 28)) = 53 as has_53_weeks,
       cast(date_trunc('week', date) as date) as week_start, cast(date_trunc('week', date) as date) + 6 as week_end,
       cast(date_trunc('month', date) as date) as month_start, last_day(date) as month_end
from d
