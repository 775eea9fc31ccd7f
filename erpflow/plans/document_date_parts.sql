-- Calendar parts of the due and proof-of-delivery dates per delivery.
select mandt, vbeln,
       cast(year(lfdat) as integer) as lfdat_year, cast(quarter(lfdat) as integer) as lfdat_quarter,
       cast(month(lfdat) as integer) as lfdat_month, cast(weekofyear(lfdat) as integer) as lfdat_week,
       cast(day(lfdat) as integer) as lfdat_day,
       cast(year(podat) as integer) as podat_year, cast(quarter(podat) as integer) as podat_quarter,
       cast(month(podat) as integer) as podat_month, cast(weekofyear(podat) as integer) as podat_week,
       cast(day(podat) as integer) as podat_day
from likp
