-- Invoice items with billing-date parts and row counts per year, month and week.
with b as (
  select i.mandt, i.vbeln, i.posnr, h.fkdat,
         cast(year(h.fkdat) as integer) as billing_year, cast(month(h.fkdat) as integer) as billing_month,
         cast(weekofyear(h.fkdat) as integer) as billing_week, cast(quarter(h.fkdat) as integer) as billing_quarter
  from vbrp i join vbrk h on h.mandt = i.mandt and h.vbeln = i.vbeln
)
select mandt, vbeln, posnr, fkdat, billing_year, billing_month, billing_week, billing_quarter,
       billing_quarter as day_of_billing_date,
       count(*) over (partition by billing_year) as count_year,
       count(*) over (partition by billing_year, billing_month) as count_month,
       count(*) over (partition by billing_year, billing_month, billing_week) as count_week
from b
