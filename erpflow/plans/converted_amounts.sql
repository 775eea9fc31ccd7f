-- The parameter amount converted by each interval holding the date.
with dec as (
  select mandt, kurst, fcurr, tcurr,
         cast(try_strptime(lpad(cast(99999999 - try_cast(gdatu as bigint) as varchar), 8, '0'), '%Y%m%d') as date) as valid_from,
         ukurs
  from tcurr
), daily as (
  select mandt, kurst, fcurr, tcurr, valid_from, max(ukurs) as ukurs from dec where valid_from is not null group by all
), intervals as (
  select mandt, kurst, fcurr, tcurr, valid_from,
         cast(coalesce(lead(valid_from) over (partition by mandt, kurst, fcurr, tcurr order by valid_from) - interval 1 day,
                       valid_from + interval 1000 year) as date) as valid_to,
         cast(ukurs as decimal(9,5)) as ukurs
  from daily
)
select valid_from, valid_to, ukurs as rate,
       case when ukurs < 0 then 1000.0 * (1.0 / abs(cast(ukurs as double))) else 1000.0 * cast(ukurs as double) end as converted_amount
from intervals where mandt = '100' and kurst = 'M' and fcurr = 'USD' and tcurr = 'EUR'
 and date '2024-10-17' between valid_from and valid_to
