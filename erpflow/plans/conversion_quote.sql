-- One-row quote converting 1000 USD to EUR on 2024-10-17 for client 100, type M.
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
, m as (
  select * from intervals where mandt = '100' and kurst = 'M' and fcurr = 'USD' and tcurr = 'EUR'
   and date '2024-10-17' between valid_from and valid_to
)
select '100' as client, 'M' as rate_type, 'USD' as from_currency, 'EUR' as to_currency,
       date '2024-10-17' as conversion_date, cast(1000 as decimal(15,2)) as amount,
       m.ukurs as rate, m.valid_from, m.valid_to,
       case when m.ukurs < 0 then 1000.0 * (1.0 / abs(cast(m.ukurs as double))) else 1000.0 * cast(m.ukurs as double) end as converted_amount
from (select 1 as one) p left join m on true
