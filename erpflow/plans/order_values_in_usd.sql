-- Order item net values in US dollars at the creation date.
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
select p.mandt, p.vbeln, p.posnr, p.recordstamp, p.waerk, r.ukurs as rate,
       case when r.ukurs < 0 then cast(p.netwr as double) * (1.0 / abs(cast(r.ukurs as double)))
            else cast(p.netwr as double) * cast(r.ukurs as double) end as netwr_usd
from vbap p left join intervals r
  on r.mandt = p.mandt and r.kurst = 'M' and r.fcurr = p.waerk and r.tcurr = 'USD'
 and p.erdat between r.valid_from and r.valid_to
