-- Share of order item rows with a Returned invoice combination per tenant, sales organization and month.
with labelled as (
  select p.mandt, k.vkorg, p.erdat,
         case
           when k.vbtyp = 'H' then
             case when p.vgtyp = 'C' and p.vgbel = k.vgbel and p.posnr = p.vgpos then 1 else 0 end
           else
             case when p.vgtyp = 'M' and exists (
               select 1 from vbrp b
               where b.mandt = p.mandt and b.aubel = p.vbeln and b.aupos = p.posnr and b.vgbel = p.vgbel and b.vgpos = p.vgpos
             ) then 1 else 0 end
         end as returned
  from vbap p join vbak k on p.mandt = k.mandt and p.vbeln = k.vbeln
)
select mandt, vkorg, cast(date_trunc('month', erdat) as date) as month, count(*) as items,
       cast(sum(returned) as bigint) as returned_items,
       cast(sum(returned) as double) / cast(count(*) as double) as return_share
from labelled group by all
