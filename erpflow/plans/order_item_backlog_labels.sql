-- Confirmed quantity, fill rate and backlog labels per order item row.
with conf as (
  select mandt, vbeln, posnr, sum(bmeng) as confirmed from vbep group by all
)
select p.mandt, p.vbeln, p.posnr, p.recordstamp, p.kwmeng as ordered,
       cast(c.confirmed as decimal(25,3)) as confirmed,
       case when p.kwmeng = 0 then 0.0
            else cast(c.confirmed as double) / cast(p.kwmeng as double) * 100.0 end as fill_rate,
       case when p.kwmeng > c.confirmed then 'BackOrder' else 'NotBackOrder' end as back_order,
       case when p.abgru is not null then 'Canceled' else 'NotCanceled' end as canceled,
       case k.gbstk when 'A' then 'Not yet Processed' when 'B' then 'Partially Processed'
                    when 'C' then 'Completely Processed' else 'Not relevant' end as processing_status,
       case when k.vbtyp = 'C' then p.vbeln end as incoming_order
from vbap p join vbak k on p.mandt = k.mandt and p.vbeln = k.vbeln
left join conf c on c.mandt = p.mandt and c.vbeln = p.vbeln and c.posnr = p.posnr
