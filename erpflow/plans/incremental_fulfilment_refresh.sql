-- Fulfilment labels over the current version of each order item.
with oi as (
  select p.mandt, p.vbeln, p.posnr, p.recordstamp, p.erdat, p.kwmeng
  from (select * from vbap qualify row_number() over (
          partition by mandt, vbeln, posnr order by recordstamp desc, kwmeng desc, netwr desc, matnr desc) = 1) p
  join vbak k on p.mandt = k.mandt and p.vbeln = k.vbeln
), di as (
  select i.mandt, i.vgbel, i.vgpos, i.vbeln as delivery, i.posnr as delivery_item, i.lfimg,
         h.lfdat, h.podat, h.potim, h.wadat_ist, h.lifsk, h.faksk
  from lips i join likp h on i.mandt = h.mandt and i.vbeln = h.vbeln
)
select oi.mandt, oi.vbeln, oi.posnr, di.delivery, di.delivery_item,
       b.vbeln as invoice, b.posnr as invoice_item,
       case when di.podat <= di.lfdat then 'DeliveredOnTime' else 'NotDeliveredOnTime' end as on_time,
       case when oi.kwmeng = di.lfimg then 'DeliveredInFull' else 'NotDeliverdInFull' end as in_full,
       case when di.podat <= di.lfdat and oi.kwmeng = di.lfimg then 'OTIF' else 'NotOTIF' end as otif,
       case when oi.kwmeng = di.lfimg and di.lfimg = b.fkimg then 'NotOpenOrder' else 'OpenOrder' end as open_order,
       case when di.lifsk is null and di.faksk is null then 'NotBlocked' else 'Blocked' end as blocked,
       case when di.wadat_ist is null or di.podat is null or di.potim is null then null
            else cast(oi.erdat - di.podat as integer) end as cycle_time_days
from oi
left join di on di.mandt = oi.mandt and di.vgbel = oi.vbeln and di.vgpos = oi.posnr
left join vbrp b on b.mandt = oi.mandt and b.aubel = oi.vbeln and b.aupos = oi.posnr
