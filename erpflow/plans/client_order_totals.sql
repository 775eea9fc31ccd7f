-- Distinct orders, grain rows and grain rows with a delivery item per tenant.
with oi as (
  select p.mandt, p.vbeln, p.posnr from vbap p join vbak k on p.mandt = k.mandt and p.vbeln = k.vbeln
), di as (
  select i.mandt, i.vgbel, i.vgpos, i.posnr as delivery_item
  from lips i join likp h on i.mandt = h.mandt and i.vbeln = h.vbeln
), g as (
  select oi.mandt, oi.vbeln, oi.posnr, di.delivery_item
  from oi
  left join di on di.mandt = oi.mandt and di.vgbel = oi.vbeln and di.vgpos = oi.posnr
  left join vbrp b on b.mandt = oi.mandt and b.aubel = oi.vbeln and b.aupos = oi.posnr
)
select mandt, count(distinct vbeln) as total_orders, count(posnr) as total_order_items,
       count(delivery_item) as total_deliveries
from g group by all
