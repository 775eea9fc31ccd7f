-- Delivered value per delivery item summed over its rows of the fulfilment grain.
with oi as (
  select p.mandt, p.vbeln, p.posnr from vbap p join vbak k on p.mandt = k.mandt and p.vbeln = k.vbeln
), di as (
  select i.mandt, i.vgbel, i.vgpos, i.vbeln as delivery, i.posnr as delivery_item, i.lfimg, i.netpr
  from lips i join likp h on i.mandt = h.mandt and i.vbeln = h.vbeln
), g as (
  select oi.mandt, di.delivery, di.delivery_item, di.lfimg * di.netpr as delivered_value
  from oi
  join di on di.mandt = oi.mandt and di.vgbel = oi.vbeln and di.vgpos = oi.posnr
  left join vbrp b on b.mandt = oi.mandt and b.aubel = oi.vbeln and b.aupos = oi.posnr
)
select mandt, delivery, delivery_item, cast(sum(delivered_value) as decimal(38,5)) as delivered_net_value,
       count(*) as rows
from g group by all
