-- Positive order-to-proof-of-delivery days per order item and delivery item.
select p.mandt, p.vbeln, p.posnr, p.recordstamp, i.vbeln as delivery, i.posnr as delivery_item,
       case when h.wadat_ist is null or h.podat is null or h.potim is null or k.erzet is null then null
            else cast(h.podat - p.erdat as integer) end as cycle_time_days
from vbap p
join vbak k on p.mandt = k.mandt and p.vbeln = k.vbeln
join lips i on i.mandt = p.mandt and i.vgbel = p.vbeln and i.vgpos = p.posnr
join likp h on h.mandt = i.mandt and h.vbeln = i.vbeln
