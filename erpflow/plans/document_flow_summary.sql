-- Follow-on deliveries and invoices per order item.
with items as (select distinct mandt, vbeln, posnr from vbap),
dl as (
  select i.mandt, i.vgbel, i.vgpos, count(*) as delivery_items, sum(i.lfimg) as delivered,
         min(h.wadat_ist) as first_goods_issue
  from lips i left join likp h on h.mandt = i.mandt and h.vbeln = i.vbeln group by all
), bl as (
  select b.mandt, b.aubel, b.aupos, count(*) as invoice_items, sum(b.fkimg) as billed,
         max(h.fkdat) as last_billing_date
  from vbrp b left join vbrk h on h.mandt = b.mandt and h.vbeln = b.vbeln group by all
)
select it.mandt, it.vbeln, it.posnr, coalesce(dl.delivery_items, 0) as delivery_items,
       cast(dl.delivered as decimal(25,3)) as delivered, dl.first_goods_issue,
       coalesce(bl.invoice_items, 0) as invoice_items, cast(bl.billed as decimal(25,3)) as billed,
       bl.last_billing_date
from items it
left join dl on dl.mandt = it.mandt and dl.vgbel = it.vbeln and dl.vgpos = it.posnr
left join bl on bl.mandt = it.mandt and bl.aubel = it.vbeln and bl.aupos = it.posnr
