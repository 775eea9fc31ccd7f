-- Steps of every order item by date, counted by their sequence.
with items as (
  select distinct i.mandt, i.vbeln, i.posnr, k.erdat from vbap i join vbak k on k.mandt = i.mandt and k.vbeln = i.vbeln
), deliveries as (
  select distinct l.mandt, l.vgbel as vbeln, l.vgpos as posnr, l.vbeln as document, h.erdat, h.wadat_ist, h.podat
  from lips l join likp h on h.mandt = l.mandt and h.vbeln = l.vbeln
), invoices as (
  select distinct l.mandt, l.aubel as vbeln, l.aupos as posnr, l.vbeln as document, h.fkdat
  from vbrp l join vbrk h on h.mandt = l.mandt and h.vbeln = l.vbeln
), events as (
  select mandt, vbeln, posnr, erdat as date, 1 as step, 'Order' as name from items
  union all select mandt, vbeln, posnr, erdat, 2, 'Delivery' from deliveries
  union all select mandt, vbeln, posnr, wadat_ist, 3, 'GoodsIssue' from deliveries
  union all select mandt, vbeln, posnr, podat, 4, 'Proof' from deliveries
  union all select mandt, vbeln, posnr, fkdat, 5, 'Invoice' from invoices
), paths as (
  select e.mandt, e.vbeln, e.posnr, string_agg(e.name, ' > ' order by e.date, e.step) as path, max(e.date) - min(e.date) as days
  from events e join items i on i.mandt = e.mandt and i.vbeln = e.vbeln and i.posnr = e.posnr
  where e.date is not null group by e.mandt, e.vbeln, e.posnr
)
select mandt, path, count(*) as items, count(*) / sum(count(*)) over (partition by mandt) as share, avg(days) as average_days
from paths group by mandt, path
