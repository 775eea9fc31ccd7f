-- Monthly OTIF share of delivered grain rows per tenant and sales organization.
with oi as (
  select p.mandt, p.vbeln, p.posnr, p.kwmeng, k.vkorg
  from vbap p join vbak k on p.mandt = k.mandt and p.vbeln = k.vbeln
), di as (
  select i.mandt, i.vgbel, i.vgpos, i.lfimg, h.lfdat, h.podat
  from lips i join likp h on i.mandt = h.mandt and i.vbeln = h.vbeln
), g as (
  select oi.mandt, oi.vkorg, cast(date_trunc('month', di.lfdat) as date) as due_month,
         case when di.podat <= di.lfdat and oi.kwmeng = di.lfimg then 1 else 0 end as is_otif,
         case when di.podat <= di.lfdat then 1 else 0 end as is_on_time
  from oi
  join di on di.mandt = oi.mandt and di.vgbel = oi.vbeln and di.vgpos = oi.posnr
  left join vbrp b on b.mandt = oi.mandt and b.aubel = oi.vbeln and b.aupos = oi.posnr
)
select mandt, vkorg, due_month, count(*) as rows, cast(sum(is_otif) as bigint) as otif_rows,
       cast(sum(is_on_time) as bigint) as on_time_rows,
       cast(sum(is_otif) as double) / cast(count(*) as double) as otif_share
from g group by all
