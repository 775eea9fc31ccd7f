-- Every order item at every month end, with what had left the warehouse by then.
with months as (
  select last_day(cast(unnest(generate_series(lo, hi, interval 1 month)) as date)) as month_end
  from (select cast(date_trunc('month', min(erdat)) as timestamp) as lo, cast(max(erdat) as timestamp) as hi from vbak)
), items as (
  select * from vbap qualify row_number() over (partition by mandt, vbeln, posnr order by recordstamp desc, kwmeng desc, netwr desc) = 1
), goods as (
  select l.mandt, l.vgbel, l.vgpos, h.wadat_ist, sum(l.lfimg) as lfimg
  from lips l join (select distinct mandt, vbeln, wadat_ist from likp) h on h.mandt = l.mandt and h.vbeln = l.vbeln group by all
), states as (
  select i.mandt, i.vbeln, i.posnr, k.vkorg, i.waerk, k.erdat, i.netpr, m.month_end, i.kwmeng - coalesce(sum(g.lfimg), 0) as open_quantity
  from items i join (select distinct mandt, vbeln, vkorg, erdat from vbak where vbtyp = 'C') k on k.mandt = i.mandt and k.vbeln = i.vbeln
  join months m on k.erdat <= m.month_end
  left join goods g on g.mandt = i.mandt and g.vgbel = i.vbeln and g.vgpos = i.posnr and g.wadat_ist <= m.month_end
  where i.abgru is null group by i.mandt, i.vbeln, i.posnr, k.vkorg, i.waerk, k.erdat, i.netpr, m.month_end, i.kwmeng
)
select mandt, vkorg, waerk, month_end, count(*) as open_items, cast(sum(open_quantity * netpr) as decimal(38,5)) as open_value, min(erdat) as oldest_order
from states where open_quantity > 0 group by mandt, vkorg, waerk, month_end
