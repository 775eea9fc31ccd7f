-- The ten materials with the most late grain rows.
with oi as (
  select p.mandt, p.vbeln, p.posnr, p.matnr from vbap p join vbak k on p.mandt = k.mandt and p.vbeln = k.vbeln
), di as (
  select i.mandt, i.vgbel, i.vgpos, h.lfdat, h.podat
  from lips i join likp h on i.mandt = h.mandt and i.vbeln = h.vbeln
), counts as (
  select oi.mandt, oi.matnr, count(*) as late_rows
  from oi
  join di on di.mandt = oi.mandt and di.vgbel = oi.vbeln and di.vgpos = oi.posnr
  left join vbrp b on b.mandt = oi.mandt and b.aubel = oi.vbeln and b.aupos = oi.posnr
  where di.podat > di.lfdat
  group by all
)
select cast(row_number() over (order by late_rows desc, mandt asc nulls last, matnr asc nulls last) as integer) as rank,
       mandt, matnr, late_rows
from counts
order by late_rows desc, mandt asc nulls last, matnr asc nulls last
limit 10
