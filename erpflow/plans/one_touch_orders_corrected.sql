-- One-touch order items: combinations occurring once, billed for the ordered quantity (by ordered-item reference).
with combos as (
  select p.mandt, p.vbeln, p.posnr, p.kwmeng, count(*) as n
  from vbap p
  join vbep e on e.mandt = p.mandt and e.vbeln = p.vbeln and e.posnr = p.posnr
  join lips l on l.mandt = p.mandt and l.vgbel = p.vbeln and l.vgpos = p.posnr
  group by p.mandt, p.vbeln, p.posnr, p.kwmeng, p.netwr, p.recordstamp,
           e.mandt, e.vbeln, e.posnr, e.etenr, e.bmeng,
           l.mandt, l.vbeln, l.posnr, l.erdat, l.aedat, l.recordstamp
  having count(*) < 2
)
select distinct c.mandt, c.vbeln, c.posnr, c.kwmeng, b.fkimg, c.n as touch_count
from combos c join vbrp b on b.mandt = c.mandt and b.aubel = c.vbeln and b.aupos = c.posnr
where c.kwmeng = b.fkimg
