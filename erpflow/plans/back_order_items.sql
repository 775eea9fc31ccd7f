-- Incoming, not rejected order items confirmed short of the ordered quantity.
with conf as (
  select mandt, vbeln, posnr, sum(bmeng) as confirmed from vbep group by all
)
select p.mandt, p.vbeln, p.posnr, p.recordstamp, p.kwmeng as ordered,
       cast(c.confirmed as decimal(25,3)) as confirmed,
       cast(p.kwmeng - coalesce(c.confirmed, 0) as decimal(26,3)) as short_quantity
from vbap p join vbak k on p.mandt = k.mandt and p.vbeln = k.vbeln
left join conf c on c.mandt = p.mandt and c.vbeln = p.vbeln and c.posnr = p.posnr
where p.kwmeng > c.confirmed and p.abgru is null and k.vbtyp = 'C'
