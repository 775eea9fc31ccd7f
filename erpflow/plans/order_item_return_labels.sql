-- Returned / NotReturned per order item row x invoice item.
select p.mandt, p.vbeln, p.posnr, p.recordstamp, b.vbeln as invoice, b.posnr as invoice_item,
       case
         when k.vbtyp = 'H' then
           case when p.vgtyp = 'C' and p.vgbel = k.vgbel and p.posnr = p.vgpos then 'Returned' else 'NotReturned' end
         else
           case when p.vgtyp = 'M' and b.vgbel = p.vgbel and b.vgpos = p.vgpos then 'Returned' else 'NotReturned' end
       end as return_order
from vbap p join vbak k on p.mandt = k.mandt and p.vbeln = k.vbeln
left join vbrp b on b.mandt = p.mandt and b.aubel = p.vbeln and b.aupos = p.posnr
