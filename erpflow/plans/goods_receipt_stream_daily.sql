-- Daily receipts, received quantity, rejections and reversals per tenant.
select mandt, budat, count(*) filter (where bwart = '101') as receipts,
       cast(sum(case when bwart = '101' then menge end) as decimal(25,3)) as received,
       count(*) filter (where bwart in ('122', '161')) as rejections,
       count(*) filter (where bwart = '102') as reversals
from ekbe where vgabe = '1' group by all
