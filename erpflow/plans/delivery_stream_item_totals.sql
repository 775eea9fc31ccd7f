-- Delivered quantity, item count and latest record stamp per referenced order item.
select mandt, vgbel, vgpos, count(*) as delivery_items, cast(sum(lfimg) as decimal(25,3)) as delivered,
       max(recordstamp) as last_recordstamp
from lips group by all
