-- Current version of every order item: newest record stamp, then greatest quantity and value.
select mandt, vbeln, posnr, recordstamp, matnr, kwmeng, netwr, abgru
from vbap
qualify row_number() over (partition by mandt, vbeln, posnr order by recordstamp desc, kwmeng desc, netwr desc) = 1
