-- Delivery items with return signs, goods-issue delay and delivered value.
select i.mandt, i.vbeln, i.posnr,
       case when h.vbtyp in ('H','K','N','O','T','6') or i.shkzg in ('B','S','X') then 'X' else '' end as is_return,
       cast(case when h.vbtyp in ('H','K','N','O','T','6') then -h.netwr else h.netwr end as decimal(15,2)) as header_net_value,
       cast(case when i.shkzg in ('B','S','X') then -i.ntgew else i.ntgew end as decimal(15,3)) as ntgew,
       cast(case when i.shkzg in ('B','S','X') then -i.brgew else i.brgew end as decimal(15,3)) as brgew,
       cast(case when i.shkzg in ('B','S','X') then -i.volum else i.volum end as decimal(15,3)) as volum,
       cast(h.wadat_ist - h.wadat as integer) as delay_days,
       cast(i.lfimg * i.netpr as decimal(31,5)) as delivered_net_value
from lips i join likp h on h.mandt = i.mandt and h.vbeln = i.vbeln
