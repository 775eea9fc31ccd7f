-- References filled in, those without a target row, and the targets missing.
select 'vbap-vbak' as reference, count(*) as checked, count(*) filter (lost) as dangling, count(distinct key) filter (lost) as missing_targets
from (select row(s.mandt, s.vbeln) as key, not exists (select 1 from vbak t where t.mandt = s.mandt and t.vbeln = s.vbeln) as lost from vbap s where s.vbeln is not null)
union all
select 'lips-likp' as reference, count(*) as checked, count(*) filter (lost) as dangling, count(distinct key) filter (lost) as missing_targets
from (select row(s.mandt, s.vbeln) as key, not exists (select 1 from likp t where t.mandt = s.mandt and t.vbeln = s.vbeln) as lost from lips s where s.vbeln is not null)
union all
select 'vbrp-vbrk' as reference, count(*) as checked, count(*) filter (lost) as dangling, count(distinct key) filter (lost) as missing_targets
from (select row(s.mandt, s.vbeln) as key, not exists (select 1 from vbrk t where t.mandt = s.mandt and t.vbeln = s.vbeln) as lost from vbrp s where s.vbeln is not null)
union all
select 'vbep-vbap' as reference, count(*) as checked, count(*) filter (lost) as dangling, count(distinct key) filter (lost) as missing_targets
from (select row(s.mandt, s.vbeln, s.posnr) as key, not exists (select 1 from vbap t where t.mandt = s.mandt and t.vbeln = s.vbeln and t.posnr = s.posnr) as lost from vbep s where s.vbeln is not null and s.posnr is not null)
union all
select 'lips-vbap' as reference, count(*) as checked, count(*) filter (lost) as dangling, count(distinct key) filter (lost) as missing_targets
from (select row(s.mandt, s.vgbel, s.vgpos) as key, not exists (select 1 from vbap t where t.mandt = s.mandt and t.vbeln = s.vgbel and t.posnr = s.vgpos) as lost from lips s where s.vgbel is not null and s.vgpos is not null)
union all
select 'vbrp-vbap' as reference, count(*) as checked, count(*) filter (lost) as dangling, count(distinct key) filter (lost) as missing_targets
from (select row(s.mandt, s.aubel, s.aupos) as key, not exists (select 1 from vbap t where t.mandt = s.mandt and t.vbeln = s.aubel and t.posnr = s.aupos) as lost from vbrp s where s.aubel is not null and s.aupos is not null)
union all
select 'vbrp-lips' as reference, count(*) as checked, count(*) filter (lost) as dangling, count(distinct key) filter (lost) as missing_targets
from (select row(s.mandt, s.vgbel, s.vgpos) as key, not exists (select 1 from lips t where t.mandt = s.mandt and t.vbeln = s.vgbel and t.posnr = s.vgpos) as lost from vbrp s where s.vgbel is not null and s.vgpos is not null)
union all
select 'ekpo-ekko' as reference, count(*) as checked, count(*) filter (lost) as dangling, count(distinct key) filter (lost) as missing_targets
from (select row(s.mandt, s.ebeln) as key, not exists (select 1 from ekko t where t.mandt = s.mandt and t.ebeln = s.ebeln) as lost from ekpo s where s.ebeln is not null)
union all
select 'eket-ekpo' as reference, count(*) as checked, count(*) filter (lost) as dangling, count(distinct key) filter (lost) as missing_targets
from (select row(s.mandt, s.ebeln, s.ebelp) as key, not exists (select 1 from ekpo t where t.mandt = s.mandt and t.ebeln = s.ebeln and t.ebelp = s.ebelp) as lost from eket s where s.ebeln is not null and s.ebelp is not null)
union all
select 'ekbe-ekpo' as reference, count(*) as checked, count(*) filter (lost) as dangling, count(distinct key) filter (lost) as missing_targets
from (select row(s.mandt, s.ebeln, s.ebelp) as key, not exists (select 1 from ekpo t where t.mandt = s.mandt and t.ebeln = s.ebeln and t.ebelp = s.ebelp) as lost from ekbe s where s.ebeln is not null and s.ebelp is not null)
union all
select 'preceding-vbap' as reference, count(*) as checked, count(*) filter (lost) as dangling, count(distinct key) filter (lost) as missing_targets
from (select row(s.mandt, s.vgbel, s.vgpos) as key, not exists (select 1 from vbap t where t.mandt = s.mandt and t.vbeln = s.vgbel and t.posnr = s.vgpos) as lost from vbap s where s.vgbel is not null and s.vgpos is not null and s.vgtyp = 'C')
union all
select 'preceding-vbrp' as reference, count(*) as checked, count(*) filter (lost) as dangling, count(distinct key) filter (lost) as missing_targets
from (select row(s.mandt, s.vgbel, s.vgpos) as key, not exists (select 1 from vbrp t where t.mandt = s.mandt and t.vbeln = s.vgbel and t.posnr = s.vgpos) as lost from vbap s where s.vgbel is not null and s.vgpos is not null and s.vgtyp = 'M')
