-- On-time, in-full and accurate flags per goods movement row.
with s as (
  select mandt, ebeln, ebelp, max(eindt) as eindt from eket group by all
), lines as (
  select i.mandt, i.ebeln, i.ebelp, h.bedat, i.menge, i.untto, i.uebto, i.elikz, s.eindt,
         coalesce(i.untto * i.menge / 100, 0) as under_tol, coalesce(i.uebto * i.menge / 100, 0) as over_tol
  from ekpo i
  join ekko h on h.mandt = i.mandt and h.ebeln = i.ebeln
  left join s on s.mandt = i.mandt and s.ebeln = i.ebeln and s.ebelp = i.ebelp
  where h.bsart in ('NB', 'ENB') and i.pstyp <> '2'
), mv as (
  select l.*, e.belnr, e.bwart, e.budat, e.menge as mv_menge, e.dmbtr,
         case when e.bwart = '101' then e.menge else -e.menge end as signed_quantity,
         case when e.bwart = '101' then e.dmbtr else -e.dmbtr end as signed_amount
  from lines l
  left join (select * from ekbe where vgabe = '1' and bwart in ('101','102','122','161')) e
    on e.mandt = l.mandt and e.ebeln = l.ebeln and e.ebelp = l.ebelp
), gr as (
  select mv.*,
         max(budat) over (partition by mandt, ebeln, ebelp) as last_move,
         sum(signed_quantity) over (partition by mandt, ebeln, ebelp) as net
  from mv
), flags as (
  select gr.*,
    case when bwart = '101' then budat end as posting_date,
    coalesce(bwart in ('122','161'), false) as is_rejected,
    case when bwart in ('122','161') then mv_menge else 0 end as rejected_quantity,
    elikz is not null as is_delivered,
    case when elikz = 'X' then (case when bwart = '101' then cast(last_move - bedat as integer) else 0 end) end as cycle_time_days,
    case when elikz = 'X' then (bwart = '101' and budat <= eindt) is true end as on_time,
    case when elikz = 'X' then coalesce(case when untto is null and uebto is null then net >= menge
                                        else net >= menge - under_tol or net <= menge + over_tol end, false) end as in_full,
    case when elikz = 'X' then coalesce(case when untto is null and uebto is null then net = menge
                                        else net between menge - under_tol and menge + over_tol end, false) end as accurate
  from gr
)
select mandt, ebeln, ebelp, belnr, bwart, on_time, in_full, accurate from flags
