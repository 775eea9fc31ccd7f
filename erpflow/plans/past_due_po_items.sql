-- Undelivered PO items past their due date.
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
), rollup as (
  select mandt, ebeln, ebelp, max(bedat) as bedat, max(eindt) as eindt, cast(max(menge) as decimal(15,3)) as ordered,
         cast(sum(signed_quantity) as decimal(25,3)) as received_quantity,
         cast(sum(signed_amount) as decimal(25,2)) as received_amount,
         cast(sum(dmbtr) as decimal(25,2)) as local_amount,
         cast(sum(rejected_quantity) as decimal(25,3)) as rejected_quantity,
         max(posting_date) as last_posting_date, max(cycle_time_days) as cycle_time_days,
         coalesce(bool_or(is_delivered), false) as is_delivered, coalesce(bool_or(is_rejected), false) as is_rejected,
         coalesce(bool_and(on_time), true) as on_time, coalesce(bool_and(in_full), true) as in_full,
         coalesce(bool_and(accurate), true) as accurate
  from flags group by mandt, ebeln, ebelp
), inv as (
  select mandt, ebeln, ebelp, cast(sum(menge) as decimal(25,3)) as invoice_quantity,
         cast(sum(dmbtr) as decimal(25,2)) as invoice_amount
  from ekbe where vgabe = '2' group by all
), labelled as (
  select r.*, inv.invoice_quantity, inv.invoice_amount,
    case when r.on_time is null then 'NotApplicable' when r.on_time then 'NotDelayed' else 'Delayed' end as on_time_label,
    case when r.in_full is null then 'NotApplicable' when r.in_full then 'DeliveredInFull' else 'NotDeliveredInFull' end as in_full_label,
    case when r.on_time is null or r.in_full is null then 'NotApplicable' when r.on_time and r.in_full then 'OTIF' else 'NotOTIF' end as otif_label,
    case when r.accurate is null or inv.invoice_quantity is null then 'NotApplicable'
         when r.accurate and r.ordered = inv.invoice_quantity then 'AccurateInvoice' else 'InaccurateInvoice' end as invoice_label,
    case when coalesce(r.is_delivered, false) then 'NotApplicable' when date '2024-10-17' > r.eindt then 'PastDue' else 'Open' end as past_due_label
  from rollup r left join inv on inv.mandt = r.mandt and inv.ebeln = r.ebeln and inv.ebelp = r.ebelp
)
select l.mandt, l.ebeln, l.ebelp, h.lifnr, l.eindt, l.ordered, l.received_quantity,
       cast(date '2024-10-17' - l.eindt as integer) as days_overdue
from labelled l left join ekko h on h.mandt = l.mandt and h.ebeln = l.ebeln
where l.past_due_label = 'PastDue'
