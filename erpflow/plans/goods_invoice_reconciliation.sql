-- Purchase order items whose receipts and invoices differ in quantity or amount.
with postings as (
  select distinct *, vgabe = '2' as invoice, case when bwart = '101' then 1 else -1 end as sign
  from ekbe where vgabe = '2' or (vgabe = '1' and bwart in ('101', '102', '122', '161'))
), sums as (
  select mandt, ebeln, ebelp, waers,
    coalesce(sum(case when not invoice then sign * menge end), 0) as rq, coalesce(sum(case when invoice then menge end), 0) as iq,
    coalesce(sum(case when not invoice then sign * wrbtr end), 0) as ra, coalesce(sum(case when invoice then wrbtr end), 0) as ia,
    max(budat) as last_posting, bool_or(invoice) as invoiced, bool_or(not invoice) as received
  from postings group by mandt, ebeln, ebelp, waers
)
select s.mandt, s.ebeln, s.ebelp, s.waers, k.lifnr,
  cast(rq as decimal(25,3)) as received_quantity, cast(iq as decimal(25,3)) as invoiced_quantity, cast(rq - iq as decimal(25,3)) as open_quantity,
  cast(ra as decimal(25,2)) as received_amount, cast(ia as decimal(25,2)) as invoiced_amount, cast(ra - ia as decimal(25,2)) as open_amount,
  last_posting,
  case when not invoiced then 'NotInvoiced' when not received then 'NotReceived' when rq <> iq then 'QuantityDifference' else 'AmountDifference' end as status
from sums s left join (select distinct mandt, ebeln, lifnr from ekko) k on k.mandt = s.mandt and k.ebeln = s.ebeln
where rq <> iq or ra <> ia
