-- Invoice receipt totals per PO item.
select mandt, ebeln, ebelp, cast(sum(menge) as decimal(25,3)) as invoice_quantity,
       cast(sum(dmbtr) as decimal(25,2)) as invoice_amount, count(*) as invoice_count,
       max(budat) as invoice_date, cast(max(year(budat)) as integer) as invoice_year,
       cast(max(month(budat)) as integer) as invoice_month, cast(max(weekofyear(budat)) as integer) as invoice_week
from ekbe where vgabe = '2' group by all
