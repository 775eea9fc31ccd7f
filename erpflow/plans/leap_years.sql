-- Leap-year flags from 1900 to 2100, widened to every order creation year.
with b as (
  select least(1900, coalesce(min(year(erdat)), 1900)) as lo, greatest(2100, coalesce(max(year(erdat)), 2100)) as hi
  from vbak
)
select cast(y as integer) as year, (y % 4 = 0 and y % 100 <> 0) or y % 400 = 0 as is_leap
from b, range(b.lo, b.hi + 1) t(y)
