-- Days of recurring fiscal periods: a day belongs to the first period end on or after it.
with ends as (
  select distinct p.mandt, p.periv, p.poper, cast(y + cast(p.reljr as integer) as integer) as fiscal_year,
    make_date(y, cast(bumon as integer), least(cast(butag as integer), day(last_day(make_date(y, cast(bumon as integer), 1))))) as period_end
  from t009b p join t009 v on v.mandt = p.mandt and v.periv = p.periv, (select unnest(range(2009, 2040)) as y)
  where p.bdatj = '0000' and v.mandt = '100' and v.xkale is null and v.xjabh is null
), periods as (
  select *, cast(lag(period_end) over (partition by mandt, periv order by period_end) + 1 as date) as period_start from ends
), years as (
  select mandt, periv, fiscal_year, min(period_start) as year_start, max(period_end) as year_end from periods group by all
), days as (
  select cast(unnest(generate_series(timestamp '2014-01-01', timestamp '2034-12-31', interval 1 day)) as date) as date
)
select p.mandt, p.periv, d.date, p.fiscal_year, p.poper as period, y.year_start, y.year_end
from days d join periods p on d.date between p.period_start and p.period_end
join years y on y.mandt = p.mandt and y.periv = p.periv and y.fiscal_year = p.fiscal_year
