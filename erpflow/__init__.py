"""Sales-fulfilment and vendor-performance analytics on Spark.

The package turns raw ERP extracts (sales orders, deliveries, invoices,
purchase orders, goods movements, exchange rates) into analysis-ready tables.
Every operator is a plain function over ``DataFrame`` and ``Column`` objects,
so Catalyst sees one declarative plan per job and can prune, push down and
pick the join strategy.

Layout:

* ``sources``   -- reading raw tables with schema checks, storing models.
* ``functions`` -- column-level helpers (date parts, KPI labels, rates).
* ``operators`` -- table-level transformations (currency, calendars,
  fiscal calendars, master data, sales, fulfilment, procurement, vendors,
  data quality, reporting).
* ``plans``     -- jobs that read a source folder and return a result.
* ``streaming`` -- stream and incremental maintenance of stored tables.
"""

from erpflow.params import RunParams

__all__ = ["RunParams"]
