"""Approximate aggregates stay within their stated error of exact values."""

from __future__ import annotations

import math

from tests.compare import duck_rows

from erpflow.plans import sales


def test_delay_quantiles_within_rank_tolerance(spark, sf_dir):
    got = {(r.mandt, r.vstel, r.month): r for r in sales.delivery_delay_quantiles(spark, sf_dir).collect()}
    _, rows = duck_rows(
        """select mandt, vstel, cast(date_trunc('month', wadat) as date) as month,
                  list(cast(wadat_ist - wadat as integer) order by cast(wadat_ist - wadat as integer)) as delays
           from likp where wadat is not null and wadat_ist is not null group by all""",
        sf_dir,
    )
    assert len(rows) == len(got)
    for mandt, vstel, month, delays in rows:
        r = got[(mandt, vstel, month)]
        n = len(delays)
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = delays.index(value) + 1
            hi = n - delays[::-1].index(value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_customers_within_five_percent(spark, sf_dir):
    got = {(r.mandt, r.vkorg, r.month): r for r in sales.distinct_customers_by_month(spark, sf_dir).collect()}
    _, rows = duck_rows(
        """select mandt, vkorg, cast(date_trunc('month', erdat) as date) as month, count(*) as orders,
                  count(distinct kunnr) as customers from vbak group by all""",
        sf_dir,
    )
    assert len(rows) == len(got)
    for mandt, vkorg, month, orders, customers in rows:
        r = got[(mandt, vkorg, month)]
        assert r.orders == orders
        assert abs(r.customers - customers) <= 0.05 * customers
