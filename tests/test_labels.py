"""KPI labels against a plain-Python statement of the rules, on random rows
that include NULLs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from erpflow.functions import labels as L
from tests.rows import frame

dates = st.one_of(st.none(), st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2024, 1, 20)))
qty = st.one_of(st.none(), st.sampled_from([Decimal("0"), Decimal("4"), Decimal("10"), Decimal("10.5")]))
flags = st.one_of(st.none(), st.booleans())
codes = st.one_of(st.none(), st.sampled_from(["", "X", "01"]))


def lt_eq(a, b):
    return None if a is None or b is None else a <= b


def expected(pod, due, ordered, delivered, billed, confirmed, lifsk, faksk):
    def pick(cond, yes, no):
        return yes if cond else no

    both = None if lt_eq(pod, due) is None or ordered is None or delivered is None else (
        pod <= due and ordered == delivered)
    return (
        pick(lt_eq(pod, due), "DeliveredOnTime", "NotDeliveredOnTime"),
        pick(pod is not None and due is not None and pod > due, "Delayed", "NotDelayed"),
        pick(ordered is not None and delivered is not None and ordered == delivered, "DeliveredInFull",
             "NotDeliverdInFull"),
        pick(both, "OTIF", "NotOTIF"),
        pick(None not in (ordered, delivered, billed) and ordered == delivered == billed, "NotOpenOrder",
             "OpenOrder"),
        pick(lifsk is None and faksk is None, "NotBlocked", "Blocked"),
        pick(ordered is not None and confirmed is not None and ordered > confirmed, "BackOrder", "NotBackOrder"),
    )


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(dates, dates, qty, qty, qty, qty, codes, codes), min_size=1, max_size=40))
def test_sales_labels(spark, rows):
    ddl = ("pod date, due date, ordered decimal(15,3), delivered decimal(15,3), billed decimal(15,3), "
           "confirmed decimal(15,3), lifsk string, faksk string")
    df = frame(spark, ddl, rows)
    got = df.select(
        L.on_time_delivery("pod", "due"), L.late_delivery("pod", "due"), L.in_full("ordered", "delivered"),
        L.otif("pod", "due", "ordered", "delivered"), L.open_order("ordered", "delivered", "billed"),
        L.blocked_order("lifsk", "faksk"), L.back_order("ordered", "confirmed"),
    ).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected(*r) for r in rows)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(flags, flags, flags, qty, qty, flags, dates), min_size=1, max_size=40))
def test_vendor_labels(spark, rows):
    as_of = dt.date(2024, 1, 10)
    df = frame(spark, "on_time boolean, in_full boolean, accurate boolean, ordered decimal(15,3), "
                      "invoiced decimal(15,3), delivered boolean, due date", rows)
    got = df.select(
        L.vendor_on_time("on_time"), L.vendor_in_full("in_full"), L.vendor_otif("on_time", "in_full"),
        L.invoice_accuracy("accurate", "ordered", "invoiced"), L.past_due("delivered", "due", as_of),
    ).collect()

    def want(on_time, in_full_, accurate, ordered, invoiced, delivered, due):
        return (
            "NotApplicable" if on_time is None else ("NotDelayed" if on_time else "Delayed"),
            "NotApplicable" if in_full_ is None else ("DeliveredInFull" if in_full_ else "NotDeliveredInFull"),
            "NotApplicable" if on_time is None or in_full_ is None else (
                "OTIF" if on_time and in_full_ else "NotOTIF"),
            "NotApplicable" if accurate is None or invoiced is None else (
                "AccurateInvoice" if accurate and ordered is not None and ordered == invoiced
                else "InaccurateInvoice"),
            "NotApplicable" if delivered else ("PastDue" if due is not None and as_of > due else "Open"),
        )

    assert sorted(tuple(r) for r in got) == sorted(want(*r) for r in rows)


def test_fill_rate(spark):
    rows = [(Decimal("6"), Decimal("10")), (None, Decimal("10")), (None, Decimal("0")), (Decimal("0"), Decimal("0"))]
    df = frame(spark, "confirmed decimal(25,3), ordered decimal(15,3)", rows)
    plain = [r[0] for r in df.select(L.fill_rate("confirmed", "ordered")).collect()]
    localized = [r[0] for r in df.select(L.fill_rate("confirmed", "ordered", zero_ordered_as_null=True)).collect()]
    assert plain == [60.0, None, 0.0, 0.0] and localized == [60.0, None, None, None]
