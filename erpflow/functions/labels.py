"""KPI labels of the sales and vendor marts, as Column expressions.

A label is ``when(test, yes).otherwise(no)``: a NULL test takes the "else"
label, so an undelivered item is both ``NotDelayed`` and
``NotDeliveredOnTime``.  Tests are never negated with the labels swapped,
because that would move the NULL rows to the other label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from erpflow.functions.dates import ColumnOrName, _col


def processing_status(gbstk: ColumnOrName) -> Column:
    """Overall processing status text of a sales document."""
    s = _col(gbstk)
    return (
        F.when(s == "A", "Not yet Processed")
        .when(s == "B", "Partially Processed")
        .when(s == "C", "Completely Processed")
        .otherwise("Not relevant")
    )


def late_delivery(pod: ColumnOrName, due: ColumnOrName) -> Column:
    return F.when(_col(pod) > _col(due), "Delayed").otherwise("NotDelayed")


def on_time_delivery(pod: ColumnOrName, due: ColumnOrName) -> Column:
    return F.when(_col(pod) <= _col(due), "DeliveredOnTime").otherwise("NotDeliveredOnTime")


def blocked_order(lifsk: ColumnOrName, faksk: ColumnOrName) -> Column:
    """NotBlocked only when both blocks are NULL; a blank block counts as set."""
    return F.when(_col(lifsk).isNull() & _col(faksk).isNull(), "NotBlocked").otherwise("Blocked")


def incoming_order(vbtyp: ColumnOrName, vbeln: ColumnOrName) -> Column:
    """The order number for incoming orders (category C), else NULL."""
    return F.when(_col(vbtyp) == "C", _col(vbeln))


def in_full(ordered: ColumnOrName, delivered: ColumnOrName) -> Column:
    # The "not" label keeps the spelling of the established report.
    return F.when(_col(ordered) == _col(delivered), "DeliveredInFull").otherwise("NotDeliverdInFull")


def otif(pod: ColumnOrName, due: ColumnOrName, ordered: ColumnOrName, delivered: ColumnOrName) -> Column:
    return F.when(
        (_col(pod) <= _col(due)) & (_col(ordered) == _col(delivered)), "OTIF"
    ).otherwise("NotOTIF")


def fill_rate(confirmed: ColumnOrName, ordered: ColumnOrName, zero_ordered_as_null: bool = False) -> Column:
    """confirmed / ordered x 100 as a double.

    Zero ordered gives 0 (or NULL with ``zero_ordered_as_null``); otherwise a
    NULL input gives NULL.
    """
    c, o = _col(confirmed), _col(ordered)
    ratio = c.cast("double") / o.cast("double") * 100.0
    zero = F.lit(None).cast("double") if zero_ordered_as_null else F.lit(0.0)
    return F.when(o == 0, zero).otherwise(ratio)


def back_order(ordered: ColumnOrName, confirmed: ColumnOrName) -> Column:
    return F.when(_col(ordered) > _col(confirmed), "BackOrder").otherwise("NotBackOrder")


def open_order(ordered: ColumnOrName, delivered: ColumnOrName, billed: ColumnOrName) -> Column:
    o, d, b = _col(ordered), _col(delivered), _col(billed)
    return F.when((o == d) & (d == b), "NotOpenOrder").otherwise("OpenOrder")


def canceled_order(abgru: ColumnOrName) -> Column:
    """Canceled when a rejection reason is set; a blank reason counts."""
    return F.when(_col(abgru).isNotNull(), "Canceled").otherwise("NotCanceled")


def vendor_on_time(flag: ColumnOrName) -> Column:
    f = _col(flag)
    return F.when(f.isNull(), "NotApplicable").when(f, "NotDelayed").otherwise("Delayed")


def vendor_in_full(flag: ColumnOrName) -> Column:
    f = _col(flag)
    return F.when(f.isNull(), "NotApplicable").when(f, "DeliveredInFull").otherwise("NotDeliveredInFull")


def vendor_otif(on_time: ColumnOrName, in_full_flag: ColumnOrName) -> Column:
    a, b = _col(on_time), _col(in_full_flag)
    return F.when(a.isNull() | b.isNull(), "NotApplicable").when(a & b, "OTIF").otherwise("NotOTIF")


def invoice_accuracy(accurate: ColumnOrName, ordered: ColumnOrName, invoiced: ColumnOrName) -> Column:
    a, o, i = _col(accurate), _col(ordered), _col(invoiced)
    return (
        F.when(a.isNull() | i.isNull(), "NotApplicable")
        .when(a & (o == i), "AccurateInvoice")
        .otherwise("InaccurateInvoice")
    )


def past_due(delivered: ColumnOrName, due: ColumnOrName, as_of) -> Column:
    """Delivered items are NotApplicable; open ones PastDue after the due date."""
    return (
        F.when(F.coalesce(_col(delivered), F.lit(False)), "NotApplicable")
        .when(F.lit(as_of) > _col(due), "PastDue")
        .otherwise("Open")
    )
