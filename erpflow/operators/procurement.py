"""Procurement facts: purchase documents, history, schedule lines and the
goods-movement grain with its delivery flags.

The item key is ``(mandt, ebeln, ebelp)``.  Goods movements are joined to
their item and every per-item quantity (latest movement, net received) is
a window on that same key, so the data is shuffled once by item and the
windows reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpflow.functions.dates import with_date_parts

PO_ITEM = ["mandt", "ebeln", "ebelp"]
STANDARD_ORDER_TYPES = ("NB", "ENB")
GOODS_RECEIPT, INVOICE_RECEIPT = "1", "2"  # history event types
RECEIPT = "101"  # goods receipt movement
MOVEMENTS = ("101", "102", "122", "161")  # receipt, reversal, return to vendor, return
REJECTIONS = ("122", "161")
PO_AMOUNTS = ("netpr", "netwr", "brtwr", "zwert", "effwr", "gnetwr", "bonba")


def purchase_documents(ekko: DataFrame, ekpo: DataFrame, factors: DataFrame) -> DataFrame:
    """Cleaned PO header x item: amounts scaled by the header currency, date
    parts of the change and PO dates.  Deleted items stay."""
    from erpflow.operators.currency import scale_amounts
    from erpflow.operators.sales import header_item

    df = header_item(ekko, ekpo, ("mandt", "ebeln"))
    df = scale_amounts(df, factors, "waers", PO_AMOUNTS)
    df = with_date_parts(df, "aedat", ("year", "quarter", "month", "week"))
    return with_date_parts(df, "bedat", ("year", "quarter", "month", "week"))


def scaled_document_amounts(ekko: DataFrame, ekpo: DataFrame, factors: DataFrame) -> DataFrame:
    """PO item amounts shifted to true currency units by the header currency."""
    from erpflow.operators.currency import scale_amounts

    df = ekpo.select(*PO_ITEM, *PO_AMOUNTS).join(ekko.select("mandt", "ebeln", "waers"), ["mandt", "ebeln"])
    df = scale_amounts(df, factors, "waers", PO_AMOUNTS)
    return df.select(*PO_ITEM, "waers", *[F.col(c).cast("decimal(23,6)").alias(c) for c in PO_AMOUNTS])


def purchase_history(ekbe: DataFrame, factors: DataFrame) -> DataFrame:
    """Goods and invoice receipts with scaled amounts and parts of the posting
    and document dates."""
    from erpflow.operators.currency import scale_amounts

    df = ekbe.where(F.col("vgabe").isin(GOODS_RECEIPT, INVOICE_RECEIPT))
    df = scale_amounts(df, factors, "waers", ["dmbtr", "wrbtr"])
    parts = ("year", "month", "week", "quarter")
    df = with_date_parts(with_date_parts(df, "budat", parts), "bldat", parts)
    df = df.withColumns({c: F.col(c).cast("decimal(23,6)") for c in ("dmbtr", "wrbtr")})
    lead = [*PO_ITEM, "vgabe", "gjahr", "belnr", "buzei"]
    lead += [c for date in ("budat", "bldat") for c in (date, *[f"{date}_{p}" for p in parts])] + ["dmbtr", "wrbtr"]
    return df.select(*lead, *[c for c in df.columns if c not in lead])


def purchase_history_receipts(ekbe: DataFrame, factors: DataFrame) -> DataFrame:
    df = purchase_history(ekbe, factors)
    return df.select(
        *PO_ITEM, "vgabe", "gjahr", "belnr", "buzei", "bwart", "budat",
        "budat_year", "budat_month", "budat_week", "menge",
        F.col("dmbtr").cast("decimal(23,6)"), F.col("wrbtr").cast("decimal(23,6)"),
    )


def po_schedule(eket: DataFrame) -> DataFrame:
    """Schedule lines with year, month, ISO week and quarter of the due date
    and the order date; other schedule-line columns follow."""
    parts = ("year", "month", "week", "quarter")
    df = with_date_parts(with_date_parts(eket, "eindt", parts), "bedat", parts)
    lead = ["mandt", "ebeln", "ebelp", "etenr"]
    lead += ["eindt", *[f"eindt_{p}" for p in parts], "bedat", *[f"bedat_{p}" for p in parts]]
    return df.select(*lead, *[c for c in df.columns if c not in lead])


def po_schedule_lines(ekko: DataFrame, ekpo: DataFrame, eket: DataFrame) -> DataFrame:
    """Standard PO items (NB, ENB; item category not 2) with their latest due
    date and the tolerances as quantities.  Schedule lines are aggregated to
    the item before the join."""
    head = ekko.where(F.col("bsart").isin(*STANDARD_ORDER_TYPES)).select(
        "mandt", "ebeln", "lifnr", "bedat", "waers", "bukrs"
    )
    items = ekpo.where(F.col("pstyp") != "2").select(
        *PO_ITEM, "menge", "untto", "uebto", "elikz", "matnr", "mtart", "netpr", "netwr"
    )
    sched = eket.groupBy(*PO_ITEM).agg(
        F.max("eindt").alias("eindt"), F.max("bedat").alias("schedule_bedat")
    )
    return with_tolerances(items.join(head, ["mandt", "ebeln"], "inner").join(sched, PO_ITEM, "left"))


def with_tolerances(items: DataFrame) -> DataFrame:
    """Under- and over-delivery tolerances as quantities."""

    def tolerance(pct: str):
        return F.coalesce(F.col(pct) * F.col("menge") / F.lit(100), F.lit(0)).cast("decimal(22,6)")

    return items.withColumns({"under_tolerance": tolerance("untto"), "over_tolerance": tolerance("uebto")})


def _is_receipt():
    return F.col("bwart") == RECEIPT


def with_signed_receipts(df: DataFrame) -> DataFrame:
    """Quantity and local amount as they are for receipts (101), negated for
    reversals and returns; the posting date is kept for receipts only."""
    return df.withColumns(
        {
            "posting_date": F.when(_is_receipt(), F.col("budat")),
            "signed_quantity": F.when(_is_receipt(), F.col("mv_menge")).otherwise(-F.col("mv_menge")),
            "signed_amount": F.when(_is_receipt(), F.col("dmbtr")).otherwise(-F.col("dmbtr")),
        }
    )


def with_rejections(df: DataFrame) -> DataFrame:
    """Returns to vendor (122) and returns (161) are rejections."""
    rejected = F.col("bwart").isin(*REJECTIONS)
    return df.withColumns(
        {
            "is_rejected": F.coalesce(rejected, F.lit(False)),
            "rejected_quantity": F.when(rejected, F.col("mv_menge")).otherwise(F.lit(0)),
        }
    )


def with_vendor_cycle_time(df: DataFrame) -> DataFrame:
    """On receipt rows of completed items, days from the PO date to the
    item's last movement of any kind; 0 on other rows; NULL unless the item
    is completed."""
    last_move = F.max("budat").over(Window.partitionBy(*PO_ITEM))
    cycle = F.when(_is_receipt(), F.datediff(last_move, F.col("bedat"))).otherwise(F.lit(0))
    return df.withColumn("cycle_time_days", F.when(F.col("elikz") == "X", cycle))


def with_receipt_on_time(df: DataFrame) -> DataFrame:
    """True only for a receipt posted on or before the due date; NULL unless
    the item is completed."""
    on_time = F.when(_is_receipt() & (F.col("budat") <= F.col("eindt")), True).otherwise(False)
    return df.withColumn("on_time", F.when(F.col("elikz") == "X", on_time))


def _with_net(df: DataFrame) -> DataFrame:
    if "__net" in df.columns:
        return df
    return df.withColumn("__net", F.sum("signed_quantity").over(Window.partitionBy(*PO_ITEM)))


def _limits():
    ordered = F.col("menge")
    return ordered - F.col("under_tolerance"), ordered + F.col("over_tolerance")


def _no_tolerance():
    return F.col("untto").isNull() & F.col("uebto").isNull()


def with_receipt_in_full(df: DataFrame, *, corrected: bool = False) -> DataFrame:
    """Net received against the ordered quantity: ``net >= ordered`` without
    tolerances; with them ``net >= low OR net <= high`` (``corrected``:
    ``net >= low``).  False without receipts; NULL unless completed."""
    df = _with_net(df)
    net = F.col("__net")
    low, high = _limits()
    with_tol = (net >= low) if corrected else ((net >= low) | (net <= high))
    flag = F.coalesce(F.when(_no_tolerance(), net >= F.col("menge")).otherwise(with_tol), F.lit(False))
    return df.withColumn("in_full", F.when(F.col("elikz") == "X", flag))


def with_receipt_accuracy(df: DataFrame) -> DataFrame:
    """Net received equals the ordered quantity (without tolerances) or lies
    within the tolerance limits.  False without receipts; NULL unless
    completed."""
    df = _with_net(df)
    net = F.col("__net")
    low, high = _limits()
    flag = F.coalesce(F.when(_no_tolerance(), net == F.col("menge")).otherwise(net.between(low, high)), F.lit(False))
    return df.withColumn("accurate", F.when(F.col("elikz") == "X", flag))


def goods_receipts(lines: DataFrame, ekbe: DataFrame, *, corrected: bool = False) -> DataFrame:
    """One row per goods movement of each standard PO item, with signed
    quantities, rejections, cycle time and the receipt flags.

    Items without movements keep one row with NULL movement fields.  The
    movements are joined on the item key and every per-item value (last
    movement, net received) is a window on that key, so the rows are
    shuffled once.  ``corrected`` reads in-full with tolerances as
    net >= lower limit.
    """
    moves = ekbe.where((F.col("vgabe") == GOODS_RECEIPT) & F.col("bwart").isin(*MOVEMENTS)).select(
        *PO_ITEM, "belnr", "bwart", "budat", F.col("menge").alias("mv_menge"), "dmbtr"
    )
    df = lines.join(moves, PO_ITEM, "left")
    df = with_rejections(with_signed_receipts(df)).withColumn("is_delivered", F.col("elikz").isNotNull())
    df = with_receipt_on_time(with_vendor_cycle_time(df))
    df = with_receipt_accuracy(with_receipt_in_full(df, corrected=corrected))
    return df.drop("__net")


#: How totals of the same PO item combine; ``history_totals`` gives their meaning.
HISTORY_TOTALS = {
    "movements": ("bigint", F.sum), "receipts": ("bigint", F.sum), "rejections": ("bigint", F.sum),
    "received_quantity": ("decimal(25,3)", F.sum), "received_amount": ("decimal(25,2)", F.sum),
    "local_amount": ("decimal(25,2)", F.sum), "rejected_quantity": ("decimal(25,3)", F.sum),
    "last_movement": ("date", F.max), "last_receipt": ("date", F.max),
    "invoice_quantity": ("decimal(25,3)", F.sum), "invoice_amount": ("decimal(25,2)", F.sum),
    "invoice_count": ("bigint", F.sum), "invoice_date": ("date", F.max),
    "invoice_year": ("int", F.max), "invoice_month": ("int", F.max), "invoice_week": ("int", F.max),
}


def history_totals(ekbe: DataFrame) -> DataFrame:
    """Totals of the goods movements and invoice receipts of each PO item.

    One grouped pass over the purchase history gives everything that the flags
    of an item depend on: the number of movements, receipts and rejections, the
    signed quantity and amount received, the latest movement and receipt, and
    the invoiced quantity and amount.  A value without rows of its kind is NULL.
    Totals of parts of the history combine (``HISTORY_TOTALS``).
    """
    moved = (F.col("vgabe") == GOODS_RECEIPT) & F.col("bwart").isin(*MOVEMENTS)
    receipt = moved & _is_receipt()
    rejected = moved & F.col("bwart").isin(*REJECTIONS)
    invoiced = F.col("vgabe") == INVOICE_RECEIPT
    one = F.lit(1).cast("bigint")
    values = {
        "movements": F.when(moved, one), "receipts": F.when(receipt, one), "rejections": F.when(rejected, one),
        "received_quantity": F.when(receipt, F.col("menge")).when(moved, -F.col("menge")),
        "received_amount": F.when(receipt, F.col("dmbtr")).when(moved, -F.col("dmbtr")),
        "local_amount": F.when(moved, F.col("dmbtr")), "rejected_quantity": F.when(rejected, F.col("menge")),
        "last_movement": F.when(moved, F.col("budat")), "last_receipt": F.when(receipt, F.col("budat")),
        "invoice_quantity": F.when(invoiced, F.col("menge")), "invoice_amount": F.when(invoiced, F.col("dmbtr")),
        "invoice_count": F.when(invoiced, one), "invoice_date": F.when(invoiced, F.col("budat")),
        "invoice_year": F.when(invoiced, F.year("budat")), "invoice_month": F.when(invoiced, F.month("budat")),
        "invoice_week": F.when(invoiced, F.weekofyear("budat")),
    }
    rows = ekbe.where(moved | invoiced)
    return rows.groupBy(*PO_ITEM).agg(*(how(values[c]).cast(t).alias(c) for c, (t, how) in HISTORY_TOTALS.items()))


def with_item_flags(items: DataFrame, *, corrected: bool = False) -> DataFrame:
    """The flags of ``goods_receipts`` for a whole PO item, from its totals.

    An item is on time if it has receipts only, the last one by the due date.
    The cycle time is the longest of its rows: that of a receipt, or 0 for any
    other row.  On time, in full, accurate and cycle time are NULL unless the
    item is completed.
    """
    moves, receipts = (F.coalesce(c, F.lit(0)) for c in ("movements", "receipts"))
    days = F.datediff("last_movement", "bedat")
    cycle = F.when(receipts == 0, 0).when(receipts == moves, days).otherwise(F.greatest(days, F.lit(0)))
    on_time = F.coalesce((receipts > 0) & (receipts == moves) & (F.col("last_receipt") <= F.col("eindt")), F.lit(False))
    completed = F.col("elikz") == "X"
    df = items.withColumns(
        {
            "is_delivered": F.col("elikz").isNotNull(),
            "is_rejected": F.coalesce(F.col("rejections") > 0, F.lit(False)),
            "cycle_time_days": F.when(completed, cycle),
            "on_time": F.when(completed, on_time),
            "__net": F.col("received_quantity"),
        }
    )
    return with_receipt_accuracy(with_receipt_in_full(df, corrected=corrected)).drop("__net")


def goods_receipt_movements(lines: DataFrame, ekbe: DataFrame) -> DataFrame:
    df = goods_receipts(lines, ekbe)
    return df.select(
        *PO_ITEM, "belnr", "bwart", "posting_date",
        F.col("signed_quantity").cast("decimal(15,3)"),
        F.col("signed_amount").cast("decimal(15,2)"),
        "is_rejected",
        F.col("rejected_quantity").cast("decimal(15,3)"),
        "is_delivered",
        F.col("cycle_time_days").cast("int"),
    )


def goods_receipt_flags(lines: DataFrame, ekbe: DataFrame, *, corrected: bool = False) -> DataFrame:
    df = goods_receipts(lines, ekbe, corrected=corrected)
    return df.select(*PO_ITEM, "belnr", "bwart", "on_time", "in_full", "accurate")
