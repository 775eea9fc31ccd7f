"""Order fulfilment: the order item x delivery item x invoice item grain,
its KPI labels, totals and the sales marts.

Grain.  Every order item row (re-extracted versions included) with a
header is left-joined to the delivery items that reference it and,
independently, to the invoice items that reference it, so an item with two
deliveries and two invoices gives four rows.  All three joins use the same
order-item key, so Spark shuffles each input once on that key.

Totals over the grain (rows per client, delivered value per delivery item,
monthly OTIF shares) are computed from per-item counts: a delivery row
appears once per invoice item of its order item (at least once), so it is
weighted instead of multiplied out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpflow.functions import labels as L

ITEM_KEY = ["mandt", "vbeln", "posnr"]


def order_items(vbak: DataFrame, vbap: DataFrame) -> DataFrame:
    """Order item rows that have a header, with the header fields the KPIs need."""
    head = vbak.select(
        "mandt",
        "vbeln",
        "vbtyp",
        "vkorg",
        "vtweg",
        F.col("spart").alias("hdr_spart"),
        "gbstk",
        "erzet",
        "kunnr",
        F.col("vgbel").alias("hdr_vgbel"),
        F.col("erdat").alias("hdr_erdat"),
    )
    item = vbap.select(
        "mandt", "vbeln", "posnr", "recordstamp", "matnr", "erdat", "abgru", "kwmeng", "netpr",
        "vgbel", "vgpos", "vgtyp",
    )
    return item.join(head, ["mandt", "vbeln"], "inner")


def delivery_items(likp: DataFrame, lips: DataFrame) -> DataFrame:
    """Delivery items with their header, keyed by the order item they reference."""
    head = likp.select(
        "mandt", "vbeln", "lfdat", "podat", "potim", "wadat", "wadat_ist", "lifsk", "faksk",
        F.col("vbtyp").alias("d_vbtyp"),
    )
    item = lips.select(
        "mandt", "vbeln", "posnr", "vgbel", "vgpos", "lfimg", F.col("netpr").alias("d_netpr"),
        F.col("netwr").alias("d_netwr"), "shkzg",
    )
    d = item.join(head, ["mandt", "vbeln"], "inner")
    return d.select(
        "mandt",
        F.col("vgbel").alias("vbeln"),
        F.col("vgpos").alias("posnr"),
        F.col("vbeln").alias("delivery"),
        F.col("posnr").alias("delivery_item"),
        *[c for c in d.columns if c not in ("mandt", "vbeln", "posnr", "vgbel", "vgpos")],
    )


def invoice_items(vbrp: DataFrame) -> DataFrame:
    """Invoice items keyed by the order item they reference."""
    return vbrp.select(
        "mandt",
        F.col("aubel").alias("vbeln"),
        F.col("aupos").alias("posnr"),
        F.col("vbeln").alias("invoice"),
        F.col("posnr").alias("invoice_item"),
        "fkimg",
        F.col("vgbel").alias("b_vgbel"),
        F.col("vgpos").alias("b_vgpos"),
    )


def fulfilment_grain(vbak: DataFrame, vbap: DataFrame, likp: DataFrame, lips: DataFrame,
                     vbrp: DataFrame) -> DataFrame:
    """Order item x delivery item x invoice item rows (left joins)."""
    items = order_items(vbak, vbap)
    return items.join(delivery_items(likp, lips), ITEM_KEY, "left").join(invoice_items(vbrp), ITEM_KEY, "left")


def with_order_cycle_time(df: DataFrame, *, corrected: bool = False) -> DataFrame:
    """Days from order item creation to proof of delivery.

    As the established report does, it is creation minus proof of delivery
    (normally negative); ``corrected`` counts it the other way.  NULL
    without actual goods issue, proof-of-delivery date or time.
    """
    missing = F.col("wadat_ist").isNull() | F.col("podat").isNull() | F.col("potim").isNull()
    days = F.datediff("podat", "erdat") if corrected else F.datediff("erdat", "podat")
    return df.withColumn("cycle_time_days", F.when(~missing, days))


def with_fulfilment_labels(df: DataFrame) -> DataFrame:
    """Delivery-based labels on grain rows (quantities compared per row)."""
    pod, due, ordered, delivered, billed = "podat", "lfdat", "kwmeng", "lfimg", "fkimg"
    df = with_order_cycle_time(df)
    return df.withColumns(
        {
            "on_time": L.on_time_delivery(pod, due),
            "late": L.late_delivery(pod, due),
            "in_full": L.in_full(ordered, delivered),
            "otif": L.otif(pod, due, ordered, delivered),
            "open_order": L.open_order(ordered, delivered, billed),
            "blocked": L.blocked_order("lifsk", "faksk"),
        }
    )


def order_item_fulfilment_labels(vbak: DataFrame, vbap: DataFrame, likp: DataFrame, lips: DataFrame,
                                 vbrp: DataFrame) -> DataFrame:
    """Fulfilment labels for every order item x delivery item x invoice item."""
    df = with_fulfilment_labels(fulfilment_grain(vbak, vbap, likp, lips, vbrp))
    return df.select(
        *ITEM_KEY,
        "recordstamp",
        "delivery",
        "delivery_item",
        "invoice",
        "invoice_item",
        F.col("kwmeng").alias("ordered"),
        F.col("lfimg").alias("delivered"),
        F.col("fkimg").alias("billed"),
        "on_time",
        "late",
        "in_full",
        "otif",
        "open_order",
        "blocked",
        F.col("cycle_time_days").cast("int"),
    )


def order_cycle_time_corrected(vbak: DataFrame, vbap: DataFrame, likp: DataFrame, lips: DataFrame) -> DataFrame:
    """Cycle time from order item creation to proof of delivery, in days,
    positive, per order item and delivery item."""
    df = order_items(vbak, vbap).join(delivery_items(likp, lips), ITEM_KEY, "inner")
    df = with_order_cycle_time(df, corrected=True)
    return df.select(
        *ITEM_KEY,
        "recordstamp",
        "delivery",
        "delivery_item",
        F.when(F.col("erzet").isNotNull(), F.col("cycle_time_days")).cast("int").alias("cycle_time_days"),
    )


def order_item_backlog_labels(vbak: DataFrame, vbap: DataFrame, vbep: DataFrame) -> DataFrame:
    """Per order item row: confirmed quantity, fill rate and backlog labels."""
    from erpflow.operators.sales import confirmed_quantities

    conf = confirmed_quantities(vbep).drop("lines")
    df = order_items(vbak, vbap).join(conf, ITEM_KEY, "left")
    return df.select(
        *ITEM_KEY,
        "recordstamp",
        F.col("kwmeng").alias("ordered"),
        F.col("confirmed").cast("decimal(25,3)").alias("confirmed"),
        L.fill_rate("confirmed", "kwmeng").alias("fill_rate"),
        L.back_order("kwmeng", "confirmed").alias("back_order"),
        L.canceled_order("abgru").alias("canceled"),
        L.processing_status("gbstk").alias("processing_status"),
        L.incoming_order("vbtyp", "vbeln").alias("incoming_order"),
        F.col("vbtyp"),
    )


def back_order_items(vbak: DataFrame, vbap: DataFrame, vbep: DataFrame) -> DataFrame:
    """Incoming order items, not rejected, confirmed short of the ordered quantity."""
    df = order_item_backlog_labels(vbak, vbap, vbep).where(
        (F.col("back_order") == "BackOrder") & (F.col("canceled") == "NotCanceled") & (F.col("vbtyp") == "C")
    )
    return df.select(
        *ITEM_KEY,
        "recordstamp",
        "ordered",
        "confirmed",
        (F.col("ordered") - F.coalesce(F.col("confirmed"), F.lit(0))).cast("decimal(26,3)").alias("short_quantity"),
    )


def with_return_order(df: DataFrame) -> DataFrame:
    """Returned / NotReturned by the reference-document rules.

    Return orders (category H) are returned when the item references an
    order (C) that is the header's reference, at the same item number.  Other
    orders are returned when the item references a billing (M) and the
    joined invoice item has the same reference.  NULL comparisons are false.
    """
    h_rule = (F.col("vgtyp") == "C") & (F.col("vgbel") == F.col("hdr_vgbel")) & (F.col("posnr") == F.col("vgpos"))
    m_rule = (F.col("vgtyp") == "M") & (F.col("b_vgbel") == F.col("vgbel")) & (F.col("b_vgpos") == F.col("vgpos"))
    label = (
        F.when((F.col("vbtyp") == "H") & F.coalesce(h_rule, F.lit(False)), "Returned")
        .when(~F.coalesce(F.col("vbtyp") == "H", F.lit(False)) & F.coalesce(m_rule, F.lit(False)), "Returned")
        .otherwise("NotReturned")
    )
    return df.withColumn("return_order", label)


def order_item_return_labels(vbak: DataFrame, vbap: DataFrame, vbrp: DataFrame) -> DataFrame:
    """Return label per order item row x invoice item."""
    df = order_items(vbak, vbap).join(invoice_items(vbrp), ITEM_KEY, "left")
    return with_return_order(df).select(*ITEM_KEY, "recordstamp", "invoice", "invoice_item", "return_order")


def _item_counts(vbak: DataFrame, vbap: DataFrame, likp: DataFrame, lips: DataFrame, vbrp: DataFrame):
    """Per order item key: order rows, delivery items and invoice items."""
    n_orders = order_items(vbak, vbap).groupBy(*ITEM_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    n_deliveries = delivery_items(likp, lips).groupBy(*ITEM_KEY).agg(F.count(F.lit(1)).alias("n_del"))
    n_invoices = invoice_items(vbrp).groupBy(*ITEM_KEY).agg(F.count(F.lit(1)).alias("n_inv"))
    return n_orders, n_deliveries, n_invoices


def _invoice_weight() -> F.Column:
    return F.greatest(F.coalesce(F.col("n_inv"), F.lit(0)), F.lit(1))


def delivered_value_totals(vbak: DataFrame, vbap: DataFrame, likp: DataFrame, lips: DataFrame,
                           vbrp: DataFrame) -> DataFrame:
    """Delivered value (quantity x delivery price) per delivery item summed
    over its rows in the fulfilment grain.

    A delivery item appears once per order item row it references times the
    number of invoice items of that order item (at least one), so its value
    is multiplied by that row count instead of materializing the rows.
    """
    n_orders, _, n_invoices = _item_counts(vbak, vbap, likp, lips, vbrp)
    d = delivery_items(likp, lips).select(*ITEM_KEY, "delivery", "delivery_item", "lfimg", "d_netpr")
    d = d.join(n_orders, ITEM_KEY, "inner").join(n_invoices, ITEM_KEY, "left")
    rows = F.col("n_rows") * _invoice_weight()
    value = F.col("lfimg") * F.col("d_netpr")
    return d.groupBy("mandt", "delivery", "delivery_item").agg(
        F.sum(value * rows).cast("decimal(38,5)").alias("delivered_net_value"),
        F.sum(rows).cast("bigint").alias("rows"),
    )


def client_order_totals(vbak: DataFrame, vbap: DataFrame, likp: DataFrame, lips: DataFrame,
                        vbrp: DataFrame) -> DataFrame:
    """Per tenant: distinct orders, grain rows and grain rows with a delivery.

    Computed from per-item counts, then a tenant-level aggregate with
    map-side combining, so no tenant is ever gathered into one task.
    """
    n_orders, n_deliveries, n_invoices = _item_counts(vbak, vbap, likp, lips, vbrp)
    per_item = n_orders.join(n_deliveries, ITEM_KEY, "left").join(n_invoices, ITEM_KEY, "left")
    n_del = F.coalesce(F.col("n_del"), F.lit(0))
    totals = per_item.groupBy("mandt").agg(
        F.count_distinct("vbeln").alias("total_orders"),
        F.sum(F.col("n_rows") * F.greatest(n_del, F.lit(1)) * _invoice_weight()).alias("total_order_items"),
        F.sum(F.col("n_rows") * n_del * _invoice_weight()).alias("total_deliveries"),
    )
    return totals.select(
        "mandt",
        F.col("total_orders").cast("bigint"),
        F.col("total_order_items").cast("bigint"),
        F.col("total_deliveries").cast("bigint"),
    )


def weighted_delivery_rows(vbak: DataFrame, vbap: DataFrame, likp: DataFrame, lips: DataFrame,
                           vbrp: DataFrame) -> DataFrame:
    """Grain rows that have a delivery item, one per order row x delivery
    item, with ``weight`` = the number of grain rows it stands for."""
    n_invoices = invoice_items(vbrp).groupBy(*ITEM_KEY).agg(F.count(F.lit(1)).alias("n_inv"))
    df = order_items(vbak, vbap).join(delivery_items(likp, lips), ITEM_KEY, "inner")
    df = df.join(n_invoices, ITEM_KEY, "left").withColumn("weight", _invoice_weight().cast("bigint"))
    return with_fulfilment_labels(df.withColumn("fkimg", F.lit(None).cast("decimal(15,3)")))


def otif_rate_by_month(vbak: DataFrame, vbap: DataFrame, likp: DataFrame, lips: DataFrame,
                       vbrp: DataFrame) -> DataFrame:
    """Monthly OTIF share of delivered grain rows per tenant and sales
    organization, by month of the due date (NULL due dates form one group)."""
    df = weighted_delivery_rows(vbak, vbap, likp, lips, vbrp)
    w = F.col("weight")
    out = df.groupBy("mandt", "vkorg", F.trunc("lfdat", "month").alias("due_month")).agg(
        F.sum(w).alias("rows"),
        F.sum(F.when(F.col("otif") == "OTIF", w).otherwise(0)).alias("otif_rows"),
        F.sum(F.when(F.col("on_time") == "DeliveredOnTime", w).otherwise(0)).alias("on_time_rows"),
    )
    return out.select(
        "mandt",
        "vkorg",
        "due_month",
        F.col("rows").cast("bigint"),
        F.col("otif_rows").cast("bigint"),
        F.col("on_time_rows").cast("bigint"),
        (F.col("otif_rows").cast("double") / F.col("rows").cast("double")).alias("otif_share"),
    )


def top_late_materials(vbak: DataFrame, vbap: DataFrame, likp: DataFrame, lips: DataFrame,
                       vbrp: DataFrame, top: int = 10) -> DataFrame:
    """The materials with the most late grain rows (top ``top``).

    Counting is a weighted aggregate; the ranking keeps ``top`` rows per
    partition and merges them (TakeOrderedAndProject), so no global sort.
    """
    df = weighted_delivery_rows(vbak, vbap, likp, lips, vbrp).where(F.col("late") == "Delayed")
    counts = df.groupBy("mandt", "matnr").agg(F.sum("weight").cast("bigint").alias("late_rows"))
    order = [F.col("late_rows").desc(), F.col("mandt").asc_nulls_last(), F.col("matnr").asc_nulls_last()]
    best = counts.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "mandt",
        "matnr",
        "late_rows",
    )


def document_flow_summary(vbap: DataFrame, likp: DataFrame, lips: DataFrame, vbrk: DataFrame,
                          vbrp: DataFrame) -> DataFrame:
    """Per order item: follow-on delivery and invoice items with totals and
    dates.  Deliveries and invoices are aggregated separately, then joined
    to the item, so they are never multiplied with each other."""
    items = vbap.select(*ITEM_KEY).distinct()
    dl = (
        lips.select("mandt", "vbeln", F.col("vgbel").alias("o_vbeln"), F.col("vgpos").alias("o_posnr"), "lfimg")
        .join(likp.select("mandt", "vbeln", "wadat_ist"), ["mandt", "vbeln"], "left")
        .groupBy("mandt", F.col("o_vbeln").alias("vbeln"), F.col("o_posnr").alias("posnr"))
        .agg(
            F.count(F.lit(1)).alias("delivery_items"),
            F.sum("lfimg").alias("delivered"),
            F.min("wadat_ist").alias("first_goods_issue"),
        )
    )
    bl = (
        vbrp.select("mandt", "vbeln", "aubel", "aupos", "fkimg")
        .join(vbrk.select("mandt", "vbeln", "fkdat"), ["mandt", "vbeln"], "left")
        .groupBy("mandt", F.col("aubel").alias("vbeln"), F.col("aupos").alias("posnr"))
        .agg(
            F.count(F.lit(1)).alias("invoice_items"),
            F.sum("fkimg").alias("billed"),
            F.max("fkdat").alias("last_billing_date"),
        )
    )
    df = items.join(dl, ITEM_KEY, "left").join(bl, ITEM_KEY, "left")
    return df.select(
        *ITEM_KEY,
        F.coalesce("delivery_items", F.lit(0)).cast("bigint").alias("delivery_items"),
        F.col("delivered").cast("decimal(25,3)"),
        "first_goods_issue",
        F.coalesce("invoice_items", F.lit(0)).cast("bigint").alias("invoice_items"),
        F.col("billed").cast("decimal(25,3)"),
        "last_billing_date",
    )


def return_rate_by_month(vbak: DataFrame, vbap: DataFrame, vbrp: DataFrame) -> DataFrame:
    """Share of order item rows marked Returned, per tenant, sales
    organization and month of item creation.

    An order item row counts as returned when any of its invoice
    combinations is Returned.  Each row meets at most one of its item's distinct
    invoice references, the one it shares, so that every row counts once,
    repeated ones too.
    """
    references = invoice_items(vbrp).select(
        F.struct(*ITEM_KEY).alias("invoiced"), "b_vgbel", "b_vgpos"
    ).distinct()
    items = order_items(vbak, vbap)
    shared = (
        (F.struct(*[items[c] for c in ITEM_KEY]) == F.col("invoiced"))
        & (items["vgbel"] == F.col("b_vgbel")) & (items["vgpos"] == F.col("b_vgpos"))
    )
    per_item = with_return_order(items.join(references, shared, "left")).withColumn(
        "returned", F.when(F.col("return_order") == "Returned", 1).otherwise(0)
    )
    out = per_item.groupBy("mandt", "vkorg", F.trunc("erdat", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("returned").alias("returned_items")
    )
    return out.select(
        "mandt", "vkorg", "month", F.col("items").cast("bigint"), F.col("returned_items").cast("bigint"),
        (F.col("returned_items").cast("double") / F.col("items").cast("double")).alias("return_share"),
    )
