"""How documents follow each other: broken references, open orders at month
ends, process paths, and purchase order items whose receipts and invoices
don't balance."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpflow.operators.fulfilment import ITEM_KEY
from erpflow.operators.procurement import GOODS_RECEIPT, INVOICE_RECEIPT, MOVEMENTS, PO_ITEM, RECEIPT


@dataclass(frozen=True)
class Reference:
    """Columns of ``source`` that point at the same number of columns of
    ``target``; the tenant always has to match as well."""

    name: str
    source: str
    columns: tuple[str, ...]
    target: str
    target_columns: tuple[str, ...]
    preceding_type: str | None = None


ITEM = ("vbeln", "posnr")
REFERENCES = (
    Reference("vbap-vbak", "vbap", ("vbeln",), "vbak", ("vbeln",)),
    Reference("lips-likp", "lips", ("vbeln",), "likp", ("vbeln",)),
    Reference("vbrp-vbrk", "vbrp", ("vbeln",), "vbrk", ("vbeln",)),
    Reference("vbep-vbap", "vbep", ITEM, "vbap", ITEM),
    Reference("lips-vbap", "lips", ("vgbel", "vgpos"), "vbap", ITEM),
    Reference("vbrp-vbap", "vbrp", ("aubel", "aupos"), "vbap", ITEM),
    Reference("vbrp-lips", "vbrp", ("vgbel", "vgpos"), "lips", ITEM),
    Reference("ekpo-ekko", "ekpo", ("ebeln",), "ekko", ("ebeln",)),
    Reference("eket-ekpo", "eket", ("ebeln", "ebelp"), "ekpo", ("ebeln", "ebelp")),
    Reference("ekbe-ekpo", "ekbe", ("ebeln", "ebelp"), "ekpo", ("ebeln", "ebelp")),
    Reference("preceding-vbap", "vbap", ("vgbel", "vgpos"), "vbap", ITEM, "C"),
    Reference("preceding-vbrp", "vbap", ("vgbel", "vgpos"), "vbrp", ITEM, "M"),
)


def _pointing(tables: Mapping[str, DataFrame], ref: Reference) -> DataFrame:
    """Source rows with all parts of the reference filled."""
    rows = tables[ref.source]
    if ref.preceding_type:
        rows = rows.where(F.col("vgtyp") == ref.preceding_type)
    return rows.dropna(subset=["mandt", *ref.columns])


def dangling_rows(tables: Mapping[str, DataFrame], references: tuple[Reference, ...] = REFERENCES) -> DataFrame:
    """Every source row that points at nothing: ``reference``, ``mandt``, the
    values pointed at (``target_key``) and the whole row as JSON, for repair."""
    out = None
    for ref in references:
        targets = tables[ref.target].select("mandt", *[F.col(t).alias(s) for s, t in zip(ref.columns, ref.target_columns)])
        lost = _pointing(tables, ref).join(targets, ["mandt", *ref.columns], "left_anti")
        lost = lost.select(
            F.lit(ref.name).alias("reference"), "mandt", F.array(*ref.columns).alias("target_key"),
            F.to_json(F.struct(*tables[ref.source].columns)).alias("row"),
        )
        out = lost if out is None else out.unionByName(lost)
    return out


def dangling_references_report(tables: Mapping[str, DataFrame], dangling: DataFrame,
                               references: tuple[Reference, ...] = REFERENCES) -> DataFrame:
    """Rows checked, dangling rows and distinct missing targets per reference.

    ``dangling`` holds the rows of ``dangling_rows``, as stored.  A reference
    without source rows has zeros."""
    checked = None
    for ref in references:
        count = _pointing(tables, ref).agg(F.count(F.lit(1)).alias("checked")).select(F.lit(ref.name).alias("reference"), "checked")
        checked = count if checked is None else checked.unionByName(count)
    lost = dangling.groupBy("reference", "mandt", "target_key").agg(F.count(F.lit(1)).alias("rows")).groupBy("reference").agg(
        F.sum("rows").alias("dangling"), F.count(F.lit(1)).alias("missing_targets")
    )
    return checked.join(lost, "reference", "left").select(
        "reference", "checked", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("dangling", "missing_targets")]
    )


def goods_invoice_reconciliation(ekko: DataFrame, ekbe: DataFrame) -> DataFrame:
    """Purchase order items whose receipts and invoices differ in quantity or
    amount, per document currency.

    Equal history rows are copies of one posting and count once.  Reversals
    and returns reduce what was received; amounts are as stored."""
    receipt = (F.col("vgabe") == GOODS_RECEIPT) & F.col("bwart").isin(*MOVEMENTS)
    invoice = F.col("vgabe") == INVOICE_RECEIPT
    sign = F.when(F.col("bwart") == RECEIPT, F.lit(1)).otherwise(F.lit(-1))
    postings = ekbe.where(receipt | invoice).distinct()

    def total(cond, value, name, kind):
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast(kind).alias(name)

    sums = postings.groupBy(*PO_ITEM, "waers").agg(
        total(receipt, sign * F.col("menge"), "received_quantity", "decimal(25,3)"),
        total(invoice, F.col("menge"), "invoiced_quantity", "decimal(25,3)"),
        total(receipt, sign * F.col("wrbtr"), "received_amount", "decimal(25,2)"),
        total(invoice, F.col("wrbtr"), "invoiced_amount", "decimal(25,2)"),
        F.max("budat").alias("last_posting"),
        F.count_if(receipt).alias("receipts"),
        F.count_if(invoice).alias("invoices"),
    )
    quantities_differ = F.col("received_quantity") != F.col("invoiced_quantity")
    open_items = sums.where(quantities_differ | (F.col("received_amount") != F.col("invoiced_amount")))
    status = (
        F.when(F.col("invoices") == 0, "NotInvoiced").when(F.col("receipts") == 0, "NotReceived")
        .when(quantities_differ, "QuantityDifference").otherwise("AmountDifference")
    )
    vendors = ekko.groupBy("mandt", "ebeln").agg(F.max("lifnr").alias("lifnr"))
    return open_items.join(vendors, ["mandt", "ebeln"], "left").select(
        *PO_ITEM, "waers", "lifnr", "received_quantity", "invoiced_quantity",
        (F.col("received_quantity") - F.col("invoiced_quantity")).cast("decimal(25,3)").alias("open_quantity"),
        "received_amount", "invoiced_amount",
        (F.col("received_amount") - F.col("invoiced_amount")).cast("decimal(25,2)").alias("open_amount"),
        "last_posting", status.alias("status"),
    )


def order_backlog_by_month_end(vbak: DataFrame, items: DataFrame, likp: DataFrame, lips: DataFrame) -> DataFrame:
    """Value of ordered goods that had not left the warehouse at month ends.

    ``items`` holds one row per order item.  An item's open quantity only
    changes in months with a goods issue, so each item becomes a few spans of
    months with one open quantity; only months in which it is open are
    expanded.  Over-delivery of one item never reduces another."""
    bounds = vbak.agg(F.max("erdat").alias("last")).select(F.last_day("last").alias("__last"))
    orders = vbak.where("vbtyp = 'C'").select("mandt", "vbeln", "vkorg", "erdat").distinct()
    ordered = items.where("abgru is null").select(*ITEM_KEY, "waerk", "kwmeng", "netpr").join(orders, ["mandt", "vbeln"])
    issues = likp.where("wadat_ist is not null").select("mandt", "vbeln", F.last_day("wadat_ist").alias("month")).distinct()
    left = lips.select("mandt", "vbeln", "vgbel", "vgpos", "lfimg").join(issues, ["mandt", "vbeln"])
    left = left.groupBy("mandt", F.col("vgbel").alias("vbeln"), F.col("vgpos").alias("posnr"), "month").agg(F.sum("lfimg").alias("left"))

    # What left before or in the month of the order counts from that month on.
    start = F.last_day("erdat")
    changes = ordered.select(*ITEM_KEY, start.alias("month"), F.lit(0).cast("decimal(25,3)").alias("left")).unionByName(
        ordered.select(*ITEM_KEY, start.alias("__start")).join(left, ITEM_KEY)
        .select(*ITEM_KEY, F.greatest("month", "__start").alias("month"), F.col("left").cast("decimal(25,3)"))
    ).groupBy(*ITEM_KEY, "month").agg(F.sum("left").alias("left"))
    by_month = Window.partitionBy(*ITEM_KEY).orderBy("month")
    spans = changes.select(
        *ITEM_KEY, "month", F.sum("left").over(by_month).alias("left"), F.lead("month").over(by_month).alias("next")
    )
    spans = spans.join(ordered, ITEM_KEY).withColumn("open", F.col("kwmeng") - F.col("left")).where("open > 0")
    spans = spans.join(F.broadcast(bounds), F.col("month") <= F.col("__last"))
    end = F.least(F.coalesce(F.last_day(F.add_months("next", -1)), F.col("__last")), F.col("__last"))
    months = F.transform(F.sequence(F.trunc("month", "month"), F.trunc(end, "month"), F.expr("interval 1 month")), F.last_day)
    return spans.withColumn("month_end", F.explode(months)).groupBy("mandt", "vkorg", "waerk", "month_end").agg(
        F.count(F.lit(1)).alias("open_items"),
        F.sum(F.col("open") * F.col("netpr")).cast("decimal(38,5)").alias("open_value"),
        F.min("erdat").alias("oldest_order"),
    )


#: Steps of one day are named in this order.
STEPS = ("Order", "Delivery", "GoodsIssue", "Proof", "Invoice")


def order_process_paths(vbak: DataFrame, vbap: DataFrame, likp: DataFrame, lips: DataFrame, vbrk: DataFrame,
                        vbrp: DataFrame) -> DataFrame:
    """Sequences of steps that order items take, with their share and duration.

    A document counts once for each item, however many of its rows refer to
    it; a missing date or header gives no step."""
    items = vbap.select(*ITEM_KEY).distinct().join(vbak.select("mandt", "vbeln", "erdat").distinct(), ["mandt", "vbeln"])

    def step(name: str, date: str):
        return F.struct(F.col(date).alias("date"), F.lit(STEPS.index(name)).alias("step"))

    deliveries = lips.select("mandt", "vbeln", "vgbel", "vgpos").distinct().join(
        likp.select("mandt", "vbeln", "erdat", "wadat_ist", "podat").distinct(), ["mandt", "vbeln"]
    ).select(
        "mandt", F.col("vgbel").alias("vbeln"), F.col("vgpos").alias("posnr"),
        F.explode(F.array(step("Delivery", "erdat"), step("GoodsIssue", "wadat_ist"), step("Proof", "podat"))).alias("event"),
    )
    invoices = vbrp.select("mandt", "vbeln", "aubel", "aupos").distinct().join(
        vbrk.select("mandt", "vbeln", "fkdat").distinct(), ["mandt", "vbeln"]
    ).select("mandt", F.col("aubel").alias("vbeln"), F.col("aupos").alias("posnr"), step("Invoice", "fkdat").alias("event"))
    later = deliveries.unionByName(invoices).where("event.date is not null")
    later = later.groupBy(*ITEM_KEY).agg(F.collect_list("event").alias("later"))

    events = F.array_sort(F.concat(
        F.filter(F.array(step("Order", "erdat")), lambda e: e["date"].isNotNull()),
        F.coalesce("later", F.expr("cast(array() as array<struct<date: date, step: int>>)")),
    ))
    names = F.array(*map(F.lit, STEPS))
    paths = items.join(later, ITEM_KEY, "left").select("mandt", events.alias("events")).select(
        "mandt",
        F.array_join(F.transform("events", lambda e: F.get(names, e["step"])), " > ").alias("path"),
        F.datediff(F.element_at("events", -1)["date"], F.element_at("events", 1)["date"]).alias("days"),
    )
    found = paths.groupBy("mandt", "path").agg(
        F.count(F.lit(1)).alias("items"), F.sum("days").alias("days"), F.count("days").alias("dated")
    )
    # One row for each path: the totals of a tenant are small by now.
    totals = found.groupBy("mandt").agg(F.sum("items").alias("all_items"))
    return found.join(totals, "mandt").select(
        "mandt", "path", "items", (F.col("items") / F.col("all_items")).cast("double").alias("share"),
        (F.col("days") / F.col("dated")).cast("double").alias("average_days"),
    )
