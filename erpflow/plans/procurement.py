"""Jobs over purchase orders, goods movements and invoice receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erpflow.operators import procurement, vendors
from erpflow.operators.currency import rate_intervals
from erpflow.plans.common import params, src
from erpflow.sources.store import job_dir, write_model


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return procurement.po_schedule_lines(*src(spark, source_dir, "ekko", "ekpo", "eket"))


def _rollup(spark: SparkSession, source_dir: str, corrected: bool = False) -> DataFrame:
    (ekbe,) = src(spark, source_dir, "ekbe")
    return vendors.po_item_rollup(_lines(spark, source_dir), ekbe, corrected=corrected, carry=vendors.ITEM_ATTRIBUTES)


def po_schedule_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the schedule lines with due- and order-date parts as a gold
    table (replaced in full) and return the stored table."""
    (eket,) = src(spark, source_dir, "eket")
    warehouse = job_dir(spark, "po_schedule_mart", source_dir)
    return write_model(procurement.po_schedule(eket), warehouse, "gold", "po_schedule_mart")


def po_schedule_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standard PO items with latest due date and tolerance quantities."""
    return _lines(spark, source_dir).select(
        "mandt", "ebeln", "ebelp", "lifnr", "bedat", "menge", "untto", "uebto", "elikz", "eindt",
        "schedule_bedat", "under_tolerance", "over_tolerance",
    )


def goods_receipt_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per goods movement of each standard PO item."""
    (ekbe,) = src(spark, source_dir, "ekbe")
    return procurement.goods_receipt_movements(_lines(spark, source_dir), ekbe)


def goods_receipt_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time, in-full and accurate flags per goods movement row."""
    (ekbe,) = src(spark, source_dir, "ekbe")
    return procurement.goods_receipt_flags(_lines(spark, source_dir), ekbe)


def po_item_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods movements collapsed to one row per PO item."""
    return _rollup(spark, source_dir).select(*vendors.ROLLUP_COLUMNS)


def invoice_receipt_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice receipt totals per PO item."""
    (ekbe,) = src(spark, source_dir, "ekbe")
    return vendors.invoice_receipt_totals(ekbe)


def vendor_item_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendor KPI labels per PO item."""
    return vendors.vendor_item_labels(_rollup(spark, source_dir), params().as_of)


def vendor_item_labels_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendor KPI labels with the corrected flag rules."""
    rollup = _rollup(spark, source_dir, corrected=True)
    return vendors.vendor_item_labels(rollup, params().as_of)


def past_due_po_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undelivered PO items past their due date."""
    (ekko,) = src(spark, source_dir, "ekko")
    return vendors.past_due_po_items(_rollup(spark, source_dir), ekko, params().as_of)


def _amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    ekko, ekpo, tcurr = src(spark, source_dir, "ekko", "ekpo", "tcurr")
    return vendors.po_amounts_in_target(
        _rollup(spark, source_dir), ekko, ekpo, rate_intervals(tcurr), params()
    )


def po_amounts_in_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """PO item amounts in US dollars at the PO date."""
    return _amounts(spark, source_dir).drop("bedat", "lifnr")


def spend_by_vendor_month_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly PO value per vendor in US dollars."""
    (ekko,) = src(spark, source_dir, "ekko")
    return vendors.spend_by_vendor_month(_amounts(spark, source_dir), ekko, "USD")


def vendor_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly vendor scorecard."""
    ekko, ekpo = src(spark, source_dir, "ekko", "ekpo")
    return vendors.vendor_scorecard(
        _rollup(spark, source_dir), ekko, ekpo, params().as_of
    )


def vendor_cycle_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of vendor cycle time per
    vendor and year."""
    (ekko,) = src(spark, source_dir, "ekko")
    return vendors.vendor_cycle_time_quantiles(_rollup(spark, source_dir), ekko)
