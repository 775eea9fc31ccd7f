"""Jobs over references between documents and the way orders take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erpflow.operators import document_flow
from erpflow.plans.common import src
from erpflow.sources.raw import read_source
from erpflow.sources.store import job_dir, write_model
from erpflow.streaming.incremental import current_order_items


def dangling_references_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count references that point at nothing; the rows concerned are stored
    as silver table ``dangling_references``, by kind of reference."""
    names = {t for ref in document_flow.REFERENCES for t in (ref.source, ref.target)}
    tables = {name: read_source(spark, source_dir, name) for name in sorted(names)}
    warehouse = job_dir(spark, "dangling_references_report", source_dir)
    stored = write_model(document_flow.dangling_rows(tables), warehouse, "silver", "dangling_references", partition_by=("reference",))
    return document_flow.dangling_references_report(tables, stored)


def goods_invoice_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase order items whose receipts and invoices don't balance."""
    return document_flow.goods_invoice_reconciliation(*src(spark, source_dir, "ekko", "ekbe"))


def order_backlog_by_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value of ordered goods still in the warehouse at each month end."""
    vbak, vbap, likp, lips = src(spark, source_dir, "vbak", "vbap", "likp", "lips")
    return document_flow.order_backlog_by_month_end(vbak, current_order_items(vbap), likp, lips)


def order_process_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences of steps from order to invoice, how often and how long."""
    return document_flow.order_process_paths(*src(spark, source_dir, "vbak", "vbap", "likp", "lips", "vbrk", "vbrp"))
