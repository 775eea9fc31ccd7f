"""Jobs over sales orders, deliveries and invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erpflow.operators import fulfilment, reporting, sales
from erpflow.plans.common import src

FLOW = ("vbak", "vbap", "likp", "lips", "vbrp")


def order_item_fulfilment_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time, in-full, OTIF, open, blocked and cycle time per order item x
    delivery item x invoice item."""
    return fulfilment.order_item_fulfilment_labels(*src(spark, source_dir, *FLOW))


def order_item_backlog_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed quantity, fill rate and backlog labels per order item row."""
    df = fulfilment.order_item_backlog_labels(*src(spark, source_dir, "vbak", "vbap", "vbep"))
    return df.drop("vbtyp")


def back_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open incoming order items confirmed short of the ordered quantity."""
    return fulfilment.back_order_items(*src(spark, source_dir, "vbak", "vbap", "vbep"))


def order_item_return_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned / NotReturned per order item x invoice item."""
    return fulfilment.order_item_return_labels(*src(spark, source_dir, "vbak", "vbap", "vbrp"))


def delivered_value_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered value per delivery item over its fulfilment rows."""
    return fulfilment.delivered_value_totals(*src(spark, source_dir, *FLOW))


def client_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, order-item rows and delivery rows per tenant."""
    return fulfilment.client_order_totals(*src(spark, source_dir, *FLOW))


def otif_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly OTIF share per tenant and sales organization."""
    return fulfilment.otif_rate_by_month(*src(spark, source_dir, *FLOW))


def top_late_materials(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten materials with the most late delivery rows."""
    return fulfilment.top_late_materials(*src(spark, source_dir, *FLOW))


def order_cycle_time_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive order-to-proof-of-delivery days per order and delivery item."""
    return fulfilment.order_cycle_time_corrected(*src(spark, source_dir, "vbak", "vbap", "likp", "lips"))


def document_flow_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow-on deliveries and invoices per order item."""
    return fulfilment.document_flow_summary(*src(spark, source_dir, "vbap", "likp", "lips", "vbrk", "vbrp"))


def delivery_items_signed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery items with return signs, delay and delivered value."""
    return sales.delivery_items_signed(*src(spark, source_dir, "likp", "lips"))


def billing_items_dated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice items with billing-date parts and per-period row counts."""
    return sales.billing_items_dated(*src(spark, source_dir, "vbrk", "vbrp"))


def confirmed_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed quantity per order item from its schedule lines."""
    return sales.confirmed_quantities(*src(spark, source_dir, "vbep"))


def one_touch_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items processed in one touch (invoice matched by item number)."""
    return sales.one_touch_orders(*src(spark, source_dir, "vbap", "vbep", "lips", "vbrp"))


def one_touch_orders_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-touch order items, invoices matched by their ordered-item reference."""
    return sales.one_touch_orders(*src(spark, source_dir, "vbap", "vbep", "lips", "vbrp"), corrected=True)


def delivery_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of goods-issue delay."""
    return reporting.delivery_delay_quantiles(*src(spark, source_dir, "likp"))


def distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return reporting.distinct_customers_by_month(*src(spark, source_dir, "vbak"))


def return_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of returned order items per tenant and sales organization."""
    return fulfilment.return_rate_by_month(*src(spark, source_dir, "vbak", "vbap", "vbrp"))
