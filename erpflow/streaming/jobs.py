"""Jobs that maintain stored tables from arriving extracts.

Every job keeps its state below the shared folder, by job and source, and a
later run goes on from there.  An extract that is a folder grows by new files,
and only those are read; one that is a single file is replaced as a whole, and
its job then starts anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from erpflow.operators.fulfilment import ITEM_KEY
from erpflow.plans.common import params
from erpflow.sources.buckets import BucketedTable
from erpflow.sources.store import child_names, contents_key, is_directory, job_dir
from erpflow.streaming import totals, vendor_refresh
from erpflow.streaming.incremental import TABLES, VERSION_ORDER, FulfilmentRefresh, current_order_items
from erpflow.streaming.versions import upsert_newest


def _extract_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Stream a raw table stored as ``{table}.parquet``: a folder of files is
    streamed as it is, a single file through a file-name filter on its
    folder (a file cannot be a stream source by itself)."""
    path = f"{source_dir}/{table}.parquet"
    if is_directory(spark, path):
        return totals.read_extract_stream(spark, path, table)
    return totals.read_extract_stream(spark, source_dir, table, f"{table}.parquet")


def _state_dir(spark: SparkSession, name: str, source_dir: str, *tables: str) -> str:
    paths = [f"{source_dir}/{table}.parquet" for table in tables]
    return job_dir(spark, name, source_dir, *[contents_key(spark, p) for p in paths if not is_directory(spark, p)])


def delivery_stream_item_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered quantity per referenced order item from delivery items read
    as a stream."""
    run = _state_dir(spark, "delivery_stream_item_totals", source_dir, "lips")
    stream = _extract_stream(spark, source_dir, "lips")
    totals.run_partial_totals(stream, totals.delivery_partials, f"{run}/partials", f"{run}/checkpoint")
    return totals.delivery_item_totals(totals.read_partials(spark, f"{run}/partials", totals.DELIVERY_PARTIALS))


def goods_receipt_stream_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily receipts, rejections and reversals from purchase history read
    as a stream."""
    run = _state_dir(spark, "goods_receipt_stream_daily", source_dir, "ekbe")
    stream = _extract_stream(spark, source_dir, "ekbe")
    totals.run_partial_totals(stream, totals.receipt_partials, f"{run}/partials", f"{run}/checkpoint")
    return totals.daily_receipt_totals(totals.read_partials(spark, f"{run}/partials", totals.RECEIPT_PARTIALS))


def _landed(spark: SparkSession, source_dir: str, table: str, folder: str, checkpoint: str,
            part: Callable[[DataFrame], DataFrame], schema: str | StructType) -> dict[str, DataFrame]:
    """Write ``part`` of the rows in new files of a table as a further batch
    below ``folder``; returns all batches by name."""
    totals.run_partial_totals(_extract_stream(spark, source_dir, table), part, folder, checkpoint)
    return {f"{table}/{b}": spark.read.schema(schema).parquet(f"{folder}/{b}") for b in child_names(spark, folder)}


def order_items_current_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every order item, upserted into a stored table from
    new files of vbap."""
    run = _state_dir(spark, "order_items_current_version", source_dir, "vbap")
    schema = totals.raw_schema("vbap")
    batches = _landed(spark, source_dir, "vbap", f"{run}/arrived", f"{run}/checkpoint", current_order_items, schema)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    table = upsert_newest(BucketedTable(spark, f"{run}/items", columns, ITEM_KEY), batches, VERSION_ORDER)
    return table.select("mandt", "vbeln", "posnr", "recordstamp", "matnr", "kwmeng", "netwr", "abgru")


def incremental_vendor_refresh(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Stored vendor item labels kept current from new files of ekko, ekpo,
    eket and ekbe; only the POs in touched buckets are computed again."""
    run = _state_dir(spark, "incremental_vendor_refresh", source_dir, *vendor_refresh.PARTS)
    refresh, parts = vendor_refresh.VendorRefresh(spark, run), {}
    for table, part in vendor_refresh.PARTS.items():
        folders = (f"{run}/arrived/{table}", f"{run}/checkpoints/{table}")
        parts |= _landed(spark, source_dir, table, *folders, part, vendor_refresh.STATE_SCHEMA)
    refresh.apply(parts)
    return refresh.labels(as_of or params().as_of)


def incremental_fulfilment_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored fulfilment labels kept current from new files of vbak, vbap,
    likp, lips and vbrp; only the order items they touch are computed again."""
    run = _state_dir(spark, "incremental_fulfilment_refresh", source_dir, *TABLES)
    refresh = FulfilmentRefresh(spark, run)
    for table in TABLES:
        stream = _extract_stream(spark, source_dir, table)
        totals.run_partial_totals(stream, lambda rows: rows, refresh.landing(table), f"{run}/checkpoints/{table}")
    return refresh.apply()
