"""Incremental refresh of the stored fulfilment labels.

New rows of vbak, vbap, likp, lips and vbrp land in batches.  A refresh

1. finds the order items that the new batches touch: new item rows, items of
   new order headers, items referenced by new delivery items or by items of new
   delivery headers, and items referenced by new invoice items;
2. computes the labels of those items again from all rows landed, using the
   current version of each order item;
3. puts them in place of the items' old rows (those of superseded versions
   disappear) in the buckets that the items lie in.  Other buckets keep their
   files.

The table's new version also names the batches that it holds: a refresh that
stopped before it was complete is repeated with the same result, and a batch
is never applied twice.  The stored labels always equal a full rebuild over
all rows landed so far.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.operators.fulfilment import ITEM_KEY, order_item_fulfilment_labels
from erpflow.sources.buckets import BucketedTable
from erpflow.sources.store import child_names, remove_folder, work_dir
from erpflow.streaming.totals import raw_schema
from erpflow.streaming.versions import newest_per_key

TABLES = ("vbak", "vbap", "likp", "lips", "vbrp")
LABEL_COLUMNS = [
    "mandt", "vbeln", "posnr", "delivery", "delivery_item", "invoice", "invoice_item", "on_time", "in_full",
    "otif", "open_order", "blocked", "cycle_time_days",
]
LABEL_SCHEMA = ", ".join(f"{c} {'int' if c == 'cycle_time_days' else 'string'}" for c in LABEL_COLUMNS)
VERSION_ORDER = ("recordstamp", "kwmeng", "netwr")


def current_order_items(vbap: DataFrame) -> DataFrame:
    """One row per order item: the newest record stamp, then the greatest
    quantity, then the greatest value."""
    return newest_per_key(vbap, ITEM_KEY, VERSION_ORDER)


def fulfilment_labels_current(vbak: DataFrame, vbap: DataFrame, likp: DataFrame, lips: DataFrame,
                              vbrp: DataFrame) -> DataFrame:
    """Fulfilment labels over the current version of each order item."""
    labels = order_item_fulfilment_labels(vbak, current_order_items(vbap), likp, lips, vbrp)
    return labels.select(*LABEL_COLUMNS)


def affected_items(new: Mapping[str, DataFrame], acc: Mapping[str, DataFrame]) -> DataFrame:
    """Order-item keys whose labels the new rows can change."""
    keys = [
        new["vbap"].select(*ITEM_KEY),
        acc["vbap"].join(new["vbak"].select("mandt", "vbeln").distinct(), ["mandt", "vbeln"], "left_semi")
        .select(*ITEM_KEY),
        new["lips"].select("mandt", F.col("vgbel").alias("vbeln"), F.col("vgpos").alias("posnr")),
        acc["lips"].join(new["likp"].select("mandt", "vbeln").distinct(), ["mandt", "vbeln"], "left_semi")
        .select("mandt", F.col("vgbel").alias("vbeln"), F.col("vgpos").alias("posnr")),
        new["vbrp"].select("mandt", F.col("aubel").alias("vbeln"), F.col("aupos").alias("posnr")),
    ]
    out = keys[0]
    for k in keys[1:]:
        out = out.unionByName(k)
    return out.distinct()


class FulfilmentRefresh:
    """Keeps the labels below ``folder`` equal to the fulfilment labels of all
    rows landed so far."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 32):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.labels = BucketedTable(spark, f"{self.folder}/labels", LABEL_SCHEMA, ITEM_KEY, buckets)

    def landing(self, table: str) -> str:
        """The folder that takes new rows of a table, each batch in a folder of its own."""
        return f"{self.folder}/inputs/{table}"

    def run(self, name: str, new: Mapping[str, DataFrame]) -> DataFrame:
        """Land the new rows of one run, apply them and return the labels."""
        for table in TABLES:
            new[table].write.mode("overwrite").parquet(f"{self.landing(table)}/batch_id={name}")
        return self.apply()

    def apply(self) -> DataFrame:
        """Bring the labels up to date with everything landed and return them."""
        done = set(self.labels.applied())
        landed = {t: child_names(self.spark, self.landing(t)) for t in TABLES}
        new = {t: [b for b in batches if f"{t}/{b}" not in done] for t, batches in landed.items()}
        if any(new.values()):
            acc, fresh = ({t: self._rows(t, names[t]) for t in TABLES} for names in (landed, new))
            # Every table is cut down to these keys: written once, they need not be found each time.
            keys = work_dir(self.spark, "touched")
            affected_items(fresh, acc).write.parquet(keys)
            names = [f"{t}/{b}" for t in TABLES for b in new[t]]
            self.labels.change(names, self.spark.read.parquet(keys), lambda old, touched: self._replaced(old, touched, acc))
            remove_folder(self.spark, keys)
        return self.labels.read()

    def _rows(self, table: str, batches: list[str]) -> DataFrame:
        paths = [f"{self.landing(table)}/{b}" for b in batches]
        if not paths:
            return self.spark.createDataFrame([], raw_schema(table))
        return self.spark.read.schema(raw_schema(table)).parquet(*paths)

    @staticmethod
    def _replaced(old: DataFrame, touched: DataFrame, acc: Mapping[str, DataFrame]) -> DataFrame:
        """The rows of untouched items, and new ones of those touched."""
        refs = {
            "lips": touched.select("mandt", F.col("vbeln").alias("vgbel"), F.col("posnr").alias("vgpos")),
            "vbrp": touched.select("mandt", F.col("vbeln").alias("aubel"), F.col("posnr").alias("aupos")),
        }
        vbap = acc["vbap"].join(touched, ITEM_KEY, "left_semi")
        lips = acc["lips"].join(refs["lips"], ["mandt", "vgbel", "vgpos"], "left_semi")
        vbrp = acc["vbrp"].join(refs["vbrp"], ["mandt", "aubel", "aupos"], "left_semi")
        likp = acc["likp"].join(lips.select("mandt", "vbeln").distinct(), ["mandt", "vbeln"], "left_semi")
        vbak = acc["vbak"].join(touched.select("mandt", "vbeln").distinct(), ["mandt", "vbeln"], "left_semi")
        return old.join(touched, ITEM_KEY, "left_anti").unionByName(fulfilment_labels_current(vbak, vbap, likp, lips, vbrp))
