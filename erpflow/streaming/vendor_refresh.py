"""Incremental refresh of the stored vendor item labels.

New rows of ekko, ekpo, eket and ekbe are reduced to what the labels need of
them: header and item fields, the latest due date, and totals of the purchase
history.  They are merged into one stored row for each PO item, and one for
each PO header, in buckets of the PO number.  An item, schedule line or receipt
that comes before its header waits there until the header arrives.

Then the labels are computed again for the buckets touched, and stored in
buckets of the same key.  Whether an item is past due depends on the date of
the question, so that label is added when the table is read.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions import labels as L
from erpflow.operators.procurement import HISTORY_TOTALS, PO_ITEM, STANDARD_ORDER_TYPES, history_totals, with_tolerances
from erpflow.operators.vendors import LABEL_COLUMNS, rolled_up_items, vendor_item_labels
from erpflow.sources.buckets import BucketedTable

#: Fields of a PO header and of an item; equal keys have equal values.
FIELDS = {
    "bsart": "string", "bedat": "date", "pstyp": "string", "menge": "decimal(15,3)", "untto": "decimal(3,1)",
    "uebto": "decimal(3,1)", "elikz": "string", "eindt": "date",
}
#: What is kept of the rows seen so far; a header's row has no ``ebelp``.
STATE = {**dict.fromkeys(PO_ITEM, "string"), **FIELDS, **{c: t for c, (t, _) in HISTORY_TOTALS.items()}}
STATE_SCHEMA = ", ".join(f"{c} {t}" for c, t in STATE.items())
STORED_LABELS = ", ".join([*(f"{c} string" for c in (*PO_ITEM, *LABEL_COLUMNS)), "is_delivered boolean", "eindt date"])


def _as_state(rows: DataFrame) -> DataFrame:
    return rows.select(*((F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in STATE.items()))


#: The part of the state that new rows of each table add.
PARTS = {
    "ekko": lambda ekko: _as_state(ekko.select("mandt", "ebeln", "bsart", "bedat")),
    "ekpo": lambda ekpo: _as_state(ekpo.select(*PO_ITEM, "pstyp", "menge", "untto", "uebto", "elikz")),
    "eket": lambda eket: _as_state(eket.groupBy(*PO_ITEM).agg(F.max("eindt").alias("eindt"))),
    "ekbe": lambda ekbe: _as_state(history_totals(ekbe)),
}


def merged(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each header and item from parts that arrived at any time."""
    fields = [F.max(c).alias(c) for c in FIELDS]
    totals = [how(c).cast(t).alias(c) for c, (t, how) in HISTORY_TOTALS.items()]
    return old.unionByName(new).groupBy(*PO_ITEM).agg(*fields, *totals)


def labels_of(state: DataFrame, as_of) -> DataFrame:
    """Labels of the standard items whose header has arrived."""
    head = state.where(F.col("ebelp").isNull() & F.col("bsart").isin(*STANDARD_ORDER_TYPES)).select("mandt", "ebeln", "bedat")
    items = state.where("ebelp is not null and pstyp <> '2'").drop("bsart", "bedat")
    rollup = rolled_up_items(with_tolerances(items.join(head, ["mandt", "ebeln"])))
    return vendor_item_labels(rollup, as_of, keep=("is_delivered", "eindt"))


class VendorRefresh:
    """Keeps the labels below ``folder`` equal to those of all rows seen so far."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 32):
        key = ["mandt", "ebeln"]
        self.items = BucketedTable(spark, f"{folder}/items", STATE_SCHEMA, key, buckets)
        self.stored_labels = BucketedTable(spark, f"{folder}/labels", STORED_LABELS, key, buckets)

    def apply(self, parts: Mapping[str, DataFrame]) -> None:
        """Take in ``parts`` (made by ``PARTS``) under their names.

        A name that was taken in before is skipped; a run that stopped between
        the two tables goes on with the labels.
        """
        done = set(self.items.applied())
        if new := [name for name in parts if name not in done]:
            self.items.change(new, reduce(DataFrame.unionByName, (parts[n] for n in new)), merged)
        done = set(self.stored_labels.applied())
        if new := [name for name in parts if name not in done]:
            touched = self.items.touched_by(reduce(DataFrame.unionByName, (parts[n] for n in new)))
            self.stored_labels.change(new, labels_of(self.items.read(touched), None), lambda old, labels: labels)

    def labels(self, as_of) -> DataFrame:
        """The stored labels; past due is judged by ``as_of``."""
        stored = self.stored_labels.read().withColumn("past_due_label", L.past_due("is_delivered", "eindt", as_of))
        return stored.select(*PO_ITEM, *LABEL_COLUMNS)
