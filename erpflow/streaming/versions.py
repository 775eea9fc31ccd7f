"""Keyed upserts into stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.sources.buckets import BucketedTable


def newest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order``, then by the other
    columns, so the choice does not depend on input order.  A grouped
    ``max`` of a struct combines map-side, unlike a sorted window."""
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("__best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"__best.{c}").alias(c) for c in (*order, *rest)]).select(
        *df.columns
    )


def upsert_newest(table: BucketedTable, batches: Mapping[str, DataFrame], order: Sequence[str]) -> DataFrame:
    """Merge named batches into the stored table, newest row per key winning.

    Only the buckets of their keys are written.  Merging is a max over rows, so
    any split and order of the batches gives the same table; a batch that was
    merged before is skipped.
    """
    done = set(table.applied())
    if new := [name for name in batches if name not in done]:
        rows = reduce(DataFrame.unionByName, (batches[name] for name in new))
        table.change(new, rows, lambda old, batch: newest_per_key(old.unionByName(batch), table.key, order))
    return table.read()
