"""Intermediate tables of the corpus operators, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpflow.sources.store import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, with a size
    that the planner knows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their group, from 0, and the group's ``size``.

    Rows are sorted across partitions, so that a group may fill many of them;
    places follow from the rows that a group has in the partitions before.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = stored(ordered.withColumn("__row", F.monotonically_increasing_id()), "ordered").withColumn("__part", F.shiftright("__row", 33))
    parts = ordered.groupBy(F.col(group).alias("__group"), F.col("__part").alias("__in")).agg(F.min("__row").alias("__first"), F.count("*").alias("__rows"))
    earlier = Window.partitionBy("__group").orderBy("__in").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    parts = parts.withColumn("size", F.sum("__rows").over(Window.partitionBy("__group")))
    placed = ordered.join(parts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__part") == F.col("__in")))
    return placed.select(*rows.columns, (F.col("__row") - F.col("__first") + F.col("__before")).alias("place"), "size")


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links(a, b)``.

    The component is its smallest node.  Every round joins each node's larger
    neighbours, then its smaller ones, to the smallest node it sees, until
    every component is a star; the number of rounds grows with the logarithm
    of the longest path.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        edges = stored(edges, "links")
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        nearer = edges.join(lowest, "a")
        edges = nearer.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest).distinct()
        edges = stored(edges, "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
