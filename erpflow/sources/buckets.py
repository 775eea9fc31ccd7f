"""Stored tables in buckets of a key, changed bucket by bucket.

Rows lie in a fixed number of buckets by the hash of their key.  A change
writes new files for the buckets it touches and then a new version: the list
of every bucket's folder, and the names of the changes applied so far.  Files of
untouched buckets are shared by all versions.  A version counts once it is
complete, so a change that stops midway leaves the table as it was, and the
names tell whether a change has to be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.sources.store import child_names, committed_versions, remove_folder, version_path

BUCKET = "__bucket"


class BucketedTable:
    """A table below ``folder`` with the columns ``schema`` (DDL).

    ``key`` names the columns that place a row, ``buckets`` their number: a
    change rewrites the whole of each bucket it touches, so choose it by the
    size of the table.  Both stay as they are for the table's life.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: Sequence[str], buckets: int = 32):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.buckets = buckets
        self._own: list[tuple[int, str]] = []

    def bucket(self) -> Column:
        """The bucket of a row, from its key columns."""
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _version(self, version: int) -> tuple[dict[int, str], list[str]]:
        """Folder of each bucket, and the changes applied."""
        rows = self.spark.read.parquet(version_path(self.folder, version)).collect()
        return {r.bucket: r.path for r in rows if r.bucket is not None}, [r.change for r in rows if r.change is not None]

    def current(self) -> tuple[dict[int, str], list[str]]:
        versions = committed_versions(self.spark, self.folder)
        return self._version(versions[-1]) if versions else ({}, [])

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """The current rows, or those of some buckets only."""
        return self._rows([path for b, path in self.current()[0].items() if buckets is None or b in buckets])

    def _rows(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def applied(self) -> list[str]:
        """Names of all changes that the current version holds."""
        return self.current()[1]

    def touched_by(self, rows: DataFrame) -> list[int]:
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def change(self, names: Sequence[str], rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Put ``merge(old, new)`` in place of the buckets that ``rows`` lie in.

        ``old`` are the stored rows of those buckets, ``new`` are ``rows``.
        ``names`` are those of the changes that this applies.
        """
        paths, applied = self.current()
        touched = self.touched_by(rows)
        old = self._rows([path for b, path in paths.items() if b in touched])
        data = f"{self.folder}/data/{uuid.uuid4().hex[:12]}"
        merged = merge(old, rows).withColumn(BUCKET, self.bucket())
        merged.repartition(BUCKET).write.partitionBy(BUCKET).parquet(data)
        written = {int(n.split("=")[1]): f"{data}/{n}" for n in child_names(self.spark, data) if n.startswith(BUCKET)}
        paths = {b: path for b, path in paths.items() if b not in touched} | written
        self._commit(paths, [*applied, *names], data)

    def _commit(self, paths: dict[int, str], applied: list[str], data: str) -> None:
        versions = committed_versions(self.spark, self.folder)
        version = (versions[-1] if versions else 0) + 1
        rows = [(b, path, None) for b, path in sorted(paths.items())] + [(None, None, change) for change in applied]
        listed = self.spark.createDataFrame(rows, "bucket int, path string, change string")
        listed.coalesce(1).write.mode("overwrite").parquet(version_path(self.folder, version))
        self._own.append((version, data))

    def forget_own_steps(self) -> None:
        """Remove the versions that this object wrote, but for the current one,
        and the files that only they use.  For runs that make several changes
        and return the table after the last one."""
        kept = list(self.current()[0].values())
        *steps, last = self._own or [None]
        for version, data in steps:
            remove_folder(self.spark, version_path(self.folder, version))
            for name in child_names(self.spark, data):
                if name.startswith(BUCKET) and f"{data}/{name}" not in kept:
                    remove_folder(self.spark, f"{data}/{name}")
        self._own = [last] if last else []
