"""Storing and reading models (silver and gold tables) and job state.

A stored table is a folder of complete snapshots ``v=000001``, ``v=000002``...;
a snapshot counts once its ``_SUCCESS`` marker exists, so a reader never
sees a half-written version and a writer that stops mid-way leaves the
previous version current.  Replacing a table adds a version: results that
were returned earlier stay readable.  Old versions are never removed here.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Folder of an empty table with the columns of a partitioned version; Spark skips names with an underscore.
SCHEMA = "_columns"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/v={version:06d}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in the same run."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)


def _read_version(spark: SparkSession, path: str) -> DataFrame:
    """A partitioned version may have no files: its columns are kept beside them."""
    if not path_exists(spark, f"{path}/{SCHEMA}"):
        return spark.read.parquet(path)
    return spark.read.schema(spark.read.parquet(f"{path}/{SCHEMA}").schema).parquet(path)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    versions = committed_versions(spark, table_dir)
    return _read_version(spark, version_path(table_dir, versions[-1])) if versions else None


def write_next(spark: SparkSession, table_dir: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the next version and return it as stored."""
    versions = committed_versions(spark, table_dir)
    nxt = version_path(table_dir, (versions[-1] if versions else 0) + 1)
    # Versions stay on disk, so they are packed tighter than by default.
    df.write.mode("overwrite").parquet(nxt, partitionBy=list(partition_by), compression="zstd")
    if partition_by:
        spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(f"{nxt}/{SCHEMA}")
    return _read_version(spark, nxt)


def model_path(warehouse: str, layer: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{layer}/{name}"


def write_model(
    df: DataFrame,
    warehouse: str,
    layer: str,
    name: str,
    *,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Replace model ``layer/name`` in full with ``df``; returns it as stored."""
    return write_next(df.sparkSession, model_path(warehouse, layer, name), df, partition_by)


def read_model(spark: SparkSession, warehouse: str, layer: str, name: str) -> DataFrame:
    """Scan the current version of a stored model."""
    path = model_path(warehouse, layer, name)
    current = read_current(spark, path)
    if current is None:
        raise FileNotFoundError(f"no stored model at {path}")
    return current


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``, which a cluster points at
    storage every executor can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that store tables need a shared folder")
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def contents_key(spark: SparkSession, path: str) -> str:
    """A short key of the names, sizes and times of all files at ``path``,
    which changes when one is added or replaced."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "-".join(str(v) for v in files.agg(F.count("*"), F.sum(one)).first())


def job_dir(spark: SparkSession, name: str, source_dir: str, *contents: str) -> str:
    """The lasting folder of job ``name`` over ``source_dir``.

    Every run of the job on that source finds what the last one stored.
    ``contents`` are keys of input that the stored state holds for; with
    others the job starts anew.
    """
    source = hashlib.sha256("\n".join([source_dir.rstrip("/"), *contents]).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/jobs/{name}-{source}"
