"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.params import DEFAULT_PARAMS, RunParams
from erpflow.sources.raw import read_source


def src(spark: SparkSession, source_dir: str, *tables: str) -> list[DataFrame]:
    return [read_source(spark, source_dir, t) for t in tables]


def params() -> RunParams:
    return DEFAULT_PARAMS


def column_bounds(df: DataFrame, col: str):
    """Min and max of one column, computed on the cluster."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]
