"""Builds small raw tables with the full raw schema; unset columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from erpflow.sources.raw import RAW_SCHEMAS

D = dt.date


def schema(table: str) -> StructType:
    return StructType.fromDDL(", ".join(f"{c} {t}" for c, t in RAW_SCHEMAS[table]))


def _coerce(value, typ: str):
    if value is None:
        return None
    if typ.startswith("decimal"):
        return Decimal(str(value))
    if typ == "timestamp_ntz" and isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    return value


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    cols = RAW_SCHEMAS[name]
    unknown = {k for r in rows for k in r} - {c for c, _ in cols}
    assert not unknown, f"unknown columns for {name}: {unknown}"
    data = [tuple(_coerce(r.get(c, "100" if c == "mandt" else None), t) for c, t in cols) for r in rows]
    return spark.createDataFrame(data, schema(name))


def frame(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, StructType.fromDDL(ddl))
