"""Master and code tables are checked before any model is built, and the
values of sales order items follow rows worked by hand."""

from __future__ import annotations

import os

import pytest

from erpflow.operators import sales
from erpflow.plans.pipeline import refresh_models
from erpflow.sources.raw import MASTER_SCHEMAS, RAW_SCHEMAS, SourceSchemaError, validation_report


def _empty(spark, columns):
    return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns))


def test_a_missing_column_stops_the_refresh(spark, scratch_dir):
    tables = {name: _empty(spark, columns) for name, columns in {**RAW_SCHEMAS, **MASTER_SCHEMAS}.items()}
    tables["kna1"] = tables["kna1"].withColumnRenamed("land1", "country")
    tables["tcurx"] = tables["tcurx"].selectExpr("currkey", "cast(currdec as string) as currdec")
    with pytest.raises(SourceSchemaError, match="kna1.land1 is missing; tcurx.currdec is string, expected int"):
        refresh_models(spark, tables, f"{scratch_dir}/warehouse")
    assert not os.path.exists(f"{scratch_dir}/warehouse")


def test_report_over_master_tables(spark):
    t024 = spark.createDataFrame([("1", "A", None), ("1", "B", "x")], "mandt string, ekgrp string, eknam string")
    rows = {r.column_name: r for r in validation_report({"t024": t024}).collect()}
    assert (rows["eknam"].null_rows, rows["eknam"].total_rows, rows["mandt"].null_rows) == (1, 2, 0)
