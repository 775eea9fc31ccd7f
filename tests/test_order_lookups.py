"""Cleaned order items meet their lookups without moving wide rows for each."""

from __future__ import annotations

import re

import pytest

from erpflow.operators import sales
from erpflow.sources.raw import RAW_SCHEMAS

ROLES = "sold_to string, ship_to string, bill_to string, payer string"


@pytest.fixture
def orders(spark):
    def table(name, *rows):
        columns = RAW_SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(c) for c, _ in columns) for r in rows], ", ".join(f"{c} {t}" for c, t in columns))

    # Made up for the test: one order whose header is there twice, with another pricing document.
    vbak = table("vbak", *({"mandt": "1", "vbeln": "o1", "knumv": k} for k in ("k1", "k2", None)))
    vbap = table("vbap", *({"mandt": "1", "vbeln": "o1", "posnr": p, "arktx": t} for p, t in (("10", "a"), ("10", "b"), ("20", "c"))))
    prices = spark.createDataFrame([("1", "k1", "000010", 5), ("1", "k2", "000010", 7)], "mandt string, knumv string, kposn string, list_price int")
    confirmed = spark.createDataFrame([("1", "o1", "20", 3, 1)], "mandt string, vbeln string, posnr string, confirmed int, lines int")
    by_item = spark.createDataFrame([], f"mandt string, vbeln string, posnr string, {ROLES}")
    by_header = spark.createDataFrame([("1", "o1", "s", None, None, None)], f"mandt string, vbeln string, {ROLES}")
    factors = spark.createDataFrame([], "currkey string, currfix decimal(7,4)")
    return sales.sales_orders(vbak, vbap, confirmed, by_item, by_header, prices, factors)


def test_each_header_brings_its_own_prices(orders):
    found = sorted((r.arktx, r.knumv or "", r.list_price, r.confirmed, r.header_sold_to) for r in orders.collect())
    assert found == [
        ("a", "", None, None, "s"), ("a", "k1", 5, None, "s"), ("a", "k2", 7, None, "s"),
        ("b", "", None, None, "s"), ("b", "k1", 5, None, "s"), ("b", "k2", 7, None, "s"),
        ("c", "", None, 3, "s"), ("c", "k1", None, 3, "s"), ("c", "k2", None, 3, "s"),
    ]


def test_wide_rows_are_shuffled_twice(spark, orders):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query = orders.select("*")._jdf.queryExecution()
        text = spark.sparkContext._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(query, "formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", text)
    assert len(shuffles) > 2
    assert sum("arktx#" in columns for columns in shuffles) == 2
