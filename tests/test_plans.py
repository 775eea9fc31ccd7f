"""Plan shape: no Python UDFs, no cartesian products, pushed-down filters
and pruned scans, and a schema check that stops a refresh."""

from __future__ import annotations

import json

import pytest

from erpflow.plans import procurement, reference, sales
from erpflow.sources.raw import SourceSchemaError, read_source


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def window_partitions(df) -> list[list[str]]:
    """Partition expressions of every window operator in the physical plan
    (column names, or the expression class for computed keys)."""
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    out = []
    for node in nodes:
        if node["class"].endswith("WindowExec"):
            out.append([expr[0].get("name", expr[0]["class"].rsplit(".", 1)[-1]) for expr in node["partitionSpec"]])
    return out


def assert_no_tenant_window(df) -> None:
    for cols in window_partitions(df):
        assert cols not in (["mandt"], []), f"window over {cols or 'everything'}"


@pytest.mark.parametrize("job", [
    sales.order_item_fulfilment_labels, sales.client_order_totals, sales.delivered_value_totals,
    sales.one_touch_orders, sales.otif_rate_by_month, sales.billing_items_dated,
    procurement.vendor_item_labels, procurement.po_amounts_in_usd, reference.order_values_in_usd,
    procurement.goods_receipt_movements, reference.exchange_rate_intervals,
], ids=lambda f: f.__name__)
def test_no_udf_or_cartesian(spark, sf_dir, job):
    df = job(spark, sf_dir)
    text = plan(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text
    assert_no_tenant_window(df)


def test_window_partitions_are_found(spark, sf_dir):
    parts = window_partitions(procurement.goods_receipt_movements(spark, sf_dir))
    assert ["mandt", "ebeln", "ebelp"] in parts


def test_scan_prunes_columns_and_pushes_filters(spark, sf_dir):
    text = plan(procurement.po_schedule_lines(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(bsart), In(bsart, [ENB,NB])" in text or "In(bsart" in text
    assert "ReadSchema: struct<mandt:string,ebeln:string,bsart:string,bedat:date,lifnr:string>" in text


def test_missing_column_stops_the_run(spark, scratch_dir):
    spark.createDataFrame([("100", "1")], "mandt string, vbeln string").write.parquet(f"{scratch_dir}/vbak.parquet")
    with pytest.raises(SourceSchemaError, match="vbak.erdat is missing"):
        read_source(spark, scratch_dir, "vbak")


def test_validation_flags_mistyped_column(spark, scratch_dir):
    from erpflow.sources.raw import source_validation_report

    spark.createDataFrame([("100", "1", 5)], "mandt string, kurst string, ukurs int").write.parquet(
        f"{scratch_dir}/tcurr.parquet"
    )
    rows = {r.column_name: r for r in source_validation_report(spark, scratch_dir, ["tcurr"]).collect()}
    assert rows["ukurs"].present and not rows["ukurs"].type_ok
    assert not rows["fcurr"].present and rows["fcurr"].null_rows is None and rows["fcurr"].total_rows == 1
