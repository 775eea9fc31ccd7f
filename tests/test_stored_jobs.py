"""Jobs that keep stored tables go on from what their last run left."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from erpflow.plans.document_flow import dangling_references_report
from erpflow.plans.procurement import po_schedule_mart
from erpflow.sources.raw import RAW_SCHEMAS, read_source
from erpflow.sources.store import committed_versions, job_dir, write_next
from erpflow.streaming import jobs, totals
from erpflow.streaming.incremental import LABEL_COLUMNS, fulfilment_labels_current
from tests.compare import canon_rows
from tests.rows import table


@pytest.fixture()
def growing(spark, data_root, scratch_dir):
    """Lands a part of a table as one more file of its folder."""

    def land(table, part):
        df = read_source(spark, f"{data_root}/sf0.001", table)
        df.where(F.pmod(F.hash(*df.columns), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{table}.parquet")
        return read_source(spark, scratch_dir, table)

    return land


@pytest.mark.parametrize(
    ("job", "table", "direct"),
    [
        (jobs.delivery_stream_item_totals, "lips", lambda df: totals.delivery_item_totals(totals.delivery_partials(df))),
        (jobs.goods_receipt_stream_daily, "ekbe", lambda df: totals.daily_receipt_totals(totals.receipt_partials(df))),
    ],
)
def test_streams_read_only_new_files(spark, growing, scratch_dir, job, table, direct):
    for part in (0, 1):
        landed = growing(table, part)
        for _ in range(2):
            assert canon_rows(job(spark, scratch_dir).collect()) == canon_rows(direct(landed).collect())
    partials = os.listdir(f"{job_dir(spark, job.__name__, scratch_dir)}/partials")
    assert sorted(p for p in partials if p.startswith("batch_id")) == ["batch_id=0", "batch_id=1"]


def test_upserts_go_into_the_kept_table(spark, growing, scratch_dir):
    growing("vbap", 0)
    first = jobs.order_items_current_version(spark, scratch_dir)
    before = first.count()
    landed = growing("vbap", 1)
    keys = landed.select("mandt", "vbeln", "posnr").distinct().count()
    assert jobs.order_items_current_version(spark, scratch_dir).count() == keys > before
    assert first.count() == before
    assert len(committed_versions(spark, job_dir(spark, "order_items_current_version", scratch_dir) + "/items")) == 2


def test_a_replaced_file_is_read_again(spark, data_root, scratch_dir):
    names = ("vbak", "vbap", "likp", "lips", "vbrk", "vbrp")
    for name in names:
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    first = canon_rows(jobs.incremental_fulfilment_refresh(spark, scratch_dir).collect())
    assert canon_rows(jobs.incremental_fulfilment_refresh(spark, scratch_dir).collect()) == first
    delivered = jobs.delivery_stream_item_totals(spark, scratch_dir).agg(F.sum("delivery_items")).first()[0]
    lips = pq.read_table(f"{scratch_dir}/lips.parquet")
    fewer = lips.slice(0, len(lips) // 2)
    pq.write_table(fewer, f"{scratch_dir}/lips.parquet")
    spark.catalog.refreshByPath(scratch_dir)
    tables = [spark.read.parquet(f"{scratch_dir}/{t}.parquet") for t in ("vbak", "vbap", "likp", "lips", "vbrp")]
    again = canon_rows(jobs.incremental_fulfilment_refresh(spark, scratch_dir).collect())
    assert again == canon_rows(fulfilment_labels_current(*tables).select(*LABEL_COLUMNS).collect()) != first
    assert len(fewer) == jobs.delivery_stream_item_totals(spark, scratch_dir).agg(F.sum("delivery_items")).first()[0] < delivered


def test_a_new_file_reaches_the_stored_fulfilment_labels(spark, growing, scratch_dir):
    for table in ("vbak", "likp", "lips", "vbrp"):
        for part in (0, 1):
            growing(table, part)
    for part in (0, 1):
        growing("vbap", part)
        labels = jobs.incremental_fulfilment_refresh(spark, scratch_dir)
        tables = [read_source(spark, scratch_dir, t) for t in ("vbak", "vbap", "likp", "lips", "vbrp")]
        assert canon_rows(labels.collect()) == canon_rows(fulfilment_labels_current(*tables).collect())


def test_references_without_fault(spark, scratch_dir):
    """With nothing to set aside, every kind of reference is reported with zeros."""
    for name in RAW_SCHEMAS:
        table(spark, name, []).write.parquet(f"{scratch_dir}/{name}.parquet")
    for _ in range(2):
        report = dangling_references_report(spark, scratch_dir).collect()
        assert len(report) == 12 and not any(v for row in report for v in row if isinstance(v, int))


def test_the_schedule_table_is_replaced_in_place(spark, data_root):
    source = f"{data_root}/sf0.001"
    first, second = po_schedule_mart(spark, source), po_schedule_mart(spark, source)
    assert canon_rows(first.collect()) == canon_rows(second.collect())
    versions = committed_versions(spark, f"{job_dir(spark, 'po_schedule_mart', source)}/gold/po_schedule_mart")
    assert len(versions) >= 2


def test_stored_tables_are_packed_tightly(spark, tmp_path):
    stored = write_next(spark, str(tmp_path / "table"), spark.range(100).selectExpr("id", "'text' as text"))
    files = [pq.read_metadata(f).row_group(0) for f in (tmp_path / "table").rglob("*.parquet")]
    assert stored.count() == 100 and {f.column(c).compression for f in files for c in range(2)} == {"ZSTD"}
