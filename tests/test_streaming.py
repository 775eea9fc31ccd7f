"""Stream totals survive a restart, upserts are order-independent, and the
incremental refresh equals a full rebuild."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from erpflow.sources.buckets import BucketedTable
from erpflow.sources.raw import read_source
from erpflow.streaming import incremental, totals
from erpflow.streaming.versions import upsert_newest
from tests.compare import canon_rows


def _land(df, folder, parts, first=0):
    """Write a table as several files, one per arrival slice."""
    for i, part in enumerate(parts, start=first):
        df.where(part).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")


def test_delivery_stream_restart_counts_each_row_once(spark, sf_dir, scratch_dir):
    lips = read_source(spark, sf_dir, "lips")
    landing = f"{scratch_dir}/landing"
    stamp = F.col("recordstamp")
    slices = [stamp < "2023-01-01", (stamp >= "2023-01-01") & (stamp < "2024-01-01"), stamp >= "2024-01-01"]
    out, ck = f"{scratch_dir}/partials", f"{scratch_dir}/checkpoint"
    _land(lips, landing, slices[:1])
    stream = totals.read_extract_stream(spark, landing, "lips")
    totals.run_partial_totals(stream, totals.delivery_partials, out, ck)
    # Restart the same stream: first with nothing new, then after late files arrive.
    totals.run_partial_totals(totals.read_extract_stream(spark, landing, "lips"), totals.delivery_partials, out, ck)
    _land(lips, landing, slices[1:], first=1)
    totals.run_partial_totals(totals.read_extract_stream(spark, landing, "lips"), totals.delivery_partials, out, ck)
    got = totals.delivery_item_totals(totals.read_partials(spark, out, totals.DELIVERY_PARTIALS))
    want = totals.delivery_item_totals(totals.delivery_partials(lips))
    assert canon_rows(got.collect()) == canon_rows(want.collect())


def test_receipt_stream_matches_batch(spark, sf_dir, scratch_dir):
    ekbe = read_source(spark, sf_dir, "ekbe")
    landing = f"{scratch_dir}/landing"
    arrival = F.col("cpudt")
    _land(ekbe, landing, [arrival < "2024-01-01", ~(arrival < "2024-01-01")])
    out, ck = f"{scratch_dir}/partials", f"{scratch_dir}/checkpoint"
    stream = totals.read_extract_stream(spark, landing, "ekbe", max_files_per_trigger=1)
    totals.run_partial_totals(stream, totals.receipt_partials, out, ck)
    got = totals.daily_receipt_totals(totals.read_partials(spark, out, totals.RECEIPT_PARTIALS))
    want = totals.daily_receipt_totals(totals.receipt_partials(ekbe))
    assert canon_rows(got.collect()) == canon_rows(want.collect())


def test_upsert_any_split_any_order(spark, sf_dir, scratch_dir):
    vbap = read_source(spark, sf_dir, "vbap")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vbap.schema)
    one, many = (BucketedTable(spark, f"{scratch_dir}/{name}", columns, incremental.ITEM_KEY, 8) for name in ("one", "many"))
    order = incremental.VERSION_ORDER
    upsert_newest(one, {"all": vbap}, order)
    parts = dict(enumerate(vbap.randomSplit([0.3, 0.3, 0.4], seed=7)))
    for i in random.Random(3).sample(range(3), 3):
        upsert_newest(many, {f"part {i}": parts[i]}, order)
    many = upsert_newest(many, {"again": parts[0], "part 1": parts[1]}, order)  # repeating a batch changes nothing
    one = one.read()
    assert canon_rows(one.collect()) == canon_rows(many.collect())
    assert one.count() == vbap.select(*incremental.ITEM_KEY).distinct().count()


def test_incremental_refresh_equals_full_rebuild(spark, sf_dir, scratch_dir):
    t = {name: read_source(spark, sf_dir, name) for name in incremental.TABLES}
    refresh = incremental.FulfilmentRefresh(spark, scratch_dir)
    cut = {"vbak": "erdat", "vbap": "recordstamp", "likp": "erdat", "lips": "recordstamp"}
    bounds = ["2023-01-01", "2024-01-01", "2024-07-01"]
    invoices = t["vbrp"].randomSplit([0.5, 0.3, 0.1, 0.1], seed=11)
    for i in range(len(bounds) + 1):
        new = {}
        for name, col in cut.items():
            c = F.col(col)
            lo = c >= bounds[i - 1] if i > 0 else F.lit(True)
            hi = c < bounds[i] if i < len(bounds) else F.lit(True)
            new[name] = t[name].where(lo & hi)
        new["vbrp"] = invoices[i]
        refresh.run(f"run-{i}", new)
    again = refresh.run("run-1", new)  # a recorded run is skipped
    full = incremental.fulfilment_labels_current(*(t[n] for n in incremental.TABLES))
    assert canon_rows(again.collect()) == canon_rows(full.collect())


def test_stream_jobs_read_single_files_and_folders(spark, sf_dir, scratch_dir):
    from erpflow.streaming import jobs

    ekbe = read_source(spark, sf_dir, "ekbe")
    ekbe.repartition(3).write.parquet(f"{scratch_dir}/ekbe.parquet")
    from_folder = jobs.goods_receipt_stream_daily(spark, scratch_dir)
    from_file = jobs.goods_receipt_stream_daily(spark, sf_dir)
    assert canon_rows(from_folder.collect()) == canon_rows(from_file.collect())
