"""Brute-force cross-checks on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from erpflow.operators import sales
from erpflow.operators.currency import rate_intervals
from erpflow.sources.raw import read_source
from tests.rows import D, table


def test_one_touch_matches_literal_grouping(spark):
    rng = random.Random(5)
    vbap, vbep, lips, vbrp = [], [], [], []
    for o in range(30):
        vbeln = f"{o:010d}"
        for n in range(rng.randint(1, 3)):
            posnr = f"{(n + 1) * 10:06d}"
            qty = rng.choice([0, 5, 10])
            row = {"vbeln": vbeln, "posnr": posnr, "kwmeng": qty, "netwr": qty * 2,
                   "recordstamp": dt.datetime(2024, 1, 1)}
            vbap += [row] * rng.choice([1, 1, 1, 2])  # some exact re-extractions
            for e in range(rng.randint(0, 2)):
                line = {"vbeln": vbeln, "posnr": posnr, "etenr": f"{e + 1:04d}", "bmeng": qty}
                vbep += [line] * rng.choice([1, 1, 2])
            for d in range(rng.randint(0, 2)):
                lips.append({"vbeln": f"8{o:05d}{n}{d:03d}", "posnr": "000010", "vgbel": vbeln, "vgpos": posnr,
                             "lfimg": qty, "erdat": D(2024, 1, 2), "aedat": None,
                             "recordstamp": dt.datetime(2024, 1, 2)})
            for b in range(rng.randint(0, 2)):
                vbrp.append({"vbeln": f"9{o:05d}{n}{b:03d}", "posnr": rng.choice([posnr, "000099"]),
                             "aubel": vbeln, "aupos": posnr, "fkimg": rng.choice([qty, qty + 1])})
    frames = [table(spark, t, rows) for t, rows in (("vbap", vbap), ("vbep", vbep), ("lips", lips), ("vbrp", vbrp))]
    for corrected in (False, True):
        got = {tuple(r) for r in sales.one_touch_orders(*frames, corrected=corrected).collect()}
        combos = Counter()
        for p in vbap:
            for e in vbep:
                if (e["vbeln"], e["posnr"]) != (p["vbeln"], p["posnr"]):
                    continue
                for d in lips:
                    if (d["vgbel"], d["vgpos"]) == (p["vbeln"], p["posnr"]):
                        combos[(p["vbeln"], p["posnr"], p["kwmeng"], p["netwr"], e["etenr"], e["bmeng"],
                                d["vbeln"], d["posnr"])] += 1
        want = set()
        for key, n in combos.items():
            if n != 1:
                continue
            for b in vbrp:
                ref = b["aupos"] if corrected else b["posnr"]
                if (b["aubel"], ref) == (key[0], key[1]) and b["fkimg"] == key[2]:
                    want.add((key[0], key[1], key[2], b["fkimg"], 1))
        got_n = {(v, p, int(k), int(f), c) for _, v, p, k, f, c in got}
        assert got_n == want


def test_rate_intervals_never_overlap(spark, sf_dir):
    rows = rate_intervals(read_source(spark, sf_dir, "tcurr")).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.mandt, r.kurst, r.fcurr, r.tcurr), []).append((r.valid_from, r.valid_to))
    for spans in by_key.values():
        spans.sort()
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_from <= a_to < b_from and (b_from - a_to).days == 1


def test_odd_tables_run(spark, data_root):
    """Nulls, repeated rows and repeated keys do not break the jobs."""
    from erpflow.plans import procurement, sales as sales_jobs

    odd = f"{data_root}/odd"
    for job in (sales_jobs.order_item_fulfilment_labels, sales_jobs.one_touch_orders,
                sales_jobs.client_order_totals, procurement.vendor_item_labels, procurement.po_amounts_in_usd):
        assert job(spark, odd).count() >= 0
