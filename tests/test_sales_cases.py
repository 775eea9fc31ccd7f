"""Hand-worked order fulfilment cases: clean, late, split, undelivered,
zero quantity and a material without text."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from erpflow.operators import fulfilment, sales
from tests.rows import D, frame, table

CREATED = D(2024, 1, 1)
DUE = D(2024, 1, 10)


@pytest.fixture(scope="module")
def docs(spark):
    orders = [("0000000001", "M1"), ("0000000002", "M1"), ("0000000003", "M1"), ("0000000004", "M1"),
              ("0000000005", "M1"), ("0000000006", "M9")]
    vbak = table(spark, "vbak", [
        {"vbeln": o, "erdat": CREATED, "erzet": "08:00:00", "vbtyp": "C", "vkorg": "1000", "vtweg": "10",
         "kunnr": "0000100001", "gbstk": "C"} for o, _ in orders
    ])
    qty = {"0000000001": 10, "0000000002": 10, "0000000003": 10, "0000000004": 10, "0000000005": 0,
           "0000000006": 10}
    vbap = table(spark, "vbap", [
        {"vbeln": o, "posnr": "000010", "matnr": m, "erdat": CREATED, "kwmeng": qty[o], "netpr": 5, "netwr": 50,
         "recordstamp": dt.datetime(2024, 1, 1, 8)} for o, m in orders
    ])
    conf = {"0000000001": 10, "0000000002": 10, "0000000003": 6, "0000000004": 10, "0000000005": 0,
            "0000000006": 10}
    vbep = table(spark, "vbep", [{"vbeln": o, "posnr": "000010", "etenr": "0001", "bmeng": conf[o]} for o, _ in orders])
    # deliveries: clean (pod 01-09), late (pod 01-11), split 4 + 6, none for order 4, zero, orphan clean
    dl = [("8000000001", "0000000001", 10, D(2024, 1, 9)), ("8000000002", "0000000002", 10, D(2024, 1, 11)),
          ("8000000003", "0000000003", 4, D(2024, 1, 9)), ("8000000004", "0000000003", 6, D(2024, 1, 9)),
          ("8000000005", "0000000005", 0, D(2024, 1, 9)), ("8000000006", "0000000006", 10, D(2024, 1, 9))]
    likp = table(spark, "likp", [
        {"vbeln": d, "lfdat": DUE, "wadat": D(2024, 1, 3), "wadat_ist": D(2024, 1, 3), "podat": pod,
         "potim": "10:00:00", "waerk": "JPY"} for d, _, _, pod in dl
    ])
    lips = table(spark, "lips", [
        {"vbeln": d, "posnr": "000010", "vgbel": o, "vgpos": "000010", "lfimg": q, "netpr": 5, "netwr": 5 * q,
         "matnr": "M1", "erdat": D(2024, 1, 3), "recordstamp": dt.datetime(2024, 1, 3)} for d, o, q, _ in dl
    ])
    vbrp = table(spark, "vbrp", [
        {"vbeln": "9" + d[1:], "posnr": "000010", "aubel": o, "aupos": "000010", "vgbel": d, "vgpos": "000010",
         "fkimg": q} for d, o, q, _ in dl
    ])
    return vbak, vbap, vbep, likp, lips, vbrp


def _labels(docs):
    vbak, vbap, vbep, likp, lips, vbrp = docs
    rows = fulfilment.order_item_fulfilment_labels(vbak, vbap, likp, lips, vbrp).collect()
    out = {}
    for r in rows:
        out.setdefault(r.vbeln, []).append(r)
    return out


def test_clean_late_split_undelivered(docs):
    lab = _labels(docs)
    clean = lab["0000000001"][0]
    assert (clean.otif, clean.open_order, clean.cycle_time_days, clean.late) == ("OTIF", "NotOpenOrder", -8, "NotDelayed")
    late = lab["0000000002"][0]
    assert (late.late, late.in_full, late.otif) == ("Delayed", "DeliveredInFull", "NotOTIF")
    split = lab["0000000003"]
    assert len(split) == 4
    assert {r.in_full for r in split} == {"NotDeliverdInFull"} and {r.open_order for r in split} == {"OpenOrder"}
    undelivered = lab["0000000004"][0]
    assert (undelivered.late, undelivered.on_time, undelivered.blocked, undelivered.open_order) == (
        "NotDelayed", "NotDeliveredOnTime", "NotBlocked", "OpenOrder")
    assert undelivered.cycle_time_days is None


def test_backlog_and_corrected_cycle_time(docs):
    vbak, vbap, vbep, likp, lips, vbrp = docs
    back = {r.vbeln: r for r in fulfilment.order_item_backlog_labels(vbak, vbap, vbep).collect()}
    assert back["0000000001"].fill_rate == 100.0 and back["0000000003"].fill_rate == 60.0
    assert back["0000000003"].back_order == "BackOrder" and back["0000000005"].fill_rate == 0.0
    cyc = {r.vbeln: r.cycle_time_days for r in fulfilment.order_cycle_time_corrected(vbak, vbap, likp, lips).collect()}
    assert cyc["0000000001"] == 8
    one = {r.vbeln: r.touch_count for r in sales.one_touch_orders(vbap, vbep, lips, vbrp).collect()}
    assert one["0000000001"] == 1 and "0000000003" not in one


def _dims(spark):
    langs = ("E", "S")
    return {
        "customers": frame(spark, "mandt string, kunnr string, name1 string, land1 string, ort01 string, post_code string",
                           [("100", "0000100001", "Buyer", "US", "Springfield", "12345")]),
        "materials": frame(spark, "mandt string, matnr string, spras string, maktx string, spart string",
                           [("100", "M1", s, f"text {s}", "01") for s in langs]),
        "countries": frame(spark, "mandt string, land1 string, spras string, landx string",
                           [("100", "US", s, "United States") for s in langs]),
        "sales_organizations": frame(spark, "mandt string, vkorg string, spras string, vtext string",
                                     [("100", "1000", s, "Sales") for s in langs]),
        "distribution_channels": frame(spark, "mandt string, vtweg string, spras string, vtext string",
                                       [("100", "10", s, "Direct") for s in langs]),
        "divisions": frame(spark, "mandt string, spart string, spras string, vtext string",
                           [("100", "01", s, "Div") for s in langs]),
        "delivery_block_reasons": frame(spark, "mandt string, lifsp string, spras string, vtext string", []),
        "billing_block_reasons": frame(spark, "mandt string, faksp string, spras string, vtext string", []),
    }
