"""Hand-worked vendor cases: clean, rejected, short with tolerance, open
and closed without history, with and without the corrected rules."""

from __future__ import annotations

import pytest
from erpflow.plans import procurement as jobs
from tests.rows import D, table

AS_OF = D(2024, 2, 1)


@pytest.fixture(scope="module")
def po(spark):
    items = {"00010": ("X", None), "00020": ("X", None), "00030": ("X", 5), "00040": (None, None),
             "00050": ("X", None)}
    ekko = table(spark, "ekko", [{"ebeln": "4500000001", "bsart": "NB", "bedat": D(2024, 1, 1), "lifnr": "V1",
                                  "waers": "USD", "bukrs": "1000"}])
    ekpo = table(spark, "ekpo", [
        {"ebeln": "4500000001", "ebelp": p, "menge": 100, "elikz": e, "untto": t, "uebto": t, "pstyp": "0",
         "netwr": 1000, "netpr": 10} for p, (e, t) in items.items()
    ])
    eket = table(spark, "eket", [{"ebeln": "4500000001", "ebelp": p, "etenr": "0001", "eindt": D(2024, 1, 15),
                                  "bedat": D(2024, 1, 1), "menge": 100} for p in items])

    def mv(p, belnr, bwart, qty, day, vgabe="1"):
        return {"ebeln": "4500000001", "ebelp": p, "vgabe": vgabe, "gjahr": "2024", "belnr": belnr, "buzei": "1",
                "bwart": bwart, "budat": day, "menge": qty, "dmbtr": qty}

    ekbe = table(spark, "ekbe", [
        mv("00010", "1", "101", 60, D(2024, 1, 10)), mv("00010", "2", "101", 40, D(2024, 1, 14)),
        mv("00010", "3", None, 100, D(2024, 1, 20), vgabe="2"),
        mv("00020", "4", "101", 100, D(2024, 1, 10)), mv("00020", "5", "122", 10, D(2024, 1, 12)),
        mv("00020", "6", None, 100, D(2024, 1, 20), vgabe="2"),
        mv("00030", "7", "101", 10, D(2024, 1, 10)),
    ])
    return ekko, ekpo, eket, ekbe


def test_the_history_is_read_once_without_windows(spark, sf_dir):
    for job in (jobs.po_item_rollup, jobs.vendor_item_labels, jobs.vendor_scorecard):
        plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ekbe.parquet") == 1 and "Window" not in plan
