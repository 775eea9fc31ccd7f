"""Incremental vendor labels equal a full rebuild, and touch only what changed."""

from __future__ import annotations

import random

import pytest
from erpflow.sources.store import child_names
from erpflow.streaming.jobs import incremental_vendor_refresh
from erpflow.streaming.vendor_refresh import PARTS, VendorRefresh
from tests.rows import D, table

AS_OF = D(2024, 10, 17)


def test_rows_wait_for_their_header_and_leave_other_files_alone(spark, scratch_dir):
    def order(number, **item):
        key = {"ebeln": number, "ebelp": "00010"}
        return {
            "ekko": table(spark, "ekko", [{"ebeln": number, "bsart": "NB", "bedat": D(2024, 1, 1)}]),
            "ekpo": table(spark, "ekpo", [{**key, "pstyp": "0", "menge": 5, **item}]),
            "eket": table(spark, "eket", [{**key, "etenr": "0001", "eindt": D(2024, 2, 1)}]),
        }

    refresh = VendorRefresh(spark, scratch_dir, buckets=16)
    for number in ("1", "2", "3"):
        late = order(number)
        refresh.apply({f"{number}-{t}": PARTS[t](late[t]) for t in ("ekpo", "eket")})
        assert number not in {r.ebeln for r in refresh.labels(AS_OF).collect()}
        refresh.apply({f"{number}-ekko": PARTS["ekko"](late["ekko"])})
    assert {(r.ebeln, r.past_due_label) for r in refresh.labels(AS_OF).collect()} == {(n, "PastDue") for n in "123"}
    before, _ = refresh.stored_labels.current()
    receipt = {"ebeln": "2", "ebelp": "00010", "vgabe": "1", "bwart": "101", "budat": D(2024, 1, 9), "menge": 5, "dmbtr": 1}
    refresh.apply({"receipt": PARTS["ekbe"](table(spark, "ekbe", [receipt]))})
    after, _ = refresh.stored_labels.current()
    touched = refresh.stored_labels.touched_by(table(spark, "ekbe", [receipt]))
    assert [b for b in before if before[b] != after[b]] == touched and len(touched) == 1

    refresh.stored_labels.forget_own_steps()
    assert refresh.labels(AS_OF).count() == 3
    assert len([name for name in child_names(spark, refresh.stored_labels.folder) if name.startswith("v=")]) == 1
