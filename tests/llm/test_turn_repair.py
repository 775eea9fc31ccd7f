"""Repair of conversations against all possible edits of short ones."""

from __future__ import annotations

import hashlib
import re
from itertools import product

from erpflow.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string, fault string"
SOUND = re.compile("(s?(ua)+)?")


def all_repairs(turns):
    """The lowest (cost, audit, roles) over all edits with up to two insertions in a gap."""
    options = []
    for role, fault in turns:
        extra = 1 if fault == "truncated" else 0
        own = [(3, "D", "")]
        if fault not in ("blank", "duplicate"):
            own += [(extra, "K", role), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
        options.append(own)
    gaps = [(2 * len(x), "I" * len(x), x) for x in ("", "u", "a", "ua", "au")]
    found = []
    for choice in product(gaps, *(c for own in options for c in (own, gaps))):
        cost, audit, roles = sum(c[0] for c in choice), "".join(c[1] for c in choice), "".join(c[2] for c in choice)
        if SOUND.fullmatch(roles):
            found.append((cost, audit, roles))
    return min(found)


def test_the_cheapest_of_all_edits_is_found():
    kinds = [(role, fault) for role in "sua " for fault in (None, "truncated", "blank")]
    for turns in [(), *product(kinds, repeat=1), *product(kinds, repeat=2), *list(product(kinds, repeat=3))[::23]]:
        cost, audit, roles = all_repairs(turns)
        assert turn_repair.cheapest_edits(iter(turns)) == (cost, audit)
        names = {"s": "system", "u": "user", "a": "assistant", " ": " "}
        repaired = turn_repair.edited_turns(audit, iter([(names[r], "x") for r, _ in turns]))
        assert "".join(role[0] for role, _ in repaired) == roles


def repaired(spark, rows, ids=()):
    turns = spark.createDataFrame(rows, TURNS)
    named = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return {r.conv_id: r for r in turn_repair.repair_digests(turns, named).collect()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_reports_and_repaired_turns(spark):
    # All turns here are made up for the test.
    long = "word " * 200_000 + "end.\n"
    rows = [
        (1, 0, "user", "Hello?", "x"), (1, 1, "assistant", "Hi.", "x"),
        (2, 0, "user", "One", "x"), (2, 3, "user", " \t", "x"), (2, 3, "assistant", "Two.", "x"), (2, 5, "assistant", "Two.", "x"),
        (3, None, None, None, "x"), (3, None, "user", long, "x"),
        (None, 1, "assistant", "No id!", "x"),
    ]
    got = repaired(spark, rows, ids=(1, 4))
    values = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert values == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        # Turn 3 occurs twice: the assistant's text comes before the user's blank one.
        2: (3, 1, 1, 1, 0, 7, "KKDD"),
        3: (0, 1, 0, 0, 1, 5, "DKI"),
        4: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    assert got[1].repaired_sha256 == sha("user:Hello?\nassistant:Hi.")
    assert got[2].repaired_sha256 == sha("user:One\nassistant:Two.")
    assert got[3].repaired_sha256 == sha(f"user:{long}\nassistant:")
    assert got[4].repaired_sha256 == sha("")
    assert got[None].repaired_sha256 == sha("user:\nassistant:No id!")


def test_a_long_conversation_and_an_empty_table(spark):
    # Made up: 20,000 turns in order, one of them of the wrong role.
    rows = [(7, i, "user" if i % 2 == 0 or i == 101 else "assistant", f"Turn {i}.", "x") for i in range(20_000)]
    row = repaired(spark, rows)[7]
    assert (row.cost, row.illegal, row.audit) == (2, 2, "K" * 101 + "R" + "K" * 19_898)
    assert repaired(spark, []) == {}
