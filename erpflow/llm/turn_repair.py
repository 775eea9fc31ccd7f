"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or has one or more pairs of a user's and an
assistant's turn, after at most one turn of the system.  A conversation is
repaired by the cheapest edits that make it sound: keep a turn, give it another
role, delete it, or insert an empty one.

They are found by interval parsing (CYK) with a weighted grammar in Chomsky
normal form.  Its symbols ``p.q`` stand for turns that lead from state p to state
q of a sound conversation, its rules are ``p.q -> p.r r.q``.  The cell of a span
of turns has, for every symbol, the lowest (cost, audit) of edits that turn the
span into what the symbol stands for; an audit is the edits' initials.  The
cells of single turns are closed under insertion on both sides, and so are all
cells made from them.  With every state pair in its cell, a span needs only one
of its splits, whichever it is: spans of equal length are combined from the
bottom up, and the work grows with the number of turns, not with its cube.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpflow.llm.tables import stored

#: States of a sound conversation: at its start, after a system, a user's and an assistant's turn.
STEPS = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "assistant", ("assistant", "u"): "user"}
STATES = ("start", "system", "user", "assistant")
ENDS = ("start", "assistant")
RULES = [((p, q), (p, r), (r, q)) for p in STATES for r in STATES for q in STATES]
SOUND_PAIRS = ("su", "ua", "au")
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
WHITE = " \t\n\v\f\r"

#: Symbol -> lowest (cost, audit).
Cell = dict[tuple[str, str], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two spans in a row."""
    out: Cell = {}
    for symbol, first, second in RULES:
        if first in left and second in right:
            (cost, audit), (more, further) = left[first], right[second]
            both = (cost + more, audit + further)
            out[symbol] = min(out.get(symbol, both), both)
    return out


def _insertions() -> Cell:
    """The cell of an empty span: the cheapest insertions between any two states."""
    steps: Cell = {(state, state): (0, "") for state in STATES}
    steps |= {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role in "ua"}
    return combine(combine(steps, steps), steps)


CLOSURE = _insertions()


@lru_cache(maxsize=None)
def turn_cell(role: str, fault: str | None) -> Cell:
    """The cell of one turn; ``role`` is the initial of its role."""
    edits: Cell = {(state, state): (DELETE, "D") for state in STATES}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for (p, step), q in STEPS.items():
            if step == role:
                edits[p, q] = (extra, "K")
            elif step in "ua":
                edits[p, q] = (REROLE + extra, "R")
    return combine(combine(CLOSURE, edits), CLOSURE)


def cheapest_edits(turns: Iterator[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and audit of the best repair of (role initial, fault) turns.

    Spans of 1, 2, 4... turns wait until one of their own length follows them.
    """
    waiting: list[tuple[int, Cell]] = []
    for turn in turns:
        length, cell = 1, turn_cell(*turn)
        while waiting and waiting[-1][0] == length:
            cell = combine(waiting.pop()[1], cell)
            length *= 2
        waiting.append((length, cell))
    whole = reduce(lambda right, left: combine(left, right), (cell for _, cell in reversed(waiting)), CLOSURE)
    return min(whole["start", end] for end in ENDS)


def faulty_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns with their ``place`` in the conversation and their first ``fault``."""
    rows = turns.select(
        F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"),
    )
    in_order = Window.partitionBy("id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("id", "role", "text").orderBy("turn")
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.row_number().over(alike) > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return rows.withColumn("place", F.row_number().over(in_order)).withColumn("fault", fault)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), schema.types)], schema=schema)


_REPORT = pa.schema([("id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


def _report(turns: Iterator[tuple]) -> tuple:
    """Findings about one conversation; its turns are seen once, in order."""
    found = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    illegal = distinct = 0
    first = last = before = None

    def seen() -> Iterator[tuple[str, str | None]]:
        nonlocal illegal, distinct, first, last, before
        for _, _, turn, role, fault in turns:
            if role is None:
                continue
            if fault:
                found[fault] += 1
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            illegal += before is not None and before + role not in SOUND_PAIRS
            before = role
            yield role, fault

    cost, audit = cheapest_edits(seen())
    gaps = last - first + 1 - distinct if distinct else 0
    return gaps, *found.values(), illegal, cost, audit


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches(((key, *_report(turns)) for key, turns in groupby(_rows(batches), lambda row: row[0])), _REPORT)


def edited_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns after the edits of ``audit``."""
    state = "start"
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if state == "user" else "user"
        state = STEPS[state, role[:1]]
        yield role, text


_REPAIRED = pa.schema([("id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of a conversation brings its audit in place of a text."""

    def rows() -> Iterator[tuple]:
        for key, turns in groupby(_rows(batches), lambda row: row[0]):
            audit = next(turns)[3]
            for place, (role, text) in enumerate(edited_turns(audit, (turn[2:] for turn in turns)), 1):
                yield key, place, role, text

    return _batches(rows(), _REPAIRED)


def repair_conversations(
    turns: DataFrame, *, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """A report and the repaired turns of all conversations.

    ``ids`` may name conversations to report although no turn of them is left.

    The report has, for each conversation, ``gaps`` (turn numbers missing between
    the lowest and the highest), the number of ``blank``, ``duplicate`` and
    ``truncated`` turns (each turn counts for its first fault), ``illegal`` (turns
    that may not follow the one before), and ``cost`` and ``audit`` of the cheapest
    repair: K for a turn kept, R for one with another role, D for one deleted, I
    for one inserted.  Of equally cheap repairs, the first audit in the alphabet
    counts.  The repaired turns have the id column, ``place``, ``role`` and ``text``;
    those of a conversation follow each other in order.

    Turns are ordered by ``turn_col``, nulls first; equal ones by role, then text.
    A null role or text is one space.  Roles go by their first letter: s, u or
    a.  Turns without id form one conversation.  Other columns are ignored.  A
    conversation is read as a stream, however long it is: only its audits stay
    in memory.
    """
    rows = stored(faulty_turns(turns, id_col, turn_col, role_col, text_col), "turns")
    parsed = rows.select("id", "place", "turn", F.substring("role", 1, 1).alias("role"), "fault")
    if ids is not None:
        named = ids.select(F.col(id_col).cast("long").alias("id")).distinct()
        parsed = parsed.unionByName(named.selectExpr("id", "0 place", "bigint(null) turn", "string(null) role", "string(null) fault"))
    report = stored(parsed.repartition("id").sortWithinPartitions("id", "place").mapInArrow(_reports, "id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"), "reports")
    edits = report.selectExpr("id", "0 place", "string(null) role", "audit text")
    both = edits.unionByName(rows.select("id", "place", "role", "text")).repartition("id").sortWithinPartitions("id", "place")
    return report.withColumnRenamed("id", id_col), both.mapInArrow(_repaired, "id long, place long, role string, text string").withColumnRenamed("id", id_col)


_DIGESTS = pa.schema([("id", pa.int64()), ("repaired_sha256", pa.string())])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest(turns: Iterator[tuple]) -> str:
        whole = hashlib.sha256()
        for part in chain.from_iterable((("\n" if place > 1 else "") + role, ":", text) for _, place, role, text in turns):
            whole.update(part.encode())
        return whole.hexdigest()

    return _batches(((key, digest(turns)) for key, turns in groupby(_rows(batches), lambda row: row[0])), _DIGESTS)


def repair_digests(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The report of ``repair_conversations`` with a digest of the repaired turns,
    each written as role, colon and text on a line of its own."""
    report, repaired = repair_conversations(turns, ids=ids)
    digests = repaired.mapInArrow(_digests, "id long, repaired_sha256 string")
    joined = report.join(digests, report["conv_id"].eqNullSafe(digests["id"]), "left").drop("id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
