"""A Merkle manifest: one digest of a whole dataset, and a proof for every row.

Rows are the leaves of a tree for each group; the groups' digests are the
leaves of one more tree, whose root stands for the dataset.  Every 16 nodes in
a row have a parent.

Nodes are visited in the order of their labels (level, place).  A node finds
the digests of its children in a priority queue and puts its own one there
for its parent; a second sweep goes through the labels backwards and hands
every node's proof down to its children.  The queue is external: a task works
on the subtree over 4,096 leaves, and messages that leave it go through stored
tables, which the next sweep reads sorted by label.  No task sees more than a
subtree at once, however large a group is.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.llm.tables import numbered, stored

CHILDREN = 16
#: Levels and leaves of the subtree that a task works on at once.
LEVELS = 3
SUBTREE = CHILDREN**LEVELS
#: Rows in an Arrow batch; every row has a proof of some kilobytes.
BATCH_ROWS = 512

#: A node's digest and what comes with it: the leaf's name and the digest of the row as found later.
NODE = "tree string, place long, size long, digest string, name string, found string"
#: A proof holds the digests before and after the own one, level by level.
PROOF = "array<struct<before: string, after: string>>"
_SIBLINGS = pa.struct([("before", pa.string()), ("after", pa.string())])

Step = tuple[str, str]
Label = tuple[int, int]


def digest_of(values: Sequence[Column]) -> Column:
    """SHA-256 of some values, each written as length in bytes, colon and text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts)), 256)


def rising_sweep(digests: list[str], size: int) -> tuple[str, list[tuple[Label, list[str]]]]:
    """Root of a subtree, and its inner nodes in the order of their labels with their children's digests.

    ``size`` is the number of leaves of the whole tree, on which the height
    depends: the last subtree may have a single leaf and rise all the same.
    """
    height = 0
    while height < LEVELS and size > CHILDREN**height:
        height += 1
    if not height:
        return digests[0], []
    queue = [((1, i // CHILDREN), i, digest) for i, digest in enumerate(digests)]
    visited = []
    while True:
        label = queue[0][0]
        children = []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        visited.append((label, children))
        digest = hashlib.sha256("".join(children).encode()).hexdigest()
        level, place = label
        if level == height:
            return digest, visited
        heapq.heappush(queue, ((level + 1, place // CHILDREN), place, digest))


def falling_sweep(visited: list[tuple[Label, list[str]]], leaves: int, proof: list[Step]) -> list[list[Step]]:
    """Proof of every leaf of a subtree whose root has ``proof``."""
    if not visited:
        return [proof] * leaves
    proofs = {visited[-1][0]: proof}
    for (level, place), children in reversed(visited):
        above = proofs.pop((level, place))
        for i in range(len(children)):
            proofs[level - 1, place * CHILDREN + i] = [("".join(children[:i]), "".join(children[i + 1 :])), *above]
    return [proofs[0, i] for i in range(leaves)]


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows of each subtree; they follow each other, but may go on in the next batch."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, own in groupby(rows, key=lambda row: row[:2]):
        yield key, list(own)


def _rise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    roots = ((tree, block, -(-nodes[0][3] // SUBTREE), rising_sweep([n[4] for n in nodes], nodes[0][3])[0]) for (tree, block), nodes in _subtrees(batches))
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    while rows := list(islice(roots, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["tree", "place", "size", "digest"])


def _fall(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of a subtree brings its root's proof and the digest of the whole tree."""
    for (tree, _), ((*_, top, _, _, above), *nodes) in _subtrees(batches):
        _, visited = rising_sweep([n[4] for n in nodes], nodes[0][3])
        proofs = falling_sweep(visited, len(nodes), [(s["before"], s["after"]) for s in above])
        for start in range(0, len(nodes), BATCH_ROWS):
            own = proofs[start : start + BATCH_ROWS]
            _, _, places, _, digests, names, found, _ = zip(*nodes[start : start + BATCH_ROWS])
            steps = [step for proof in own for step in proof]
            siblings = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], fields=list(_SIBLINGS))
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in own])]).astype(np.int32)
            texts = [pa.array(c, pa.string()) for c in ([tree] * len(own), digests, names, found, [top] * len(own))]
            columns = [texts[0], pa.array(places), *texts[1:], pa.ListArray.from_arrays(pa.array(offsets), siblings)]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "place", "digest", "name", "found", "top", "proof"])


def _by_label(nodes: DataFrame) -> DataFrame:
    """Whole subtrees in one partition each, messages for their roots first."""
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _with_block(nodes: DataFrame) -> DataFrame:
    return nodes.select("tree", F.expr(f"place div {SUBTREE}").alias("block"), "place", "size", "digest", "name", "found")


def raise_digests(leaves: DataFrame) -> list[DataFrame]:
    """Nodes at the leaves of all subtrees, sweep by sweep, up to one root for each tree."""
    sweeps = [leaves]
    while True:
        roots = _by_label(_with_block(sweeps[-1])).mapInArrow(_rise, "tree string, place long, size long, digest string")
        sweeps.append(stored(roots.selectExpr("*", "string(null) name", "string(null) found"), "nodes"))
        if sweeps[-1].where("size > 1").isEmpty():
            return sweeps


def hand_down_proofs(sweeps: list[DataFrame], messages: DataFrame) -> DataFrame:
    """Leaves of ``sweeps`` with ``top``, the digest of their tree, and ``proof``.

    ``messages`` are the proofs of the trees' roots (``tree``, ``place`` 0, ``top``, ``proof``).
    """
    for nodes in reversed(sweeps[:-1]):
        sent = messages.selectExpr("tree", "place block", "bigint(null) place", "bigint(null) size", "top digest", "string(null) name", "string(null) found", "proof")
        both = sent.unionByName(_with_block(nodes).withColumn("proof", F.lit(None).cast(PROOF)))
        messages = _by_label(both).mapInArrow(_fall, f"tree string, place long, digest string, name string, found string, top string, proof {PROOF}")
        if nodes is not sweeps[0]:
            messages = stored(messages, "proofs")
    return messages


def dataset_manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    *,
    id_col: str = "doc_id",
    group_col: str = "source",
    found: dict[str, Column] | None = None,
) -> DataFrame:
    """Digest and proof of every row.

    ``columns`` go into a leaf, in this order.  ``found`` gives values of some of
    them as they were found at a later check.  Returns the id column, ``leaf``,
    ``found`` (the leaf made from the values found), ``subroot`` (digest of the
    row's group), ``root`` (digest of the dataset) and ``proof``.

    Leaves are ordered by id, nulls first, then by digest, groups by their
    bytes, null first.  Repeated rows are leaves of their own.  A null differs
    from an empty text.  An empty table has an empty manifest.  Other columns
    are ignored.
    """
    found = found or {}
    leaf = digest_of([docs[c] for c in columns])
    later = digest_of([found.get(c, docs[c]) for c in columns]) if found else leaf
    rows = docs.select(docs[group_col].cast("string").alias("tree"), docs[id_col].cast("long").alias("id"), leaf.alias("digest"), later.alias("found"))
    placed = numbered(stored(rows, "leaves"), "tree", "id", "digest")
    leaves = stored(placed.select("tree", "place", "size", "digest", F.col("id").cast("string").alias("name"), "found"), "leaves")
    trees = raise_digests(leaves)

    groups = trees[-1].select(F.lit("groups").alias("tree"), F.col("tree").alias("name"), "digest", "found")
    dataset = raise_digests(stored(numbered(groups, "tree", "name").select("tree", "place", "size", "digest", "name", "found"), "groups"))
    root = dataset[-1].select("tree", "place", F.col("digest").alias("top"), F.array().cast(PROOF).alias("proof"))
    above = stored(hand_down_proofs(dataset, root), "group-proofs")

    messages = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("top"), "proof")
    total = dataset[-1].select("digest").first()
    proofs = hand_down_proofs(trees, messages)
    return proofs.select(
        F.col("name").cast("long").alias(id_col), F.col("digest").alias("leaf"), "found",
        F.col("top").alias("subroot"), F.lit(total.digest if total else None).alias("root"), "proof",
    )


def check_manifest(manifest: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Fold every row found through its proof and compare the result with the root.

    Returns the id column, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all
    digests of the proof), ``folded_root`` and ``verified``.
    """
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    folded = F.aggregate("proof", F.col("found"), lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))
    checked = manifest.select(id_col, "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
