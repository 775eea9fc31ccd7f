"""Merkle manifests against trees built one level at a time."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from erpflow.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, place string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """Root, and for each leaf its run and place in it on every level."""
    paths = [[] for _ in leaves]
    below = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 16, len(leaves))) for i in range(0, len(leaves), 16)]
        for run in runs:
            for k, node in enumerate(run):
                for i in below[node]:
                    paths[i].append(([leaves[n] for n in run], k))
        below = [[i for n in run for i in below[n]] for run in runs]
        leaves = [sha("".join(leaves[n] for n in run)) for run in runs]
    return leaves[0], paths


def fold(digest: str, path) -> str:
    for run, k in path:
        digest = sha("".join([*run[:k], digest, *run[k + 1 :]]))
    return digest


def expected(rows, found) -> dict:
    """``rows``: (id, text, lang, source, n_chars); ``found``: id -> text found later."""
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[3] == source), key=lambda r: r[0])
        trees[source] = (own, *tree([leaf(r[0], r[3], r[2], r[4], r[1]) for r in own]))
    root, above = tree([trees[s][1] for s in sources])
    out = {}
    for source, upper in zip(sources, above):
        own, subroot, paths = trees[source]
        for r, path in zip(own, paths):
            path = path + upper
            proof = sha("".join(d for run, k in path for i, d in enumerate(run) if i != k))
            folded = fold(leaf(r[0], r[3], r[2], r[4], found.get(r[0], r[1])), path)
            out[r[0]] = (leaf(r[0], r[3], r[2], r[4], r[1]), subroot, root, proof, folded, folded == root)
    return out


def checked(spark, rows, **options) -> list:
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOCS)
    return manifest.check_manifest(manifest.dataset_manifest(docs, **options)).collect()


def test_manifest_matches_plain_trees(spark, monkeypatch):
    sizes = {"b": 300, "a": 17, None: 16, "": 1, "é": 2, **{f"s{i:02d}": 1 for i in range(14)}}
    rows = [(i, f"Text {i} À", "en" if i % 3 else None, s, None if i % 7 == 0 else i) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows[5], rows[6], rows[7] = (5, None, "en", "b", 0), (6, "", "en", "b", 0), (7, "Long " * 300_000, "en", "b", 1)
    found = {r[0]: r[1].lower().replace("à", "À") for r in rows if r[1] is not None and r[0] % 5 == 0}
    lower = {"text": F.when(F.col("doc_id") % 5 == 0, F.translate("text", "TL", "tl")).otherwise(F.col("text"))}
    got = {r.doc_id: tuple(r)[1:] for r in checked(spark, rows, found=lower)}
    assert got == expected(rows, found)
    assert {k for k, r in got.items() if not r[-1]} == {k for k in found if k != 5}


def test_trees_higher_than_a_subtree():
    """A last subtree with a single leaf rises as high as the others."""
    for size in (1, 2, 16, 17, 4096, 4097, 2 * 4096 + 17):
        digests = [sha(str(i)) for i in range(size)]
        root, paths = tree(digests)
        nodes, sweeps = digests, []
        total = size
        while True:
            cut = [nodes[i : i + manifest.SUBTREE] for i in range(0, len(nodes), manifest.SUBTREE)]
            sweeps.append([manifest.rising_sweep(part, total) for part in cut])
            nodes, total = [r for r, _ in sweeps[-1]], -(-total // manifest.SUBTREE)
            if total == 1:
                break
        assert nodes == [root]
        proofs = [[]]
        for sweep in reversed(sweeps):
            leaves = [max(1, sum(len(c) for (level, _), c in visited if level == 1)) for _, visited in sweep]
            proofs = [p for (_, visited), n, above in zip(sweep, leaves, proofs) for p in manifest.falling_sweep(visited, n, above)]
        assert proofs == [[("".join(run[:k]), "".join(run[k + 1 :])) for run, k in path] for path in paths]


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "same", "en", "a", 4)] * 20 + [(None, None, None, None, None)]
    got = checked(spark, rows)
    assert len(got) == 21 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert checked(spark, []) == []
