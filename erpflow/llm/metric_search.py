"""Exact top-k search by inner product in M-trees.

Vectors are dealt to trees of bounded size.  A tree is built from pages: a
leaf page holds vectors, an inner page holds the centres of its child pages
with their covering radii.  Every entry knows its distance from the centre of
its page.

For a query q and a vector x within distance r of a centre c, the inner
product is at most q.c + |q| r.  A search takes the page with the highest such
bound next and ends when it is below the k-th score found.  The distance of an
entry from its page's centre gives a first bound from q.c of the page alone,
so most inner products are never computed.

Queries go to every tree in blocks; the best k of each tree are merged.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpflow.llm.tables import stored

TREE_VECTORS = 20_000
PAGE_ENTRIES = 128
QUERY_BLOCK = 512
#: Quantised components beyond this would overflow 64-bit inner products.
LARGEST_COMPONENT = 1 << 24


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Pages of an M-tree, as arrays.

    Page ``p`` has the entries ``first[p]:first[p + 1]``.  An entry is a vector
    (``child`` is -1) or a child page; ``row`` is its vector or centre,
    ``radius`` covers all that lies below it, and ``to_parent`` is its distance
    from the page's centre.
    """
    entries: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []

    def add_page(rows: np.ndarray, centre: int) -> int:
        """Add the page of ``rows`` and all below it; returns its number."""
        page = len(entries)
        entries.append(None)
        to_centre = np.sqrt(((vectors[rows] - vectors[centre]) ** 2).sum(axis=1))
        if len(rows) <= PAGE_ENTRIES:
            entries[page] = (rows, np.full(len(rows), -1), np.zeros(len(rows)), to_centre)
            return page
        parts = int(min(PAGE_ENTRIES, -(-len(rows) * 2 // PAGE_ENTRIES)))
        centres = rows[np.linspace(0, len(rows) - 1, parts).astype(int)]
        norms = (vectors[centres] ** 2).sum(axis=1)
        nearest = (norms - 2 * vectors[rows] @ vectors[centres].T).argmin(axis=1)
        if (np.bincount(nearest, minlength=parts) == len(rows)).any():  # equal vectors can't be told apart
            nearest = np.arange(len(rows)) % parts
        chosen, children, radii, distances = [], [], [], []
        for part in np.unique(nearest):
            own = rows[nearest == part]
            chosen.append(centres[part])
            radii.append(np.sqrt(((vectors[own] - vectors[centres[part]]) ** 2).sum(axis=1).max()))
            distances.append(np.sqrt(((vectors[centres[part]] - vectors[centre]) ** 2).sum()))
            children.append(add_page(own, centres[part]))
        entries[page] = (np.array(chosen), np.array(children), np.array(radii), np.array(distances))
        return page

    root = np.arange(len(ids))
    add_page(root, 0)
    first = np.concatenate([[0], np.cumsum([len(e[0]) for e in entries])])
    row, child, radius, to_parent = (np.concatenate([e[i] for e in entries]) for i in range(4))
    return {"ids": ids, "vectors": vectors.astype(np.int64), "first": first, "row": row, "child": child, "radius": radius, "to_parent": to_parent}


def search(tree: dict[str, np.ndarray], query: np.ndarray, query_id: int, k: int) -> list[tuple[int, int]]:
    """The ``k`` best (score, -id) of one tree, best first, without ``query_id``."""
    vectors, first, row, child = tree["vectors"], tree["first"], tree["row"], tree["child"]
    length = float(np.sqrt((query.astype(np.float64) ** 2).sum())) * (1 + 1e-9)
    best: list[tuple[int, int]] = []
    pages = [(-np.inf, 0, float(query @ vectors[0]))]
    while pages:
        bound, page, centre_score = heapq.heappop(pages)
        enough = best[0][0] if len(best) == k else -np.inf
        if -bound < enough:
            break
        own = slice(first[page], first[page + 1])
        reach = tree["radius"][own]
        # Rounding of the stored distances must not hide an equal score.
        promising = np.flatnonzero(centre_score + length * (tree["to_parent"][own] + reach) + 1e-3 >= enough)
        rows = row[own][promising]
        scores = vectors[rows] @ query
        if child[first[page]] >= 0:
            bounds = scores + length * reach[promising] + 1e-3
            for i in np.flatnonzero(bounds >= enough):
                heapq.heappush(pages, (-float(bounds[i]), int(child[own][promising[i]]), float(scores[i])))
            continue
        ids = tree["ids"][rows]
        for i in np.lexsort((ids, -scores)):
            found = (int(scores[i]), -int(ids[i]))
            if len(best) == k and found <= best[0]:
                break
            if ids[i] != query_id:
                heapq.heappushpop(best, found) if len(best) == k else heapq.heappush(best, found)
    return sorted(best, reverse=True)


def _tree_pages(rows: pd.DataFrame) -> pd.DataFrame:
    buffer = io.BytesIO()
    np.savez(buffer, **build_tree(rows.id.to_numpy(), np.stack(rows.vector.to_numpy()).astype(np.float64)))
    return pd.DataFrame({"size": rows["size"].iloc[:1], "tree": rows.tree.iloc[:1], "pages": [buffer.getvalue()]})


def _query_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    buffer = io.BytesIO()
    np.savez(buffer, ids=rows.id.to_numpy(), vectors=np.stack(rows.vector.to_numpy()).astype(np.int64))
    return pd.DataFrame({"size": rows["size"].iloc[:1], "queries": [buffer.getvalue()]})


def _searched(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pages, queries in zip(batch.column("pages"), batch.column("queries")):
                tree, asked = (dict(np.load(io.BytesIO(x.as_py()))) for x in (pages, queries))
                found = [(int(i), -m, s) for i, q in zip(asked["ids"], asked["vectors"]) for s, m in search(tree, q, int(i), k)]
                columns = np.array(found, dtype=np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([pa.array(columns[:, c].copy()) for c in range(3)], ["query_id", "vec_id", "score"])

    return run


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(``id``, ``vector``, ``size``): components x as floor(scale * x), in long.

    Leaves out vectors that are null or hold a null, a non-finite component or
    one beyond ``LARGEST_COMPONENT``, and rows without id.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST_COMPONENT))
    rows = vectors.where(F.col(id_col).isNotNull() & F.coalesce(sound, F.lit(False)))
    return rows.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), F.size(vector_col).alias("size")).where("size > 0")


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, *, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Components are quantised to floor(``scale`` * x); scores are exact.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores go to the smaller id.  A vector isn't compared with itself (its id)
    nor with vectors of another length.  See ``quantised`` for the vectors that
    take no part; of rows that repeat an id, the smallest vector counts.
    """
    unique = quantised(vectors, id_col, vector_col, scale).groupBy("id", "size").agg(F.min("vector").alias("vector"))
    rows = stored(unique, "vectors")
    asked = quantised(queries, id_col, vector_col, scale).groupBy("id", "size").agg(F.min("vector").alias("vector"))
    counts = rows.groupBy("size").agg(F.ceil(F.count("*") / TREE_VECTORS).alias("trees"))
    dealt = rows.join(F.broadcast(counts), "size").select("id", "vector", "size", F.pmod(F.xxhash64("id"), F.col("trees")).alias("tree"))
    trees = stored(dealt.groupBy("size", "tree").applyInPandas(_tree_pages, "size int, tree long, pages binary"), "trees")

    asked = stored(asked, "queries")
    blocks = asked.groupBy("size").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks")).join(counts, "size")
    grouped = asked.join(F.broadcast(blocks), "size").withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")))
    packed = grouped.groupBy("size", "trees", "block").applyInPandas(lambda g: _query_blocks(g).assign(trees=g.trees.iloc[0]), "size int, queries binary, trees long")
    sent = packed.select("size", "queries", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"))
    pairs = sent.join(trees, ["size", "tree"]).select("pages", "queries").repartition(F.xxhash64("queries", "pages"))
    found = pairs.mapInArrow(_searched(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding among all others."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
