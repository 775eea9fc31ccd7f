"""Benchmark passages in documents, also when they were paraphrased.

1. The telling words of a benchmark are those in few of its items; an item
   that has hardly any adds its least common ones.  Items with the same text
   count once.  One pass over all texts lists where these words occur.
2. A distributed randomised SVD of the TF-IDF matrix of all passages (64 words
   each) gives a latent space: every task multiplies its passages with a random
   matrix and back, and the sum of these products determines the space.
3. Windows of 64 words that move on by 16 are compared with the items by
   cosine in that space.
4. A candidate counts if the longest common subsequence of words covers most of
   the item.  If it covers only two thirds, the item's last sentence, which
   holds its answer, must be there too.

Items longer than 48 words are looked up in parts of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.tables import stored
from erpflow.llm.words import UNPUNCTUATED, TextBlock, blocks

STEP = 16
WINDOW_STEPS = 4
PART_WORDS = 48
#: Words in more than this share of a benchmark's items tell nothing.
COMMON_SHARE = 0.05
#: An item, or part of one, with fewer telling words adds its least common ones.
FEWEST_TERMS = 4
RANK = 256
MIN_COSINE = 0.45
#: Share of an item's words, in order, that make a copy; or a paraphrase, together with its answer.
COPY_SHARE = 0.8
PARAPHRASE_SHARE = 0.65
ANSWER_SHARE = 0.5


@dataclass
class Part:
    """Up to 48 words of a benchmark item, and those of them in its last sentence."""

    item: int
    words: np.ndarray
    answer: np.ndarray


@dataclass
class LatentSpace:
    terms: np.ndarray
    weights: np.ndarray
    axes: np.ndarray


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each element of ``a``."""
    where: dict[int, int] = {}
    for i, value in enumerate(a.tolist()):
        where[value] = where.get(value, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for value in b.tolist():
        match = row & where.get(value, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def benchmark_parts(items: list[tuple[int, str]]) -> list[Part]:
    parts = []
    for item, text in items:
        sentences = [s for s in text.replace("!", ".").replace("?", ".").replace("\n", ".").split(".") if s.strip()]
        words = next(blocks(pa.array([text]), UNPUNCTUATED)).hash
        last = len(next(blocks(pa.array(sentences[-1:] or [""]), UNPUNCTUATED)).hash)
        pieces = np.array_split(np.arange(len(words)), max(1, -(-len(words) // PART_WORDS)))
        parts += [Part(item, words[p], words[p[p >= len(words) - last]]) for p in pieces if len(p)]
    return parts


def telling_terms(parts: list[Part]) -> np.ndarray:
    """Words in at most a twentieth of the items, or in one, and the least common
    words of parts with few of these; sorted hashes."""
    owners = pd.DataFrame({"item": [p.item for p in parts for _ in p.words], "word": [w for p in parts for w in p.words.tolist()]}).drop_duplicates()
    shares = owners.groupby("word").size()
    limit = max(1, COMMON_SHARE * owners.item.nunique())
    words, counts = shares.index.to_numpy(dtype=np.uint64), shares.to_numpy()
    chosen = counts <= limit
    for part in parts:
        own = np.searchsorted(words, np.unique(part.words))
        if (counts[own] <= limit).sum() < FEWEST_TERMS:
            chosen[own[np.argsort(counts[own], kind="stable")[:FEWEST_TERMS]]] = True
    return words[chosen]


def _known(block: TextBlock, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the block's words that are terms, and which."""
    # Few words share their last bits with a term: only these are looked up.
    low = np.zeros(1 << 16, dtype=bool)
    low[terms & np.uint64(0xFFFF)] = True
    words = np.flatnonzero(low[block.hash & np.uint64(0xFFFF)])
    at = np.minimum(np.searchsorted(terms, block.hash[words]), len(terms) - 1)
    found = terms[at] == block.hash[words]
    return words[found], at[found]


def _steps(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each row's steps of 16 words, and the step of every word."""
    counts = np.diff(block.bounds)
    bounds = np.concatenate([[0], np.cumsum(-(-counts // STEP))])
    position = np.arange(len(block.hash)) - np.repeat(block.bounds[:-1], counts)
    return bounds, np.repeat(bounds[:-1], counts) + position // STEP


def _row_sums(matrix: np.ndarray, rows: np.ndarray, weights: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    """Weighted sums of the ``rows`` of ``matrix`` for each of ``size`` sorted groups.

    Adds the first row of every group, then the second of every group that has
    one, and so on, since numpy is slow at sums of many short runs.
    """
    out = np.zeros((size, matrix.shape[1]), np.float32)
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    place = np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups))))
    order = np.argsort(place, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(place))])
    for begin, end in zip(bounds[:-1], bounds[1:]):
        own = order[begin:end]
        out[groups[own]] += matrix[rows[own]] * weights[own, None]
    return out


def _occurrences(terms: np.ndarray):
    """(number of passages, terms of each passage with one) of each block of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), UNPUNCTUATED):
                counts = np.diff(block.bounds)
                size = STEP * WINDOW_STEPS
                first = np.concatenate([[0], np.cumsum(-(-counts // size))])
                words, at = _known(block, terms)
                row = np.searchsorted(block.bounds, words, "right") - 1
                passage = first[row] + (words - block.bounds[row]) // size
                starts = np.flatnonzero(np.diff(passage, prepend=-1))
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(at)).astype(np.int32)), pa.array(at.astype(np.int32)))
                passages = np.zeros(len(starts), np.int64)
                if len(starts):
                    passages[0] = first[-1]
                yield pa.RecordBatch.from_arrays([pa.array(passages), lists], ["passages", "terms"])

    return run


def _products(weights: np.ndarray, probes: np.ndarray, rows_each: int):
    """Slices of (A'A) times ``probes`` for the TF-IDF passages A of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(probes.shape, np.float32)
        for batch in batches:
            column = batch.column("terms")
            at = column.flatten().to_numpy()
            sizes = np.diff(np.asarray(column.offsets))
            for begin in range(0, len(sizes), 4096):
                own = sizes[begin : begin + 4096]
                start = int(sizes[:begin].sum())
                terms = at[start : start + int(own.sum())]
                if not len(terms):
                    continue
                passage = np.repeat(np.arange(len(own)), own)
                latent = _row_sums(probes, terms, weights[terms], passage, len(own))
                order = np.argsort(terms, kind="stable")
                total += _row_sums(latent, passage[order], weights[terms[order]], terms[order], len(total))
        slices = [total[i : i + rows_each].tobytes() for i in range(0, len(total), rows_each)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(slices))), pa.array(slices, pa.binary())], ["slice", "data"])

    return run


def _summed(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(d, np.float32).astype(np.float64) for d in rows.data)
    return pd.DataFrame({"slice": rows["slice"].iloc[:1], "data": [total.astype(np.float32).tobytes()]})


def latent_space(texts: DataFrame, parts: list[Part], *, rank: int = RANK) -> LatentSpace | None:
    """Principal axes of all passages and items over the telling terms."""
    terms = telling_terms(parts)
    if not len(terms):
        return None
    found = stored(texts.mapInArrow(_occurrences(terms), "passages long, terms array<int>"), "passages")
    counts = found.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count().toPandas()
    passages = found.agg(F.sum("passages")).first()[0] or 0
    frequency = np.zeros(len(terms))
    frequency[counts.term.to_numpy(np.int64)] = counts["count"].to_numpy()
    weights = np.log((passages + 2) / (frequency + 1)).astype(np.float32)

    width = min(len(terms), rank + 16)
    probes = np.linalg.qr(np.random.Generator(np.random.PCG64(3)).standard_normal((len(terms), width)))[0].astype(np.float32)
    rows_each = 256
    products = found.mapInArrow(_products(weights, probes, rows_each), "slice long, data binary")
    some = products.withColumn("task", F.spark_partition_id() % 64).groupBy("slice", "task").applyInPandas(_summed, "slice long, data binary")
    slices = some.groupBy("slice").applyInPandas(_summed, "slice long, data binary").toPandas().sort_values("slice")
    product = np.concatenate([np.zeros(0, np.float32), *(np.frombuffer(d, np.float32) for d in slices.data)]).astype(np.float64)
    product = product.reshape(-1, width) if len(product) else np.zeros((len(terms), width))

    # The items count as much as the passages, so that none of them is lost from the space.
    items = np.zeros((len(parts), len(terms)))
    for i, part in enumerate(parts):
        at = np.searchsorted(terms, part.words[np.isin(part.words, terms)])
        np.add.at(items[i], at, weights[at])
    own = items.T @ (items @ probes)
    product = own + product * np.linalg.norm(own) / max(np.linalg.norm(product), 1e-9)
    shift = 1e-6 * np.linalg.norm(product)
    shifted = product + shift * probes
    middle = probes.T @ shifted
    values, vectors = np.linalg.eigh((middle + middle.T) / 2)
    half = shifted @ (vectors / np.sqrt(np.maximum(values, shift)))
    axes = np.linalg.svd(half, full_matrices=False)[0][:, :rank]
    return LatentSpace(terms, weights, np.ascontiguousarray(axes, dtype=np.float32))


def _directions(space: LatentSpace, parts: list[Part]) -> np.ndarray:
    out = np.zeros((len(parts), space.axes.shape[1]), np.float32)
    for i, part in enumerate(parts):
        at = np.searchsorted(space.terms, part.words[np.isin(part.words, space.terms)])
        out[i] = (space.axes[at] * space.weights[at, None]).sum(axis=0)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _leaks_of_block(block: TextBlock, space: LatentSpace, parts: list[Part], directions: np.ndarray) -> dict[tuple[int, int], float]:
    """Highest covered share of each (row, item) that the block's texts contain."""
    words, at = _known(block, space.terms)
    bounds, step_of = _steps(block)
    steps = int(bounds[-1])
    if not len(words):
        return {}
    latent = _row_sums(space.axes, at, space.weights[at], step_of[words], steps + WINDOW_STEPS)
    mass = np.bincount(step_of[words], space.weights[at], steps)
    row_of = np.repeat(np.arange(len(block)), np.diff(bounds))
    last = bounds[row_of + 1]
    reach = np.minimum(np.arange(steps) + WINDOW_STEPS, last)
    sums = np.concatenate([[0], np.cumsum(mass)])
    windows = np.flatnonzero(sums[reach] > sums[:steps])
    # Sums of 2 steps, then of 4: no step of the next row counts.
    width = 1
    while width < WINDOW_STEPS:
        latent[:steps][np.arange(steps) + width < last] += latent[width : steps + width][np.arange(steps) + width < last]
        width *= 2
    out: dict[tuple[int, int], float] = {}
    for begin in range(0, len(windows), 8192):
        own = windows[begin : begin + 8192]
        vectors = latent[own]
        needed = MIN_COSINE * np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)
        close = np.flatnonzero(vectors @ directions.T >= needed[:, None])
        for w, p in zip(*np.divmod(close, len(parts))):
            row, part = int(row_of[own[w]]), parts[p]
            if out.get((row, part.item), 0) >= COPY_SHARE:
                continue
            start = block.bounds[row] + max(0, own[w] - bounds[row] - 1) * STEP
            stop = min(block.bounds[row + 1], start + (WINDOW_STEPS + 2) * STEP)
            text = block.hash[start:stop]
            share = common_subsequence(part.words, text) / len(part.words)
            if share >= COPY_SHARE or (
                share >= PARAPHRASE_SHARE and (not len(part.answer) or common_subsequence(part.answer, text) >= ANSWER_SHARE * len(part.answer))
            ):
                out[row, part.item] = max(share, out.get((row, part.item), 0))
    return out


def _leaks(space: LatentSpace, parts: list[Part], ids: list[list[int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = _directions(space, parts)
        for batch in batches:
            rows, items, shares = [], [], []
            for block in blocks(batch.column("text"), UNPUNCTUATED):
                for (row, item), share in _leaks_of_block(block, space, parts, directions).items():
                    rows += [block.first + row] * len(ids[item])
                    items += ids[item]
                    shares += [share] * len(ids[item])
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(shares, pa.float64())], ["id", "item_id", "share"])

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that contain benchmark items.

    Returns one row for each document and item found: the id column,
    ``item_id``, and ``share`` of the item's words that the document has in
    order.  ``benchmark`` comes to every task and must fit in its memory.

    Null and empty texts contain nothing.  Items with the same text are all
    reported.  A document without id is reported with a null one; repeated
    rows are reported each.  Other columns are ignored.
    """
    ids_of: dict[str, list[int]] = {}
    for item, text in benchmark.where(F.col(item_text_col).isNotNull() & F.col(item_col).isNotNull()).select(item_col, item_text_col).distinct().collect():
        ids_of.setdefault(text, []).append(item)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = benchmark_parts(list(enumerate(ids_of)))
    space = latent_space(texts.select("text"), parts) if parts else None
    if space is None:
        found = texts.where("false").select("id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("share"))
    else:
        found = texts.mapInArrow(_leaks(space, parts, list(ids_of.values())), "id long, item_id long, share double")
    return found.withColumnRenamed("id", id_col)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents that contain an item of the benchmark."""
    docs, benchmark = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_leaks(docs, benchmark)
