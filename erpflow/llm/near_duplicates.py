"""Groups of near-duplicate documents.

Documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; groups are the connected components.

1. One pass over the texts gives each document the size and signature of its
   shingle set, a HyperMinHash sketch, and one key for each band of sketch
   registers.  Documents with equal sets form a class, which only its smallest
   id represents from here on.  A parity mark notes which of 1,024 shares of all
   shingles hold an odd number of the document's own.
2. In every bucket of documents with an equal band, each one is paired with
   one pivot: the member that shares most of its bands with many others.  In a
   large group of edited copies that is the text closest to the original, so
   one round links most of the group.
3. A pair is dropped if the similarity estimated from the registers is far
   below the threshold; all others are decided on their full shingle sets.
4. A pivot has then met its whole bucket and leaves it.  Buckets that still
   hold several groups get new pivots from outside their largest group, more
   of them in every round, until each one holds a single group or none of its
   pairs is left.  Members of the same group are never paired, so the result is
   that of all pairs in all buckets.

The marks keep these later rounds small.  Two sets differ in at least as many
shingles as their marks do in bits, and sets that reach the threshold differ in
few.  A pair whose marks differ in more bits can't be linked and is never made,
which leaves few pairs even among thousands of copies just too different to link.

A pair at the threshold shares no band with a probability of 4 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm import sketches
from erpflow.llm.tables import connected_components, stored
from erpflow.llm.words import blocks, mix, shingles

BANDS = 32
BAND_ROWS = 8
#: Standard deviations by which an estimate may stay below the threshold.
ESTIMATE_MARGIN = 4.5
#: Pivots of a bucket in the second round, and the factor by which they grow from then on.
MORE_PIVOTS = 64
#: Members of a bucket that one task compares with its pivots.
PART_MEMBERS = 4096
#: 64-bit words of a parity mark.
MARK_WORDS = 16


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle hashes of each text."""
    for block in blocks(texts):
        hashes, bounds = shingles(block, words)
        for i in range(len(block)):
            yield np.unique(hashes[bounds[i] : bounds[i + 1]])


def parity_mark(shingle_set: np.ndarray) -> np.ndarray:
    """Bit ``b`` tells whether the set holds an odd number of hashes that end in ``b``."""
    ends = (shingle_set & np.uint64(64 * MARK_WORDS - 1)).astype(np.int64)
    odd = np.bincount(ends, minlength=64 * MARK_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketch_batches(words: int, bands: int, rows: int):
    columns = sketches.band_columns(bands, rows)
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signatures, registers, keys, marks = [], [], [], [], []
            for own in shingle_sets(batch.column(1), words):
                sizes.append(len(own))
                signatures.append((own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)))
                marks.append(parity_mark(own))
                if len(own):
                    sketch = sketches.sketch(own)
                    registers.append(sketch.tobytes())
                    keys.append(mix((sketch[columns].astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64)))
                else:
                    registers.append(None)
                    keys.append(np.zeros(0, np.uint64))
            signature = np.array(signatures, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(signature[:, 0].copy()),
                    pa.array(signature[:, 1].copy()),
                    pa.array(registers, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                    pa.array(marks, pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "sig_a", "sig_b", "registers", "bands", "mark"],
            )

    return run


def _likely_pairs(percent: int):
    """Pairs whose registers don't rule out that they reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_a, size_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            regs = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, sketches.BUCKETS) for c in ("regs_a", "regs_b")]
            spread = ESTIMATE_MARGIN * np.sqrt(percent / 100 * (1 - percent / 100) / np.minimum(sketches.BUCKETS, np.minimum(size_a, size_b)))
            likely = pa.array(sketches.jaccard_estimate(*regs, size_a, size_b) >= percent / 100 - spread)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(likely) for c in ("a", "b")], ["a", "b"])

    return run


def _similar_pairs(words: int, percent: int):
    """Pairs whose full shingle sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[int | None, np.ndarray] = (None, np.zeros(0, np.uint64))
        for batch in batches:
            linked = []
            for i, member in enumerate(shingle_sets(batch.column("text_a"), words)):
                pivot = batch.column("b")[i].as_py()
                if last[0] != pivot:
                    last = (pivot, next(shingle_sets(batch.column("text_b").slice(i, 1), words)))
                common = len(np.intersect1d(member, last[1], assume_unique=True))
                linked.append(100 * common >= percent * (len(member) + len(last[1]) - common))
            chosen = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(chosen) for c in ("a", "b")], ["a", "b"])

    return run


def shared_buckets(members: DataFrame) -> DataFrame:
    """(``band``, ``parts``, ``id``, ``n_shingles``, ``component``, ``pivot``): members of all
    buckets with several documents, each a group of its own, and one pivot each."""
    keys = members.select("id", "n_shingles", F.explode("bands").alias("band"))
    crowded = keys.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(keys.join(crowded, "band"), "shared-bands")
    central = shared.groupBy("id").agg(F.sum(F.round(F.log2("size") * 1000).cast("long")).alias("central"))
    ranked = stored(shared.join(central, "id"), "ranked-bands")
    first = ranked.groupBy("band").agg((-F.max(F.struct("central", (-F.col("id")).alias("minus_id")))["minus_id"]).alias("first"))
    pivot = (F.col("id") == F.col("first")).alias("pivot")
    return ranked.join(stored(first, "pivots"), "band").select("band", _parts("size"), "id", "n_shingles", F.col("id").alias("component"), pivot)


def _parts(size: str) -> Column:
    return F.ceil(F.col(size) / PART_MEMBERS).alias("parts")


def open_buckets(buckets: DataFrame, groups: DataFrame, marks: DataFrame, pivots: int) -> DataFrame:
    """What is left of ``buckets`` without their pivots, where it is of several groups.

    About ``pivots`` members outside a bucket's largest group are its new
    pivots, or all of them if there are no more than that.  Each member gets
    the words of its parity mark as columns.
    """
    rest = buckets.where(~F.col("pivot")).join(groups.select(F.col("node").alias("id"), F.col("component").alias("found")), "id", "left")
    rest = stored(rest.select("band", "id", "n_shingles", F.coalesce("found", "id").alias("component")), "rest")
    sizes = rest.groupBy("band", "component").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("band").agg(F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("size")).where("largest.size < size")
    mixed = mixed.select("band", _parts("size"), F.col("largest.component").alias("largest"), (F.col("size") - F.col("largest.size")).alias("others"))
    chosen = (F.col("component") != F.col("largest")) & (F.pmod(F.xxhash64("id", "band"), F.col("others")) < pivots)
    found = rest.join(mixed, "band").select("band", "parts", "id", "n_shingles", "component", chosen.alias("pivot"))
    return found.join(marks, "id")


def candidate_pairs(buckets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``: member, ``b``: pivot) of different groups in a common bucket.

    Where the buckets carry parity marks, pairs that these rule out are left
    out.  The members of a large bucket are dealt to several parts, each of
    which meets all pivots.
    """
    marks = [c for c in buckets.columns if c.startswith("mark_")]
    pivots = buckets.where("pivot").select(
        "band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("id").alias("b"),
        F.col("n_shingles").alias("n_b"), F.col("component").alias("group_b"), *[F.col(c).alias(f"{c}_b") for c in marks],
    )
    members = buckets.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    fits = F.least("n_shingles", "n_b") * 100 >= F.greatest("n_shingles", "n_b") * percent
    once = ~F.col("pivot") | (F.col("id") > F.col("b"))
    near = F.lit(True)
    if marks:
        differing = reduce(add, [F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_b"))) for c in marks])
        near = differing * (100 + percent) <= (F.col("n_shingles") + F.col("n_b")) * (100 - percent)
    pairs = members.join(stored(pivots, "pivots"), ["band", "part"]).where(fits & once & (F.col("component") != F.col("group_b")) & near)
    return pairs.select(F.col("id").alias("a"), "b").distinct()


def linked_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` that reach the threshold on the full shingle sets of their ``texts``."""
    paired = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired")
    needed = stored(texts.join(paired, "id", "left_semi").dropDuplicates(), "paired-texts")
    text_a, text_b = (needed.toDF(x, f"text_{x}") for x in "ab")
    return pairs.join(text_a, "a").join(text_b, "b").mapInArrow(_similar_pairs(words, percent), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Near-duplicate group of every row of ``docs``.

    ``percent`` is the Jaccard similarity, in hundredths, from which two
    documents are linked.  Returns the id column, ``n_shingles`` (size of the
    set), ``component_id`` (smallest id of the group) and ``kept`` (whether the
    row is that one).

    A null, empty or blank text has no shingles and stays alone.  Rows that
    repeat an id count as one document; a row without id stays alone, with a
    null ``component_id``.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_shingles long, sig_a long, sig_b long, registers binary, bands array<long>, mark array<long>"
    sketches_of_rows = texts.mapInArrow(_sketch_batches(words, BANDS, BAND_ROWS), schema)
    sets = stored(sketches_of_rows.withColumn("row", F.monotonically_increasing_id()), "sketches")
    filled = sets.where("n_shingles > 0 and id is not null")
    lowest = filled.groupBy("sig_a", "sig_b").agg(F.min(F.struct("id", "row")).alias("lowest"))
    classes = stored(lowest.select("sig_a", "sig_b", F.col("lowest.id").alias("first"), "lowest.row"), "classes")
    members = filled.join(classes.select("row"), "row", "left_semi")

    sketched = members.select("id", "n_shingles", "registers")
    a, b = (sketched.toDF(x, f"n_{x}", f"regs_{x}") for x in "ab")
    marks = members.select("id", *[F.col("mark")[i].alias(f"mark_{i}") for i in range(MARK_WORDS)])
    groups = None
    buckets, pivots = stored(shared_buckets(members), "buckets"), MORE_PIVOTS
    while groups is None or not buckets.isEmpty():
        pairs = stored(candidate_pairs(buckets, percent), "pairs")
        likely = stored(pairs.join(a, "a").join(b, "b").mapInArrow(_likely_pairs(percent), "a long, b long"), "likely-pairs")
        links = stored(linked_pairs(likely, texts, words, percent), "similar-pairs")
        if groups is None:
            groups = stored(connected_components(links), "groups")
        elif not links.isEmpty():
            groups = stored(connected_components(links.union(groups)), "groups")
        buckets = stored(open_buckets(buckets, groups, marks, pivots), "buckets")
        pivots *= MORE_PIVOTS

    result = (
        sets.select("id", "n_shingles", "sig_a", "sig_b")
        .join(classes.drop("row"), ["sig_a", "sig_b"], "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("component", "first")).otherwise(F.col("id")))
    )
    return result.select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, linked from a similarity of 0.85."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), percent=85)
