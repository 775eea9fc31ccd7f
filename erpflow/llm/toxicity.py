"""Severity of toxic language by ordinal regression on words.

A cumulative-link model has one weight for each word and one threshold for
each grade above the lowest: the probability that a text reaches grade g is
the logistic function of (sum of its words' weights - threshold g).  All
thresholds share the weights.  The expected severity is the sum of these
probabilities.

Features are the words that set toxic labelled texts apart from the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.words import UNPUNCTUATED, blocks

#: Labelled texts that the model is fitted on, about.
TRAINING_DOCS = 20_000
FEATURES = 4096
#: Grades of toxic texts, from mild to severe.
TOXIC_GRADES = 3
#: Probability of any toxic grade from which a text is called toxic.
TOXIC_FROM = 0.3


@dataclass
class SeverityModel:
    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """Probabilities of reaching each grade above the lowest."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def _distinct_words(texts: pa.Array) -> Iterator[np.ndarray]:
    for block in blocks(texts, UNPUNCTUATED):
        for i in range(len(block)):
            yield np.unique(block.hash[block.bounds[i] : block.bounds[i + 1]])


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [w.view(np.int64) for w in _distinct_words(batch.column("text"))]
        offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int32)
        flat = pa.array(np.concatenate([np.zeros(0, np.int64), *words]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("toxic"), pa.ListArray.from_arrays(pa.array(offsets), flat)], ["id", "toxic", "words"])


def fit_ordinal(rows: np.ndarray, features: np.ndarray, grades: np.ndarray, n_features: int, *, penalty: float = 3e-5, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds of a cumulative-link model.

    ``features`` of text ``rows`` are present, all others absent; grades count
    from 0.  Fitted by gradient descent with adaptive steps.
    """
    levels = int(grades.max())
    n = len(grades)
    reached = np.array([(grades >= g).mean() for g in range(1, levels + 1)]).clip(1e-4, 1 - 1e-4)
    start = -np.log(reached / (1 - reached))
    # The first threshold, then logs of the gaps between thresholds, so that they stay in order.
    values = np.concatenate([np.zeros(n_features), start[:1], np.log(np.maximum(np.diff(start), 0.05))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, cuts = values[:n_features], values[n_features:]
        thresholds = np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))
        scores = np.bincount(rows, weights[features], n)
        reach = 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -50, 50)))
        bounds = np.hstack([np.ones((n, 1)), reach, np.zeros((n, 1))])
        slope = np.hstack([np.zeros((n, 1)), reach * (1 - reach), np.zeros((n, 1))])
        at = np.arange(n)
        chance = np.maximum(bounds[at, grades] - bounds[at, grades + 1], 1e-12)
        upper, lower = slope[at, grades] / chance, slope[at, grades + 1] / chance
        by_threshold = np.bincount(grades, upper, levels + 2)[1 : levels + 1] - np.bincount(grades + 1, lower, levels + 2)[1 : levels + 1]
        gaps = np.cumsum(by_threshold[::-1])[::-1]
        gaps[1:] *= np.exp(cuts[1:])
        slopes = np.concatenate([-np.bincount(features, (upper - lower)[rows], n_features) / n + penalty * weights, gaps / n])
        mean = 0.9 * mean + 0.1 * slopes
        square = 0.999 * square + 0.001 * slopes**2
        values = values - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    cuts = values[n_features:]
    return values[:n_features], np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))


def labelled_sample(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", training_docs: int = TRAINING_DOCS) -> DataFrame:
    """(``id``, ``text``, ``toxic``) of about ``training_docs`` labelled rows of ``docs``.

    The sample is drawn from ``labels`` by a hash of the id, so it is small
    enough to go to every task and no text is shuffled.  Rows without label,
    id or text take no part.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), "toxic").distinct()
    share = min(1.0, training_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "id")


def train_severity(sample: DataFrame) -> SeverityModel | None:
    """Fit a model on ``sample(id, text, toxic)`` with ``toxic`` 0 or 1.

    Labels only say whether a text is toxic.  Grades of toxic texts follow from
    how many of the telling words each one holds: thirds of equal size.  None
    unless both labels occur.
    """
    sample = sample.where("toxic is not null and text is not null")
    words = sample.select("id", F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(_labelled_words, "id long, toxic int, words array<long>")
    kinds = {r[0]: r[1] for r in sample.groupBy(F.col("toxic").cast("int")).count().collect()}
    if not kinds.get(0) or not kinds.get(1):
        return None
    per_word = words.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").cast("double").alias("bad"), F.sum(1 - F.col("toxic")).cast("double").alias("good")
    )
    odds = F.log((F.col("bad") + 0.5) / (kinds[1] + 1.0)) - F.log((F.col("good") + 0.5) / (kinds[0] + 1.0))
    deviation = odds / F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    telling = per_word.select("word", deviation.alias("z")).orderBy(F.desc(F.abs("z")), "word").limit(FEATURES).toPandas()
    vocabulary = np.sort(telling.word.to_numpy().view(np.uint64))
    strong = np.sort(telling.word[telling.z > 4].to_numpy().view(np.uint64))

    features = words.mapInArrow(_selected(vocabulary), "toxic int, words array<int>").toPandas()
    sizes = features.words.str.len().to_numpy()
    rows = np.repeat(np.arange(len(features)), sizes)
    flat = np.concatenate([np.zeros(0, np.int64), *features.words]).astype(np.int64)
    toxic = features.toxic.to_numpy()
    hits = np.bincount(rows, np.isin(vocabulary[flat], strong), len(features))
    cuts = np.unique(np.quantile(hits[toxic == 1], np.arange(1, TOXIC_GRADES) / TOXIC_GRADES))
    grades = np.where(toxic == 1, 1 + np.digitize(hits, cuts, right=True), 0)
    _, grades = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_ordinal(rows, flat, grades, len(vocabulary))
    return SeverityModel(vocabulary, weights, thresholds)


def _selected(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("words").flatten().to_numpy().view(np.uint64)
            at = np.minimum(np.searchsorted(vocabulary, flat), len(vocabulary) - 1)
            known = vocabulary[at] == flat
            offsets = np.concatenate([[0], np.cumsum(known)])[np.asarray(batch.column("words").offsets) - batch.column("words").offsets[0].as_py()]
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(at[known].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), lists], ["toxic", "words"])

    return run


def _scored(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: SeverityModel | None = sent.value if sent is not None else None
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            severity, toxic, grade = np.zeros(batch.num_rows), np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int32)
            if model is not None:
                for block in blocks(batch.column("text"), UNPUNCTUATED):
                    at = np.minimum(np.searchsorted(model.words, block.hash), len(model.words) - 1)
                    known = np.flatnonzero(model.words[at] == block.hash)
                    pairs = np.unique(block.rows_of_words()[known] * len(model.words) + at[known])
                    scores[block.first : block.first + len(block)] = np.bincount(pairs // len(model.words), model.weights[pairs % len(model.words)], len(block))
                reach = model.reach(scores)
                severity, toxic, grade = reach.sum(axis=1), reach[:, 0], (reach > 0.5).sum(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, (grade, severity, toxic, toxic >= TOXIC_FROM))], ["id", "grade", "expected_severity", "toxic_probability", "toxic"])

    return run


def grade_severity(docs: DataFrame, model: SeverityModel | None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Severity of every row of ``docs``.

    Returns the id column, ``grade`` (0: not toxic), ``expected_severity``
    (between 0 and the highest grade), ``toxic_probability`` and ``toxic``.  A
    null or empty text has no words and gets what the thresholds alone say.
    Without a model every severity is 0.  Repeated rows stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model) if model is not None else None
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, grade int, expected_severity double, toxic_probability double, toxic boolean"
    return rows.mapInArrow(_scored(sent), schema).withColumnRenamed("id", id_col)


def document_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Severity of toxic language in every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return grade_severity(docs, train_severity(labelled_sample(docs, labels)))
