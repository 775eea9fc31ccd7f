"""Language identification with character language models.

Every language gets an interpolated Kneser-Ney model of character n-grams.
All models share one table: the hashes of the n-grams seen in any language,
sorted, with one column of log probabilities and one of back-off weights per
language.  A text gets the language whose model needs the fewest bits per
character.  It is rejected when it needs more bits than nearly all texts of
that language that the models have not seen, given its length.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.words import mix, text_slices

ORDER = 4
#: Labelled documents of each language that the models are fitted on, about.
TRAINING_DOCS = 600
#: Labelled documents of each language that calibrate the rejection, about.
CALIBRATION_DOCS = 600
DISCOUNT = 0.75
UNKNOWN = "und"
_LENGTH_CLASSES = np.array([16, 64, 256, 1024, 4096])
_SLICE_BYTES = 1 << 19


def _code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of UTF-8 rows and their bounds: letters fold their case, and
    anything between letters is one space.

    Each row starts with a space.
    """
    lead = (data & 0xC0) != 0x80
    at = np.flatnonzero(lead)
    size = np.searchsorted(at, offsets)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    b0, b1, b2, b3 = (padded[at + i] for i in range(4))
    points = np.where(b0 < 0x80, b0, 0)
    points = np.where((b0 >= 0xC0) & (b0 < 0xE0), (b0 & 0x1F) << 6 | b1 & 0x3F, points)
    points = np.where((b0 >= 0xE0) & (b0 < 0xF0), (b0 & 0x0F) << 12 | (b1 & 0x3F) << 6 | b2 & 0x3F, points)
    points = np.where(b0 >= 0xF0, (b0 & 0x07) << 18 | (b1 & 0x3F) << 12 | (b2 & 0x3F) << 6 | b3 & 0x3F, points)
    symbols = _folded(points)
    starts = size[:-1] + np.arange(len(offsets) - 1)
    out = np.full(len(symbols) + len(offsets) - 1, 32, dtype=np.uint32)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(size))
    out[np.arange(len(symbols)) + rows + 1] = symbols
    keep = np.ones(len(out), dtype=bool)
    keep[1:] = (out[1:] != 32) | (out[:-1] != 32)
    keep[starts] = True
    bounds = np.concatenate([starts, [len(out)]])
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return out[keep], kept_before[bounds]


def _fold_table() -> np.ndarray:
    """Symbol of each code point: its lower-case letter, or a space if it is no letter."""
    table = np.full(sys.maxunicode + 1, 32, dtype=np.uint32)
    for point in range(len(table)):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


_FOLD: list[np.ndarray] = []


def _folded(points: np.ndarray) -> np.ndarray:
    if not _FOLD:
        _FOLD.append(_fold_table())
    return _FOLD[0][np.minimum(points, sys.maxunicode)]


def _ngram_hashes(symbols: np.ndarray, bounds: np.ndarray, order: int) -> list[np.ndarray]:
    """For n = 1 to ``order``: hashes of the n-grams that end at each symbol.

    An n-gram that would begin before its row is zero.
    """
    position = np.arange(len(symbols)) - np.repeat(bounds[:-1], np.diff(bounds))
    own = mix(symbols.astype(np.uint64) + np.uint64(1))
    out, value = [], np.zeros(len(symbols), np.uint64)
    for n in range(1, order + 1):
        shifted = np.zeros(len(symbols), np.uint64)
        shifted[n - 1 :] = own[: max(0, len(symbols) - n + 1)]
        value = value + shifted * np.uint64(2 * n * n * n + 0x9E3779B97F4A7C15 * n & 0xFFFFFFFFFFFFFFFF | 1)
        out.append(np.where(position >= n - 1, value | np.uint64(1), np.uint64(0)))
    return out


@dataclass
class LanguageModels:
    """Log10 probabilities and back-off weights of all languages, by n-gram hash."""

    languages: list[str]
    hashes: list[np.ndarray]
    log_probs: list[np.ndarray]
    backoffs: list[np.ndarray]
    unseen: np.ndarray
    #: Bits per character up to which a text is accepted, by length class.
    limits: np.ndarray | None = None

    def symbol_scores(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log10 probability of every symbol under every language."""
        grams = _ngram_hashes(symbols, bounds, len(self.hashes))
        scores = np.zeros((len(symbols), len(self.languages)), dtype=np.float32)
        todo = np.arange(len(symbols))
        for n in range(len(self.hashes) - 1, -1, -1):
            wanted = grams[n][todo]
            at = np.minimum(np.searchsorted(self.hashes[n], wanted), len(self.hashes[n]) - 1)
            found = self.hashes[n][at] == wanted
            scores[todo[found]] += self.log_probs[n][at[found]]
            todo = todo[~found]
            if n:
                # The context is the n-gram that ends one symbol earlier; without it, its weight is 1.
                context = grams[n - 1][np.maximum(todo - 1, 0)]
                at = np.minimum(np.searchsorted(self.hashes[n - 1], context), len(self.hashes[n - 1]) - 1)
                known = (self.hashes[n - 1][at] == context) & (grams[n][todo] != 0)
                scores[todo[known]] += self.backoffs[n - 1][at[known]]
            else:
                scores[todo] += self.unseen
        return scores

    def bits(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits per character of every row (rows x languages); 0 for rows without letters."""
        sizes = np.diff(bounds)
        sums = np.add.reduceat(np.vstack([self.symbol_scores(symbols, bounds), np.zeros((1, len(self.languages)))]), bounds[:-1], axis=0)
        return -sums / np.log10(2) / np.maximum(sizes, 1)[:, None]


def fit_models(counts: dict[str, dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]]) -> LanguageModels:
    """Interpolated Kneser-Ney models.

    ``counts[language][n]`` holds hashes of the n-grams, hashes of their first
    n-1 and of their last n-1 symbols, and counts, as columns.
    """
    languages = sorted(counts)
    order = max(counts[languages[0]])
    tables: list[dict[str, np.ndarray]] = []
    for n in range(1, order + 1):
        tables.append({"hash": np.unique(np.concatenate([counts[lang][n][0] for lang in languages]))})
        size = len(tables[-1]["hash"])
        tables[-1] |= {"p": np.zeros((size, len(languages))), "b": np.ones((size, len(languages)))}
    vocabulary = len(tables[0]["hash"]) + 1
    for k, lang in enumerate(languages):
        for n in range(1, order + 1):
            grams, prefix, _, count = counts[lang][n]
            own = tables[n - 1]
            weight = np.zeros(len(own["hash"]))
            if n == order:
                weight[np.searchsorted(own["hash"], grams)] = count
            else:  # in how many different contexts the n-gram occurs
                longer = counts[lang][n + 1][2]
                ends, contexts = np.unique(longer, return_counts=True)
                at = np.searchsorted(own["hash"], ends)
                weight[at] = contexts
                weight[np.searchsorted(own["hash"], grams)] = np.maximum(weight[np.searchsorted(own["hash"], grams)], 1)
            if n == 1:
                total, kinds = weight.sum(), (weight > 0).sum()
                own["p"][:, k] = (np.maximum(weight - DISCOUNT, 0) + DISCOUNT * kinds / vocabulary) / max(total, 1)
                own["rest"] = own.get("rest", np.zeros(len(languages)))
                own["rest"][k] = DISCOUNT * kinds / vocabulary / max(total, 1)
                continue
            shorter = tables[n - 2]
            # Contexts and lower-order probabilities of this order's n-grams, whichever language has them.
            context_of = np.zeros(len(own["hash"]), dtype=np.int64)
            lower_of = np.zeros(len(own["hash"]), dtype=np.int64)
            for other in languages:
                g, pre, post, _ = counts[other][n]
                at = np.searchsorted(own["hash"], g)
                context_of[at] = np.searchsorted(shorter["hash"], pre)
                lower_of[at] = np.searchsorted(shorter["hash"], post)
            totals = np.bincount(context_of, weight, len(shorter["hash"]))
            kinds = np.bincount(context_of, weight > 0, len(shorter["hash"]))
            shorter["b"][:, k] = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1.0)
            seen = np.maximum(weight - DISCOUNT, 0) / np.maximum(totals[context_of], 1)
            own["p"][:, k] = seen + shorter["b"][context_of, k] * shorter["p"][lower_of, k]
    return LanguageModels(
        languages,
        [t["hash"] for t in tables],
        [np.log10(np.maximum(t["p"], 1e-12)).astype(np.float32) for t in tables],
        [np.log10(t["b"]).astype(np.float32) for t in tables],
        np.log10(np.maximum(tables[0]["rest"], 1e-12)).astype(np.float32),
    )


def _count_batches(order: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(languages.tolist()):
                texts = batch.column("text").filter(pa.array(languages == lang))
                for _, data, offsets in text_slices(texts, _SLICE_BYTES):
                    symbols, bounds = _code_points(data, offsets)
                    grams = _ngram_hashes(symbols, bounds, order)
                    for n in range(1, order + 1):
                        real = np.flatnonzero(grams[n - 1])
                        values, first, count = np.unique(grams[n - 1][real], return_index=True, return_counts=True)
                        at = real[first]
                        prefix = grams[n - 2][at - 1] if n > 1 else np.zeros(len(at), np.uint64)
                        suffix = grams[n - 2][at] if n > 1 else np.zeros(len(at), np.uint64)
                        columns = [pa.array([lang] * len(at), pa.string()), pa.array(np.full(len(at), n, np.int32))]
                        columns += [pa.array(x.astype(np.uint64).view(np.int64)) for x in (values, prefix, suffix)]
                        yield pa.RecordBatch.from_arrays([*columns, pa.array(count)], ["lang", "n", "gram", "prefix", "suffix", "count"])

    return run


def _sampled(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` texts of each language, chosen by a hash of the row."""
    totals = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, per_language / n))]) if totals else None
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003 if totals else F.lit(False)
    return labelled.where(chosen).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(2)))


def train_language_models(labelled: DataFrame, *, order: int = ORDER, training_docs: int = TRAINING_DOCS, calibration_docs: int = CALIBRATION_DOCS) -> LanguageModels | None:
    """Fit and calibrate models on ``labelled(id, text, lang)``.

    The models see a bounded sample of each language, so that their tables
    stay small.  None if there is no labelled text with a letter.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sample = _sampled(labelled, training_docs + calibration_docs).select("text", "lang", "part")
    schema = "lang string, n int, gram long, prefix long, suffix long, count long"
    # Notices and quotations turn up under several languages and say nothing about any of them.
    sentences = sample.where("part = 0").select("lang", F.explode(F.split("text", r"[.!?\n]\s*")).alias("text"))
    own = sentences.groupBy("text").agg(F.min("lang").alias("lang"), F.max("lang").alias("other")).where("lang = other")
    grams = own.select("text", "lang").mapInArrow(_count_batches(order), schema)
    table = grams.groupBy("lang", "n", "gram").agg(F.first("prefix").alias("prefix"), F.first("suffix").alias("suffix"), F.sum("count").alias("count")).toArrow()
    if not table.num_rows:
        return None
    frame = table.to_pandas()
    counts = {
        lang: {int(n): tuple(rows[c].to_numpy().view(np.uint64) for c in ("gram", "prefix", "suffix")) + (rows["count"].to_numpy(),) for n, rows in own.groupby("n")}
        for lang, own in frame.groupby("lang")
    }
    counts = {lang: own for lang, own in counts.items() if len(own) == order}
    if not counts:
        return None
    models = fit_models(counts)
    models.limits = _calibrated(models, sample.where("part = 1"))
    return models


def _calibrated(models: LanguageModels, unseen: DataFrame) -> np.ndarray:
    """Bits per character up to which a text of each length class is accepted.

    The limit lies as far above the largest value of unseen labelled texts as
    that lies above their median.  Shorter texts may need more bits, so a
    class has at least the limit of every longer one.
    """
    values = unseen.mapInArrow(_score_batches(unseen.sparkSession.sparkContext.broadcast(models), "text", ()), _SCORE_SCHEMA).toPandas()
    values = values[values.n_symbols > 1]
    limits = np.full(len(_LENGTH_CLASSES) + 1, 0.0)
    lengths = np.digitize(values.n_symbols, _LENGTH_CLASSES)
    for k in range(len(limits)):
        own = values.bits[lengths >= k]
        limits[k] = 2 * own.max() - own.median() if len(own) else np.inf
    return np.maximum.accumulate(limits[::-1])[::-1]


_SCORE_SCHEMA = "lang_pred string, score double, bits double, n_symbols long, accepted boolean"


def _score_batches(models, text_col: str, keep: tuple[str, ...]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: LanguageModels | None = models.value if models is not None else None
        for batch in batches:
            n = batch.num_rows
            pred, score, bits, size, accepted = np.full(n, UNKNOWN, dtype=object), np.zeros(n), np.zeros(n), np.zeros(n, np.int64), np.zeros(n, dtype=bool)
            for first, data, offsets in text_slices(batch.column(text_col), _SLICE_BYTES):
                symbols, bounds = _code_points(data, offsets)
                rows = slice(first, first + len(offsets) - 1)
                lengths = np.diff(bounds)
                size[rows] = lengths
                if own is None:
                    continue
                needed = own.bits(symbols, bounds)
                best = needed.argmin(axis=1)
                lowest = needed[np.arange(len(best)), best]
                letters = np.add.reduceat(np.append(symbols != 32, False), bounds[:-1]) > 0
                # Probability of the best language if all were equally likely beforehand, by the text's share per character.
                odds = np.exp2(-(needed - lowest[:, None]) * np.minimum(lengths, 50)[:, None]).sum(axis=1)
                pred[rows] = np.where(letters, np.array(own.languages, dtype=object)[best], UNKNOWN)
                score[rows] = np.where(letters, 1 / odds, 0)
                bits[rows] = np.where(letters, lowest, 0)
                accepted[rows] = letters & (True if own.limits is None else lowest <= own.limits[np.digitize(lengths, _LENGTH_CLASSES)])
            columns = [batch.column(c) for c in keep] + [pa.array(pred, pa.string()), pa.array(score), pa.array(bits), pa.array(size), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "lang_pred", "score", "bits", "n_symbols", "accepted"])

    return run


def identify_languages(docs: DataFrame, models: LanguageModels | None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every row of ``docs``.

    Returns the id column, ``lang_pred``, ``score`` (0 to 1: how far the chosen
    language leads), ``bits`` per character, ``n_symbols`` and ``accepted``.
    A text that is null or has no letter gets ``und`` and is not accepted, as
    does every text if there are no models.  Between equal languages the first
    in the alphabet wins.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models) if models is not None else None
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_score_batches(sent, "text", ("id",)), f"id long, {_SCORE_SCHEMA}").withColumnRenamed("id", id_col)


def labelled_rows(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold of each row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; fold 0 of five is held out from training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    models = train_language_models(labelled_rows(docs.where(~held_out)))
    found = identify_languages(docs, models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted", "bits")
