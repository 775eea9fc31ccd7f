"""Encoding texts as the pieces of a SentencePiece vocabulary, and back.

A text is cut into units: a run of letters and digits with the space before
it, or a run of other characters.  A unit's pieces are its best segmentation:
the path with the highest sum of piece scores.

The units that a corpus uses most are solved together, as a relation: explode
their substrings, join them to the piece table, group the edges by unit and
fold the best path over its positions.  This dictionary has a fixed size and
goes to every task, where a unit that isn't in it gets its path by the same
recurrence.

Vocabularies of merges hold ranks instead of probabilities; a piece's score is
then the logarithm of its share under Zipf's law.  A space is written as U+2581
in pieces.  Characters without a piece are written as byte pieces, and so is
U+2581 itself, so that decoding always gives back the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.tables import stored
from erpflow.llm.words import CASED, UNPUNCTUATED, span_hashes, text_slices

SPACE = "▁"
#: Stands for U+2581 in a text while its pieces are looked up: no vocabulary has this private character.
NO_PIECE = "\uf8ff"
#: Units of the dictionary that is solved as a relation.
DICTIONARY_UNITS = 200_000
#: Bytes of its longest ones; text without spaces makes longer units, which are solved whole where they are.
LONGEST_UNIT = 48
#: Score of a character that only byte pieces can write.
BYTES_SCORE = -100.0


@dataclass
class Vocabulary:
    """Pieces with their ids and scores, and the id of the piece of byte 0."""

    ids: dict[str, int]
    scores: dict[str, float]
    first_byte: int
    #: The bytes that each id stands for.
    contents: list[bytes]

    @property
    def longest(self) -> int:
        return max(map(len, self.ids))


def load_vocabulary(path: str) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, scores, contents, first_byte = {}, {}, [], None
    own = [model.get_score(i) for i in range(model.get_piece_size())]
    ranks = all(score.is_integer() for score in own)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            first_byte = i if first_byte is None else first_byte
            contents.append(bytes([i - first_byte]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            contents.append(b"")
        else:
            ids[piece], scores[piece] = i, -float(np.log(i + 1.0)) if ranks else own[i]
            contents.append(piece.replace(SPACE, " ").encode())
    return Vocabulary(ids, scores, first_byte, contents)


def best_path(unit: str, vocabulary: Vocabulary, longest: int) -> list[int]:
    """Ids of the best segmentation of one unit; of equal ones, the higher last id."""
    symbols = unit.replace(SPACE, NO_PIECE).replace(" ", SPACE)
    best: list[tuple[float, int, int]] = [(0.0, 0, 0)]
    for end in range(1, len(symbols) + 1):
        edges = []
        for start in range(max(0, end - longest), end):
            piece = symbols[start:end]
            if piece in vocabulary.ids:
                edges.append((best[start][0] + vocabulary.scores[piece], vocabulary.ids[piece], start))
            elif end - start == 1:
                edges.append((best[start][0] + BYTES_SCORE, -1, start))
        best.append(max(edges))
    path, end = [], len(symbols)
    while end:
        _, piece, start = best[end]
        path.append((piece, start))
        end = start
    return _with_bytes(unit, path[::-1], vocabulary)


def _with_bytes(unit: str, path: list[tuple[int, int]], vocabulary: Vocabulary) -> list[int]:
    out: list[int] = []
    for piece, start in path:
        out += [piece] if piece >= 0 else [vocabulary.first_byte + b for b in unit[start].encode()]
    return out


def find_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of some rows start, with the end of the last, and each row's bounds in them."""
    n = len(data)
    letter = np.append(UNPUNCTUATED[data], False)
    row_start = np.zeros(n + 1, dtype=bool)
    row_start[offsets] = True
    attached = np.zeros(n + 1, dtype=bool)
    attached[:n] = (data == 32) & letter[1:] & ~row_start[1:]
    start = row_start | attached
    start[1:] |= letter[1:] != letter[:-1]
    start[1:] &= ~attached[:-1] | row_start[1:]
    start[n] = True
    at = np.flatnonzero(start)
    return at, np.searchsorted(at, offsets)


def _unit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, int] = {}
        for _, data, offsets in text_slices(batch.column(0)):
            at, _ = find_units(data, offsets)
            short = np.flatnonzero(np.diff(at) <= LONGEST_UNIT)
            _, first, count = np.unique(span_hashes(data, at[short], at[short + 1], CASED), return_index=True, return_counts=True)
            raw = data.tobytes()
            for i, c in zip(short[first].tolist(), count.tolist()):
                unit = raw[at[i] : at[i + 1]].decode("utf-8", "replace")
                counts[unit] = counts.get(unit, 0) + c
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["unit", "count"])


def solve_units(units: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(``unit``, ``path``) with the best segmentation of each distinct unit.

    The path lists pieces and where they start; -1 is a character that has none.
    """
    spark = units.sparkSession
    table = [(p, i, vocabulary.scores[p]) for p, i in vocabulary.ids.items()]
    pieces = F.broadcast(spark.createDataFrame(table, "piece string, id int, score double"))
    places = units.select("unit", F.translate("unit", " " + SPACE, SPACE + NO_PIECE).alias("symbols"), F.explode(F.expr("sequence(0, length(unit) - 1)")).alias("start"))
    spans = places.select("*", F.explode(F.expr(f"sequence(start + 1, least(length(unit), start + {vocabulary.longest}))")).alias("end"))
    edges = (
        spans.withColumn("piece", F.expr("substring(symbols, start + 1, end - start)"))
        .join(pieces, "piece", "left")
        .where("id is not null or end - start = 1")
        .select("unit", F.struct("end", "start", F.coalesce("id", F.lit(-1)).alias("id"), F.coalesce("score", F.lit(BYTES_SCORE)).alias("score")).alias("edge"))
    )
    lattice = edges.groupBy("unit").agg(F.collect_list("edge").alias("edges"))
    best = lattice.withColumn(
        "best",
        F.expr(
            """aggregate(sequence(1, length(unit)), array(struct(0D as score, 0 as id, 0 as start)), (best, place) ->
            concat(best, array(array_max(transform(filter(edges, e -> e.end = place),
                   e -> struct(best[e.start].score + e.score as score, e.id as id, e.start as start))))))"""
        ),
    )
    return best.select(
        "unit",
        F.expr(
            """aggregate(sequence(length(unit), 1, -1), struct(length(unit) as place, cast(array() as array<struct<id: int, start: int>>) as path), (done, place) ->
            if(done.place = place, struct(best[place].start as place, concat(array(struct(best[place].id as id, best[place].start as start)), done.path) as path), done)).path"""
        ).alias("path"),
    )


@dataclass
class Dictionary:
    """Piece ids of frequent units, by the units' sorted hashes."""

    hashes: np.ndarray
    bounds: np.ndarray
    pieces: np.ndarray


def build_dictionary(texts: DataFrame, vocabulary: Vocabulary, *, size: int = DICTIONARY_UNITS) -> Dictionary:
    counts = texts.mapInArrow(_unit_counts, "unit string, count long").groupBy("unit").agg(F.sum("count").alias("count"))
    frequent = stored(counts.orderBy(F.desc("count"), "unit").limit(size).select("unit"), "units")
    solved = solve_units(frequent.repartition("unit"), vocabulary).select("unit", "path.id", "path.start").toArrow().combine_chunks()
    units = solved.column("unit").to_pylist()
    ids, starts = (solved.column(c).combine_chunks() for c in ("id", "start"))
    bounds = np.asarray(ids.offsets) - ids.offsets[0].as_py()
    ids, starts = ids.flatten().to_numpy(), starts.flatten().to_numpy()
    paths = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    for i in np.unique(np.searchsorted(bounds, np.flatnonzero(ids < 0), "right") - 1):
        path = list(zip(paths[i].tolist(), starts[bounds[i] : bounds[i + 1]].tolist()))
        paths[i] = np.array(_with_bytes(units[i], path, vocabulary), dtype=np.int32)
    encoded = [u.encode() for u in units]
    ends = np.cumsum([0, *map(len, encoded)])
    hashes = span_hashes(np.frombuffer(b"".join(encoded), np.uint8), ends[:-1], ends[1:], CASED)
    order = np.argsort(hashes)
    lengths = np.array([len(paths[i]) for i in order], dtype=np.int64)
    return Dictionary(hashes[order], np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64), np.concatenate([np.zeros(0, np.int32), *(paths[i] for i in order)]))


def _encoded(vocabulary_sent, dictionary_sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = vocabulary_sent.value, dictionary_sent.value
        longest = vocabulary.longest
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                at, bounds = find_units(data, offsets)
                hashes = span_hashes(data, at[:-1], at[1:], CASED)
                where = np.minimum(np.searchsorted(known.hashes, hashes), max(0, len(known.hashes) - 1))
                missing = np.flatnonzero(known.hashes[where] != hashes) if len(known.hashes) else np.arange(len(hashes))
                _, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
                raw = data.tobytes()
                solved = [best_path(raw[at[i] : at[i + 1]].decode("utf-8", "replace"), vocabulary, longest) for i in missing[first]]
                extra = np.cumsum([len(known.pieces), *map(len, solved)])
                table = np.concatenate([known.pieces, np.array([p for s in solved for p in s], np.int32)])
                begin = known.bounds[where] if len(known.hashes) else np.zeros(len(hashes), np.int64)
                size = (known.bounds[where + 1] if len(known.hashes) else begin) - begin
                begin[missing], size[missing] = extra[inverse], np.diff(extra)[inverse]
                ends = np.concatenate([[0], np.cumsum(size)])
                pieces = table[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
                lists = pa.ListArray.from_arrays(pa.array(ends[bounds].astype(np.int32)), pa.array(pieces))
                others = [c for c in batch.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(row, len(lists)) for c in others), lists], [*others, "pieces"])

    return run


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, *, id_col: str = "doc_id", text_col: str = "text", dictionary_units: int = DICTIONARY_UNITS, decoded: bool = False) -> DataFrame:
    """Piece ids of every text: the id column and ``pieces`` (array of int).

    With ``decoded``, the text that they stand for follows, made in the same
    pass: two passes in a row would keep two Python workers for each core.

    A null or empty text has no pieces.  Repeated rows stay; other columns are
    ignored.
    """
    context = docs.sparkSession.sparkContext
    dictionary = build_dictionary(docs.select(F.col(text_col).alias("text")), vocabulary, size=dictionary_units)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sent = context.broadcast(vocabulary)
    encode, decode = _encoded(sent, context.broadcast(dictionary)), _decoded(sent)
    if decoded:
        pieces = rows.mapInArrow(lambda batches: decode(encode(batches)), "id long, pieces array<int>, decoded string")
    else:
        pieces = rows.mapInArrow(encode, "id long, pieces array<int>")
    return pieces.withColumnRenamed("id", id_col)


def _decoded(vocabulary_sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = vocabulary_sent.value.contents
        data = np.frombuffer(b"".join(contents), np.uint8)
        bounds = np.cumsum([0, *map(len, contents)])
        for batch in batches:
            lists = batch.column("pieces")
            ids, rows = lists.flatten().to_numpy(), np.asarray(lists.offsets) - lists.offsets[0].as_py()
            texts = []
            for begin in range(0, len(rows) - 1, 256):
                own = rows[begin : begin + 257]
                part = ids[own[0] : own[-1]]
                size = bounds[part + 1] - bounds[part]
                ends = np.concatenate([[0], np.cumsum(size)])
                raw = data[np.arange(ends[-1]) + np.repeat(bounds[part] - ends[:-1], size)].tobytes()
                cuts = ends[own - own[0]]
                texts += [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return run


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with the text of its ``pieces`` in a new column ``decoded``."""
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decoded(sent), f"{fields}, decoded string")


def default_vocabulary() -> Vocabulary:
    """The vocabulary ``piece_bpe_32k.model`` of the folder named by TOKENIZER_DIR."""
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces of every document, and its text decoded from them."""
    return encode_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), default_vocabulary(), decoded=True)
