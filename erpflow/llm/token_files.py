"""Token ids of a corpus in binary files, packed into 64-bit words.

Every word starts with a 4-bit selector that says how many ids of how many bits
follow in the other 60: from 60 ids of one bit to one id of 60 bits.  Selector
0 is an escape for ids that need more: its word holds a place in a list of
whole 64-bit ids.  Words are chosen greedily within blocks of 1,024 ids, and
the offset of each block's first word is stored, so that any range of ids can
be decoded on its own, with array operations only.

A file is a row of sections of whole documents.  All numbers are little-endian
and 64 bits wide: a header (``HEADER``), then the documents' keys, their
numbers of ids, the block offsets, the packed words and the escaped ids.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from erpflow.llm.tables import stored
from erpflow.sources.store import work_dir

MAGIC = int.from_bytes(b"tokenids", "little")
#: ``nameless`` documents have no key; they come first in a section.
HEADER = ("magic", "documents", "nameless", "ids", "blocks", "words", "escapes")
BLOCK_IDS = 1024
#: A section ends with the document that brings it to this number of ids.
SECTION_IDS = 1 << 19
#: Ids in a word and bits of each, by selector; the first is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

#: Unicode white space.  A word is encoded together with the white space before it.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORDS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
SPACED_WORD = re.compile(f"[{WHITE}]+[^{WHITE}]+")
#: Words whose ids a Python worker remembers before it starts over.
REMEMBERED_WORDS = 1_000_000
TEXTS_AT_ONCE = 128


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed words of ``ids`` (uint64), first word of each block, escaped ids."""
    blocks = -(-len(ids) // BLOCK_IDS)
    widest = int(COUNTS.max())
    padded = np.zeros((blocks, BLOCK_IDS + widest), np.uint64)
    whole = np.zeros(blocks * BLOCK_IDS, np.uint64)
    whole[: len(ids)] = ids
    padded[:, :BLOCK_IDS] = whole.reshape(blocks, BLOCK_IDS)
    bits = np.frexp(padded.astype(np.float64))[1].astype(np.uint8)
    selector = np.zeros((blocks, BLOCK_IDS), np.uint8)
    most = bits[:, :BLOCK_IDS].copy()
    reach = 1
    for choice in range(len(COUNTS) - 1, 0, -1):
        while reach < COUNTS[choice]:
            np.maximum(most, bits[:, reach : reach + BLOCK_IDS], out=most)
            reach += 1
        fits = most <= BITS[choice]
        if not fits.any():
            break
        selector[fits] = choice

    starts = np.zeros((blocks, BLOCK_IDS), bool)
    lengths = np.minimum(BLOCK_IDS, len(ids) - BLOCK_IDS * np.arange(blocks))
    block, place = np.arange(blocks), np.zeros(blocks, np.int64)
    while len(block):
        starts[block, place] = True
        place = place + COUNTS[selector[block, place]]
        left = place < lengths[block]
        block, place = block[left], place[left]
    block, place = np.nonzero(starts)
    chosen = selector[block, place]
    words = chosen.astype(np.uint64) << np.uint64(60)
    values, first = padded.reshape(-1), block * padded.shape[1] + place
    for choice in np.unique(chosen[chosen > 0]):
        own = np.flatnonzero(chosen == choice)
        packed = words[own]
        for i in range(COUNTS[choice]):
            packed |= values[first[own] + i] << np.uint64(i * BITS[choice])
        words[own] = packed
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(block, np.arange(blocks)).astype(np.uint64), padded[block[escaped], place[escaped]]


@dataclass
class Section:
    """Some whole documents and their packed ids, as they are in a file."""

    keys: np.ndarray
    nameless: int
    lengths: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    @classmethod
    def of(cls, keys: list[int | None], lengths: list[int], ids: np.ndarray) -> Section:
        words, offsets, escapes = pack(ids.astype(np.uint64))
        return cls(np.array([k or 0 for k in keys], np.int64), keys.count(None), np.array(lengths, np.int64), offsets, words, escapes)

    def write(self, file) -> None:
        counts = (MAGIC, len(self.keys), self.nameless, self.lengths.sum(), len(self.offsets), len(self.words), len(self.escapes))
        for part in (np.array(counts, np.uint64), self.keys, self.lengths, self.offsets, self.words, self.escapes):
            file.write(part.astype(part.dtype.newbyteorder("<")).tobytes())

    @classmethod
    def read(cls, file) -> Section | None:
        """The next section of ``file``; none at its end."""
        header = file.read(8 * len(HEADER))
        if not header:
            return None
        if len(header) < 8 * len(HEADER):
            raise ValueError("a file of token ids ends within a header")
        magic, documents, nameless, _, blocks, words, escapes = np.frombuffer(header, "<u8").tolist()
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        kinds = (("<i8", documents), ("<i8", documents), ("<u8", blocks), ("<u8", words), ("<u8", escapes))
        keys, *rest = (np.frombuffer(file.read(8 * n), kind, n) for kind, n in kinds)
        return cls(keys, nameless, *rest)

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to before ``stop``; only their blocks are decoded."""
        total = int(self.lengths.sum())
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.zeros(0, np.uint64)
        first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
        offsets = np.append(self.offsets, np.uint64(len(self.words))).astype(np.int64)[first : last + 1]
        words = self.words[offsets[0] : offsets[-1]]
        selector = (words >> np.uint64(60)).astype(np.int64)
        counts = COUNTS[selector]
        lengths = np.minimum(BLOCK_IDS, total - BLOCK_IDS * np.arange(first, last))
        ends = offsets[1:] - offsets[0]
        counts[ends - 1] -= np.add.reduceat(counts, offsets[:-1] - offsets[0]) - lengths
        begin = np.cumsum(counts) - counts
        bits = BITS[selector].astype(np.uint64)
        shift = (np.arange(counts.sum()) - np.repeat(begin, counts)).astype(np.uint64) * np.repeat(bits, counts)
        out = (np.repeat(words, counts) >> shift) & np.repeat((np.uint64(1) << bits) - np.uint64(1), counts)
        escaped = selector == 0
        out[begin[escaped]] = self.escapes[words[escaped].astype(np.int64)]
        return out[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]


class WordIds(dict):
    """The ids of a word, as little-endian 32-bit integers, by the word.

    The vocabulary's own splitting rule never joins a word to white space after
    it, so a text's ids are those of its words in a row.  For the same reason,
    new words are encoded many at once, one after the other, and told apart by
    the bytes that each id stands for.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # A byte-level piece has one character for each of its bytes.
        self.sizes = np.array([len(self.tokenizer.id_to_token(i)) for i in range(self.tokenizer.get_vocab_size())])

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return ids

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that are new; others that don't begin with white space wait until they are needed."""
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        new = [w for w in set(words) if w not in self and SPACED_WORD.fullmatch(w)]
        for i in range(0, len(new), 512):
            part = new[i : i + 512]
            (joined,) = self.tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)
            ids = np.array(joined.ids, "<u4")
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) for w in part]), "right") * 4
            data = ids.tobytes()
            self.update(zip(part, (data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))))

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [WORDS.findall(text) for text in texts]
        self.learn(chain.from_iterable(words))
        return [b"".join(map(self.__getitem__, own)) for own in words]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """What earlier tasks of the same worker remember, too."""
    return WordIds(path)


def _location(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_file(folder: str, tokenizer: str, end_id: int):
    """Write a partition's texts as one file; only files named in the output count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        system, root = _location(folder)
        system.create_dir(root, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.ids"
        documents = total = waiting = 0
        keys, texts = [], []
        with system.open_output_stream(f"{root}/{name}") as file:

            def flush():
                Section.of(keys, [len(t) // 4 for t in texts], np.frombuffer(b"".join(texts), "<u4")).write(file)
                keys.clear()
                texts.clear()

            for rows in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
                for key, ids in zip(rows.column(0).to_pylist(), words.encode([t or "" for t in rows.column(1).to_pylist()])):
                    keys.append(key)
                    texts.append(ids + end)
                    documents, waiting = documents + 1, waiting + len(texts[-1]) // 4
                    if waiting >= SECTION_IDS:
                        total, waiting = total + waiting, 0
                        flush()
            if keys:
                flush()
        if documents:
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{name}"], "documents": [documents], "ids": [total + waiting]})

    return run


def write_token_files(docs: DataFrame, tokenizer: str, *, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Write the token ids of all texts, in ascending order of their ids.

    ``tokenizer`` is the file of a byte-level vocabulary without prefix space.
    Every text is followed by ``end_id``.  ``folder`` is one that all executors
    share (default: below the cluster's).  Returns one row for each file: its
    ``part`` (files in this order hold the corpus in order), ``path``,
    ``documents`` and ``ids``.  Files that a lost task left are not among them.

    A null text is empty, documents without id come first, rows that repeat an
    id follow each other by text.  An empty table gives no files.
    """
    folder = folder or work_dir(docs.sparkSession, "token-ids")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return stored(ordered.mapInArrow(_write_file(folder, tokenizer, end_id), "part long, path string, documents long, ids long"), "token-files")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            system, place = _location(path)
            with system.open_input_stream(place) as file:
                while (section := Section.read(file)) is not None:
                    ends = np.cumsum(section.lengths)
                    data = section.ids().astype("<u4").tobytes()
                    offsets = pa.py_buffer(np.append(0, 4 * ends).astype(np.int32))
                    named = np.arange(len(ends)) >= section.nameless
                    columns = [
                        pa.array(section.keys, mask=~named),
                        pa.array(start + ends - section.lengths),
                        pa.array(section.lengths),
                        pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(data)]),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids"])
                    start += int(ends[-1])


def read_token_files(files: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Documents of the files that ``write_token_files`` returned.

    Returns the id column, ``start`` (number of ids of all documents before
    it), ``n_tokens`` and ``ids``, as little-endian 32-bit integers.  The running
    sum is over files, not documents.
    """
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("start"))
    spread = placed.repartition(max(1, files.count()))
    return spread.mapInArrow(_read_files, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def token_file_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token ids and read the files back: place, number
    of ids and checksum of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    files = write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
