"""Files of token ids: exact round trips, and ids equal to the tokenizer's own."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from erpflow.llm import token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, id string, part string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


def test_any_ids_survive_packing():
    rng = np.random.default_rng(5)
    for size in (1, 2, 59, 60, 61, 1023, 1024, 1025, 5000):
        for width in (0, 1, 7, 16, 40, 59, 60, 61, 64):
            ids = rng.integers(0, 2**64, size, np.uint64, endpoint=False) >> rng.integers(64 - width, 65, size).clip(0, 63).astype(np.uint64)
            file = io.BytesIO()
            token_files.Section.of([None, 4], [1, size - 1], ids).write(file)
            file.seek(0)
            section = token_files.Section.read(file)
            assert (section.ids() == ids).all() and token_files.Section.read(file) is None
            start, stop = sorted(rng.integers(0, size + 1, 2))
            assert (section.ids(start, stop) == ids[start:stop]).all()


def test_small_ids_share_words():
    words, offsets, escapes = token_files.pack(np.ones(1024, np.uint64))
    assert len(words) == 18 and offsets.tolist() == [0] and not len(escapes)


def test_damaged_files_are_refused():
    with pytest.raises(ValueError, match="not a file"):
        token_files.Section.read(io.BytesIO(b"x" * 80))
    with pytest.raises(ValueError, match="ends within"):
        token_files.Section.read(io.BytesIO(b"x" * 8))


def test_word_by_word_ids_are_those_of_the_text(tokenizer):
    words = token_files.WordIds(VOCABULARY)
    parts = ["a", "bc", "1", "!", "'", "'s", "'ll", " ", "  ", "\n", "\t", "\r", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", " ", "　", "​", "é", "中文", "🙂", "<|endoftext|>"]
    random.seed(3)
    texts = ["".join(random.choices(parts, k=random.randint(0, 9))) for _ in range(5000)]
    for begin in range(0, len(texts), 50):
        some = texts[begin : begin + 50]
        for text, ids in zip(some, words.encode(some)):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_documents_read_back_in_order(spark, tokenizer):
    texts = {9: "Some text.", 3: None, 5: "", 1: " \n ", 7: "word " * 300_000, 8: "Größe 中文", None: "no id"}
    rows = [(i, t, "clash", "clash") for i, t in texts.items()]
    files = token_files.write_token_files(spark.createDataFrame(rows, DOCS).repartition(3), VOCABULARY)
    got = {r.doc_id: r for r in token_files.read_token_files(files).collect()}
    start = 0
    for key in sorted(texts, key=lambda k: (k is not None, k)):
        ids = [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 0]
        row = got.pop(key)
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not got


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(4, "same", "x", "y")] * 3
    files = token_files.write_token_files(spark.createDataFrame(rows, DOCS), VOCABULARY)
    assert sorted(r.start for r in token_files.read_token_files(files).collect()) == [0, 2, 4]
    assert token_files.read_token_files(token_files.write_token_files(spark.createDataFrame([], DOCS), VOCABULARY)).collect() == []
