"""Words and 64-bit word hashes of Arrow text columns, found with numpy.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``; its hash
ignores the case of A-Z.  Texts are handled in blocks of a few megabytes of
whole rows, so that memory stays bounded however many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACES = (9, 10, 11, 12, 13, 32)

_rng = np.random.Generator(np.random.PCG64(20240229))
#: Bytes that words consist of: all but spaces, or only letters, digits and all beyond ASCII.
UNSPACED = np.ones(256, dtype=bool)
UNSPACED[list(SPACES)] = False
UNPUNCTUATED = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: What each byte adds to a hash, with and without the case of A-Z.
CASED = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
UNCASED = CASED.copy()
UNCASED[65:91] = UNCASED[97:123]
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n``."""
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, np.uint64(base), dtype=np.uint64)
            steps[0] = 1
            _POWERS[key] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


@dataclass
class TextBlock:
    """Some whole rows of a text column and their words.

    ``first`` is the first row's position in the column, ``data`` the bytes of
    all rows, row ``i`` at ``offsets[i]:offsets[i + 1]``.  Word ``w`` lies at
    ``start[w]:end[w]``; row ``i`` has the words ``bounds[i]:bounds[i + 1]``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hash: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def word(self, w: int) -> str:
        return self.data[self.start[w] : self.end[w]].tobytes().decode("utf-8", "replace")


def text_slices(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive whole rows; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``start:end``, from one running sum over all bytes."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def find_words(first: int, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = UNSPACED) -> TextBlock:
    """Words and word hashes of the rows of one slice."""
    n = len(data)
    word = word_bytes[data]
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = word
    after = np.zeros(n + 1, dtype=bool)
    after[:n] = word
    before[offsets] = False
    after[offsets] = False
    start = np.flatnonzero(word & ~before[:n])
    end = np.flatnonzero(word & ~after[1:]) + 1
    return TextBlock(first, data, offsets, start, end, np.searchsorted(start, offsets), span_hashes(data, start, end, UNCASED))


def blocks(column: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = UNSPACED) -> Iterator[TextBlock]:
    for piece in text_slices(column):
        yield find_words(*piece, word_bytes)


def shingles(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles and each row's bounds in them.

    A row with fewer words has its whole word sequence as its one shingle; a
    row without words has none.
    """
    counts = np.diff(block.bounds)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([block.hash, np.zeros(size, np.uint64)])
    total = len(block.hash)
    full = np.zeros(total, dtype=np.uint64)
    for j in range(size):
        full += padded[j : j + total] * factors[j]
    bounds = np.concatenate([[0], np.cumsum(np.where(counts >= size, counts - size + 1, np.minimum(counts, 1)))])
    position = np.arange(bounds[-1]) + np.repeat(block.bounds[:-1] - bounds[:-1], np.diff(bounds))
    out = full[position]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        words = block.hash[block.bounds[row] : block.bounds[row + 1]]
        out[bounds[row]] = (words * factors[: len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))
    return mix(out), bounds
