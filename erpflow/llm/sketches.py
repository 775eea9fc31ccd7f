"""HyperMinHash sketches of shingle sets.

A 64-bit shingle hash picks one of 256 buckets with its top bits; the bucket
keeps the smallest remaining value, stored as its count of leading zeros and
ten mantissa bits in one 16-bit register.  An empty bucket borrows the
register of another one, in an order fixed for each bucket, so that small
sets compare like large ones.
"""

from __future__ import annotations

import numpy as np

BUCKETS = 256
MANTISSA_BITS = 10
_BUCKET_SHIFT = np.uint64(56)
_rng = np.random.Generator(np.random.PCG64(7))
_LENDERS = np.argsort(_rng.random((BUCKETS, BUCKETS)), axis=1).argsort(axis=1).astype(np.int16)


def sketch(shingle_set: np.ndarray) -> np.ndarray:
    """Registers of one non-empty set of sorted, distinct 64-bit hashes."""
    bucket = (shingle_set >> _BUCKET_SHIFT).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    filled = bucket[first]
    rest = (shingle_set[first] << np.uint64(8)) | np.uint64(1)
    # The bits of a double are its exponent, hence the leading zeros, and then the mantissa.
    registers = ((rest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)) & np.uint64(0xFFFF)).astype(np.uint16)
    out = np.empty(BUCKETS, dtype=np.uint16)
    out[filled] = registers
    if len(filled) < BUCKETS:
        empty = np.ones(BUCKETS, dtype=bool)
        empty[filled] = False
        empty = np.flatnonzero(empty)
        out[empty] = registers[np.argmin(_LENDERS[empty][:, filled], axis=1)]
    return out


def band_columns(bands: int, rows: int) -> np.ndarray:
    """Which registers each band joins: random choices without repeats inside a band."""
    rng = np.random.Generator(np.random.PCG64(11))
    passes = -(-bands * rows // BUCKETS)
    return np.concatenate([rng.permutation(BUCKETS)[: BUCKETS // rows * rows] for _ in range(passes + 1)]).reshape(-1, rows)[:bands]


def jaccard_estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers (last axis).

    Registers of unrelated sets are equal by chance with a probability that
    falls with the mantissa bits and with unequal set sizes; that share is
    taken off.
    """
    equal = (a == b).mean(axis=-1)
    chance = 0.6796 * size_a * size_b / np.maximum(size_a + size_b, 1.0) ** 2 / 2**MANTISSA_BITS
    return np.clip((equal - chance) / (1 - chance), 0, 1)
