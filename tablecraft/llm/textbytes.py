"""Vectorized word handling over the UTF-8 bytes of many texts at once.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  Words are
identified by 64-bit hashes, computed for a whole chunk of texts with numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that one vectorized step handles; bounds the memory of a task.
CHUNK_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RADIX = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_RADIX, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def remainder_of_id(id_column: Column, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``; a null id counts as the empty text."""
    text = F.coalesce(id_column.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % modulus


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column``.

    A single text longer than the limit gets a slice of its own, whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], batch.num_rows]):
            yield batch.slice(int(start), int(end - start))


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that sums and maxima of them behave as random."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base % (1 << 64)))
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def word_spans(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The joined bytes, each word's start and end in them, and each text's first word (plus the total)."""
    joined = b"\n".join(texts) + b"\n"
    codes = np.frombuffer(joined, np.uint8)
    inside = ~_SPACE[codes]
    edges = np.flatnonzero(np.diff(np.r_[False, inside]))
    starts, ends = edges[0::2], edges[1::2]
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return joined, starts, ends, np.searchsorted(starts, text_starts)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and each text's first position in them (plus the total)."""
    joined, starts, ends, firsts = word_spans(texts)
    codes = np.frombuffer(joined, np.uint8)
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE_CODES[codes] * _powers(_RADIX, len(codes)), dtype=np.uint64)]
    shift = _powers(_INVERSE, len(codes))[starts]
    return mix((sums[ends] - sums[starts]) * shift), firsts


def sequence_hashes(words: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """A hash of the ``length`` consecutive words that start at each position (``len(words) - length + 1`` of them)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, np.uint64(length * 0x1000193 + seed))
    for k in range(length):
        total *= np.uint64(0xD6E8FEB86659FD93 + 2 * seed)
        total += words[k : k + n]
    return mix(total)
