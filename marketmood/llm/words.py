"""Words of Arrow text columns as 64-bit hashes, with NumPy over whole batches at once.

A word is a run of anything but ASCII white space, with A-Z in lower case. No Python object is
made per word, so a batch of text costs a few passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
SPACES = b" \t\n\v\f\r"
#: Bytes of text that are hashed at once; bounds the memory of the temporary arrays.
SLICE_BYTES = 2**18


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit numbers in which every input bit reaches every output bit."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


@lru_cache(maxsize=4)
def _byte_values(letters_only: bool) -> np.ndarray:
    """A random number for each byte, 0 for those that separate words; A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * U(0x9E3779B97F4A7C15)) | U(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    separators = np.zeros(256, bool)
    separators[list(SPACES)] = True
    if letters_only:
        separators[:128] = [not chr(i).isalpha() for i in range(128)]
    values[separators] = 0
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = 0x5851F42D4C957F2D
    steps = [np.full(n, b, np.uint64) for b in (base, pow(base, -1, 2**64))]
    for s in steps:
        s[0] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(steps[0]), np.cumprod(steps[1])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts and ends; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def hash_words(column: pa.Array, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, one text after the other, and the number of words
    of each text. ``letters_only``: ASCII characters other than letters separate words too."""
    data, at = text_bytes(column)
    values, hashes, counts = _byte_values(letters_only), [], np.zeros(len(at) - 1, np.int64)
    first = 0
    while first < len(counts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        value = values[data[at[first]:at[last]]]
        inside = value != 0
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        bounds = at[first:last + 1] - at[first]
        edges = bounds[:-1][bounds[:-1] < len(value)]
        starts[edges] = inside[edges]
        begin = np.flatnonzero(starts)
        if len(begin):
            power, inverse = _powers(1 << max(19, int(len(value) - 1).bit_length()))
            value *= power[:len(value)]
            hashes.append(mix(np.add.reduceat(value, begin) * inverse[begin]))
        counts[first:last] = np.diff(np.searchsorted(begin, bounds))
        first = last
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), counts


def shingle(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word sequences of ``size`` words of each text, and their number; a text with
    fewer words has its whole sequence as the only one, a text without words none."""
    ends = np.cumsum(counts)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    first = np.cumsum(n) - n
    at = np.repeat(ends - counts - first, n) + np.arange(n.sum())
    rolled = np.concatenate([words, np.zeros(size, np.uint64)])
    total = rolled[:len(words)].copy()
    for i in range(1, size):
        total *= U(0x5851F42D4C957F2D)
        total += rolled[i:i + len(words)]
    out = total[at]
    for i in np.flatnonzero((counts > 0) & (counts < size)):  # whole sequences of short texts
        value = int(counts[i])
        for word in words[ends[i] - counts[i]:ends[i]].tolist():
            value = (value * 0x5851F42D4C957F2D + word) % 2**64
        out[first[i]] = value
    return mix(out), n


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges whose sizes add up to about ``most``; a larger single item is alone."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield first, last
        first = last
