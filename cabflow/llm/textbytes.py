"""Words and shingles of whole Arrow text batches, as NumPy arrays.

A batch is worked through in slices of about a megabyte, so that memory stays
bounded by the longest single text. A word is a run of bytes other than space,
tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.default_rng(20240501)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[SPACE] = 0
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@dataclass
class Slice:
    """Texts ``first`` up to ``last`` of a batch: their bytes, and where each starts."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first


@dataclass
class Words:
    """One entry per word: its text's number in the slice, first byte, end and hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[Slice]:
    """Cuts a text column into slices of up to ``max_bytes``, or one longer text. Null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    if len(texts) == 0:
        return
    large = pa.types.is_large_string(texts.type)
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64 if large else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        yield Slice(first, last, data[ends[first]:ends[last]], (ends[first:last + 1] - ends[first]).astype(np.int64))
        first = last


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return run(_BASE), run(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words(part: Slice, lower: bool = False) -> Words:
    """Finds and hashes the words of a slice; ``lower`` folds the letters A-Z first."""
    data = LOWER[part.data] if lower else part.data
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    cut = np.zeros(len(data) + 1, bool)
    cut[part.starts] = True
    inside = ~SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | cut[1:-1]
    closes[:-1] &= ~inside[1:] | cut[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(start):
        return Words(start, start, end, np.zeros(0, np.uint64))
    power, inverse = _powers(1 << max(20, (len(data) - 1).bit_length()))
    # the power of a byte's place in the slice, taken back by that of the word's start
    sums = np.add.reduceat(_BYTE[data] * power[:len(data)], start) * inverse[start]
    return Words(np.searchsorted(part.starts, start, "right") - 1, start, end, mix(sums))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of all runs of ``size`` words.

    A text with fewer words, but at least one, has its whole sequence as its
    only shingle.
    """
    n = len(found.doc)
    if not n:
        return found.doc, found.hash
    counts = np.bincount(found.doc)
    docs, hashes = [], []
    for length in range(1, size + 1):
        at = np.arange(n - length + 1)
        same = found.doc[length - 1:] == found.doc[:n - length + 1]
        if length < size:
            same &= counts[found.doc[:n - length + 1]] == length
        at = at[same]
        if len(at):
            h = np.full(len(at), length, np.uint64)
            for k in range(length):
                h += found.hash[at + k] * _PLACE[k]
            docs.append(found.doc[at])
            hashes.append(mix(h))
    return np.concatenate(docs), np.concatenate(hashes)


def distinct(doc: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, in order of text and value."""
    order = np.lexsort((values, doc))
    doc, values = doc[order], values[order]
    keep = np.ones(len(doc), bool)
    keep[1:] = (doc[1:] != doc[:-1]) | (values[1:] != values[:-1])
    return doc[keep], values[keep]


def lists(values: np.ndarray, doc: np.ndarray, n_docs: int, kind: pa.DataType) -> pa.Array:
    """Arrow lists of ``values``, one for each text; ``doc`` must rise."""
    ends = np.concatenate(([0], np.cumsum(np.bincount(doc, minlength=n_docs)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values).cast(kind))
