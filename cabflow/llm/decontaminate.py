"""Benchmark passages inside documents, found by the q-gram lemma.

If a passage of ``m`` bytes occurs in a text with at most ``e`` edits, at least
``m - q + 1 - q * e`` of its ``q``-grams are there, all close to one diagonal,
which is the difference between place in text and place in passage. Shared
``q``-grams are counted in overlapping bands of diagonals, and bands that reach
this number are aligned within the band to count the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.store import read
from cabflow.llm.textbytes import LOWER, SPACE, Slice, mix, slices

Q = 12
PIECE = 80
BLOCK_BYTES = 8_000_000
_PLAIN = np.where(SPACE, 32, LOWER).astype(np.uint8)


def plain(data: np.ndarray) -> np.ndarray:
    """Folds case, of A-Z and of the accented Latin letters that UTF-8 writes after byte C3, and white space."""
    out = _PLAIN[data]
    if len(out) > 1:
        upper = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        out[1:][upper] += 32
    return out


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the ``Q`` bytes from each place on."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    four = data[:len(data) - 3].astype(np.uint64)
    for i in range(1, 4):
        four |= data[i:len(data) - 3 + i].astype(np.uint64) << np.uint64(8 * i)
    return mix((four[:n] | four[4:4 + n] << np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + four[8:8 + n])


def _spans(size: int) -> list[tuple[int, int]]:
    """First and last bytes of the pieces of an item.

    Runs of 80 bytes start at every 40th byte and end the item, so any 120
    bytes hold a whole one. Equal parts of 80 to 159 bytes leave room for more
    edits in one place.
    """
    ends = np.cumsum([0, *map(len, np.array_split(np.zeros(size), max(1, size // PIECE)))]).tolist()
    starts = [*range(0, size - PIECE, PIECE // 2), size - PIECE] if size > PIECE else []
    return sorted({*zip(ends, ends[1:]), *((i, i + PIECE) for i in starts)})


@dataclass
class PassageIndex:
    """Pieces of benchmark items, and all their ``q``-grams sorted by hash."""

    items: np.ndarray
    pieces: list[np.ndarray]
    edits: np.ndarray
    grams: np.ndarray
    piece: np.ndarray
    place: np.ndarray
    maybe: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[int, str]], edit_rate: float) -> PassageIndex:
        """Long items are cut into pieces that overlap, so that a part of an item is found too."""
        items, pieces = [], []
        for item, text in rows:
            data = plain(np.frombuffer(" ".join((text or "").split()).encode(), np.uint8))
            for first, last in _spans(len(data)):
                if last - first >= 2 * Q:
                    items.append(item)
                    pieces.append(data[first:last])
        found = [_grams(p) for p in pieces]
        grams = np.concatenate(found or [np.zeros(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        maybe = np.zeros(1 << 22, bool)
        maybe[(grams >> np.uint64(42)).astype(np.int64)] = True
        return cls(np.array(items, np.int64), pieces, np.array([int(len(p) * edit_rate) for p in pieces], np.int64),
                   grams[order], np.repeat(np.arange(len(found)), [len(f) for f in found])[order],
                   np.concatenate([np.arange(len(f)) for f in found] or [np.zeros(0, np.int64)])[order], maybe)

    def search(self, part: Slice) -> list[tuple[int, int, int, int]]:
        """Text number, item, first byte and edits of the occurrences; the best one for each text and item."""
        data = plain(part.data)
        grams = _grams(data)
        if not self.pieces or not len(grams):
            return []
        at = np.flatnonzero(self.maybe[(grams >> np.uint64(42)).astype(np.int64)])
        low, high = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        n = high - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        if not len(at):
            return []
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        piece, diagonal = self.piece[entry], np.repeat(at, n) - self.place[entry]
        doc = np.searchsorted(part.starts, np.repeat(at, n), "right") - 1
        width = int(self.edits.max()) + 1
        need = np.array([len(p) for p in self.pieces]) - Q + 1 - Q * self.edits
        best: dict[tuple[int, int], tuple[int, int]] = {}
        seen: set[tuple[int, int, int]] = set()
        for shift in (0, width):  # bands of two widths that overlap by one, so that any run of diagonals fits into one
            band = (diagonal + PIECE * 4 + shift) // (2 * width)
            key = (doc * len(self.pieces) + piece) * (len(data) // width + PIECE * 4 + 2) + band
            _, first, count = np.unique(key, return_index=True, return_counts=True)
            for i in first[count >= np.maximum(1, need[piece[first]])]:
                d, p = int(doc[i]), int(piece[i])
                begin = int(band[i]) * 2 * width - shift - PIECE * 4
                pair = d, int(self.items[p])
                if (d, p, begin) in seen or best.get(pair, (1, 0))[0] == 0:  # nothing is better than no edits
                    continue
                seen.add((d, p, begin))
                left, right = max(begin - width, int(part.starts[d])), int(part.starts[d + 1])
                right = min(right, begin + 3 * width + len(self.pieces[p]))
                edits, end = banded_edits(self.pieces[p], data[left:right], 4 * width)
                if edits <= self.edits[p] and edits < best.get(pair, (1 << 30, 0))[0]:
                    best[pair] = edits, max(0, left + end - len(self.pieces[p]) - int(part.starts[d]))
        return [(d, item, start, edits) for (d, item), (edits, start) in best.items()]


def banded_edits(passage: np.ndarray, region: np.ndarray, band: int) -> tuple[int, int]:
    """Fewest edits that turn the passage into some part of the region, and where that part ends.

    Row ``i`` of the alignment only has the ``band + 1`` places from ``i`` on,
    as the region starts where the band of diagonals does.
    """
    far = 1 << 20
    steps = np.arange(band + 1)
    row = np.where(steps <= len(region), 0, far)
    text = np.concatenate([region.astype(np.int64), np.full(len(passage) + band + 1, -1)])
    for i, byte in enumerate(passage):
        same = row + (text[i:i + band + 1] != byte)
        skipped = np.append(row[1:], far) + 1
        row = np.minimum(same, skipped)
        row = np.minimum.accumulate(row - steps) + steps  # bytes that only the region has
        row[i + 1 + steps > len(region)] = far
    best = int(row.argmin())
    return int(row[best]), len(passage) + best


def indexes(benchmark: DataFrame, edit_rate: float, item_column: str = "item_id") -> Iterator[PassageIndex]:
    """The benchmark in blocks of at most 8 MB of text, so that what executors receive stays bounded."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), "text").where(size >= 2 * Q)
    blocks = 1 + (items.agg(F.sum(size)).first()[0] or 0) * 2 // BLOCK_BYTES
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        index = PassageIndex.build(sorted(map(tuple, own.distinct().collect())), edit_rate)
        if index.pieces or not block:
            yield index


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Benchmark items found in whole texts: id, ``item_id, start, edits``.

    ``benchmark`` has ``item_id`` and ``text``. An item is found if a piece of
    it of at least 80 bytes (a shorter item: all of it) occurs with at most
    ``edit_rate`` edits a byte. Any 120 bytes of an item hold such a piece. Case and kinds of white space do not count.
    ``start`` is the first byte. Items under 24 bytes are not searched for.
    Null texts hold nothing. There is one pass over the documents for every 4 MB
    of benchmark text. Repeated rows give repeated results; other columns are ignored.
    """
    sent = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def searched(index: PassageIndex) -> DataFrame:
        def search(batches):
            for b in batches:
                for part in slices(b.column("text")):
                    if rows := index.search(part):
                        doc, *rest = (np.array(x, np.int64) for x in zip(*rows))
                        yield pa.RecordBatch.from_arrays(
                            [b.column("id")[part.first:part.last].take(pa.array(doc)), *map(pa.array, rest)],
                            names=["id", "item_id", "start", "edits"])

        return sent.mapInArrow(search, "id long, item_id long, start long, edits long")

    return reduce(DataFrame.union, map(searched, indexes(benchmark, edit_rate))).withColumnRenamed("id", id_column)


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, text_column: str = "text") -> DataFrame:
    """Drops the documents in which :func:`find_leaks` finds an item; columns stay as they are."""
    place = docs.columns.index(text_column)

    def kept(df: DataFrame, index: PassageIndex) -> DataFrame:
        def clean(batches):
            for b in batches:
                keep = np.ones(b.num_rows, bool)
                for part in slices(b.column(place)):
                    keep[[part.first + row[0] for row in index.search(part)]] = False
                yield b.filter(pa.array(keep))

        return df.mapInArrow(clean, docs.schema)

    return reduce(kept, indexes(benchmark, edit_rate), docs)


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in the documents: ``doc_id, item_id, start, edits``."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
