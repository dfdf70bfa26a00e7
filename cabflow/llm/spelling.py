"""Spelling variants of words, by blocked Gram matrices of letter counts.

One edit moves the letter counts of a word by a squared distance of 1 (a letter
more or less) or 2 (another letter). The counts of two blocks of words are
multiplied as matrices, which gives all squared distances between them, and
the few pairs that are near enough are then compared letter by letter.

Words are put in blocks by how many of their letters fall in each of five
classes. A block thus holds words of one length, and an edit leads to the same
block or to one that is next to it, so distant blocks never meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.store import stored

#: Letters are one byte in Latin-1, in the order of their code points.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
COLUMNS = np.full(256, -1)
COLUMNS[[*range(0x61, 0x7B), *range(0xC0, 0x100)]] = np.arange(90)
CLASSES = 5
#: Words and bytes in one tile of a block, so that the work of a task on a pair of tiles is bounded.
TILE_WORDS, TILE_BYTES = 1024, 1 << 22
HELD_WORDS = 300_000


def count_words(docs: DataFrame, text_column: str = "text", least_length: int = 6) -> DataFrame:
    """How often each word of ``least_length`` letters or more occurs in all texts: ``word, n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            found = [(w, n) for b, n in held.items() if len(w := b.decode()) >= least_length]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()),
                                               pa.array([n for _, n in found], pa.int64())], names=["word", "n"])

        for b in batches:
            for text in b.column(0):
                # lower() of bytes changes A-Z only
                held.update("\n".join(RUN.findall(text.as_py() or "")).encode().lower().split(b"\n"))
                if len(held) > HELD_WORDS:
                    yield flush()
        yield flush()

    found = docs.select(F.col(text_column)).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _tiles(words: DataFrame) -> DataFrame:
    """Words in tiles of bounded size: ``block`` (letters in each class), ``tile, words, counts``."""
    letters = [chr(c) for c in (*range(0x61, 0x7B), *range(0xC0, 0x100))]
    in_class = lambda k: F.length(F.translate("word", "".join(c for c in letters if ord(c) % CLASSES != k), ""))
    placed = words.withColumn("block", F.array(*[in_class(k) for k in range(CLASSES)]))
    sizes = placed.groupBy("block").agg(F.greatest(F.count("*") / TILE_WORDS, F.sum(F.length("word")) / TILE_BYTES).alias("_tiles"))
    return (placed.join(sizes, "block")
            .withColumn("tile", F.pmod(F.xxhash64("word"), F.ceil("_tiles")).cast("int"))
            .groupBy("block", "tile").agg(F.collect_list(F.struct("word", "n")).alias("_all"))
            .select("block", "tile", F.col("_all.word").alias("words"), F.col("_all.n").alias("counts")))


def _steps() -> list[tuple[int, ...]]:
    """What one edit can change in a block's letters: one in each direction, as pairs of blocks meet once."""
    unit = np.eye(CLASSES, dtype=int)
    replaced = [unit[i] - unit[j] for i in range(CLASSES) for j in range(i)]
    return [tuple(map(int, s)) for s in (np.zeros(CLASSES, int), *unit, *replaced)]


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of equally long words as bytes, and how often each word has each letter."""
    found = np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)
    at = COLUMNS[found] + np.arange(len(words))[:, None] * 90
    counts = np.bincount(at.ravel(), minlength=len(words) * 90).reshape(-1, 90)
    # sums of products stay exact
    return found, counts.astype(np.float32 if found.shape[1] < 2048 else np.float64)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b`` differ by one letter; those of ``b`` are as long or one letter longer."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(1) == 1
    left, right = a != b[:, :length], (a != b[:, 1:])[:, ::-1]
    equal = lambda x: np.where(x.any(1), x.argmax(1), length)
    return equal(left) + equal(right) >= length


def near_words(tiles: list[str], others: list[str], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs that differ by one edit. Words of a list are equally long, ``others`` up to one letter longer."""
    (a, ca), (b, cb) = _letters(tiles), _letters(others)
    wanted = 1 + (a.shape[1] == b.shape[1])
    squares = (ca * ca).sum(1)[:, None] + (cb * cb).sum(1)
    i, j = np.nonzero(squares - 2 * (ca @ cb.T) == wanted)
    if same:
        i, j = i[i < j], j[i < j]
    step = max(1, (1 << 24) // b.shape[1])
    hit = [_one_edit(a[i[k:k + step]], b[j[k:k + step]]) for k in range(0, len(i), step)]
    hit = np.concatenate(hit) if hit else np.zeros(0, bool)
    return i[hit], j[hit]


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, in both directions: ``word, near, near_n``."""
    tiles = stored(_tiles(words), "word-tiles")
    moved = F.explode(F.array(*[F.array(*[F.col("block")[k] + s[k] for k in range(CLASSES)]) for s in _steps()]))
    pairs = (tiles.withColumn("other", moved).alias("a")
             .join(tiles.alias("b"), F.col("a.other") == F.col("b.block"))
             .where("a.block <> b.block or a.tile <= b.tile")
             .select("a.words", "a.counts", F.col("b.words").alias("others"), F.col("b.counts").alias("other_counts"),
                     F.expr("a.block = b.block and a.tile = b.tile").alias("same")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, na, b, nb = (batch.column(k)[row].values for k in range(4))
                i, j = near_words(a.to_pylist(), b.to_pylist(), batch.column(4)[row].as_py())
                if len(i):
                    i, j = pa.array(i), pa.array(j)
                    yield pa.RecordBatch.from_arrays([a.take(i), b.take(j), nb.take(j)], names=["word", "near", "near_n"])
                    yield pa.RecordBatch.from_arrays([b.take(j), a.take(i), na.take(i)], names=["word", "near", "near_n"])

    return pairs.mapInArrow(compare, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follows ``word, form`` from word to form to the last one: ``word, root``.

    Every round doubles the steps taken. Forms are more frequent than their
    words, so there are no circles, and a few rounds reach every end.
    """
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        now = stored(now.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"),
                                                            F.col("_next").isNotNull().alias("moved")), "roots")
        if not now.where("moved").limit(1).count():
            return now.select("word", "root")
        now = now.select("word", "root")


def group_variants(docs: DataFrame, text_column: str = "text", least_length: int = 6, least_count: int = 5,
                   ratio: float = 5) -> DataFrame:
    """The usual form of every frequent word: ``word, form, root, n, n_near, form_n``.

    A word is a run of Latin letters, with A-Z as a-z; those of
    ``least_length`` letters that occur ``least_count`` times in all texts
    count. ``n_near`` counts the words one inserted, deleted or replaced
    letter away. The most frequent of them, or the first in the order of code
    points, is the word's form if it occurs at least ``ratio`` times as often,
    with ``ratio`` above 1. ``root`` follows forms to the last one, and is the
    word itself if it has no form; then ``form`` and ``form_n`` are null. Null
    and empty texts have no words, and repeated rows count again. Other
    columns are ignored.
    """
    words = stored(count_words(docs, text_column, least_length).where(F.col("n") >= least_count), "words")
    near = near_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    usual = -F.col("_best.less") >= F.col("n") * ratio
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("_best.near")).alias("form"), F.when(usual, -F.col("_best.less")).alias("form_n")), "forms")
    roots = last_forms(found.where("form is not null"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
