"""Alignment of the tokens of two tokenizers by the bytes they cover.

Where tokens of both end at the same byte, the text is cut, and the tokens
between two cuts form a group. A part of a text is a fragment: the open tokens
before its first cut, closed groups, and the open tokens after its last cut.
Fragments that follow one another compose to one, in whatever order this is
done, so a very long text is cut into byte ranges that separate tasks encode,
and their fragments are composed as a tree.

Tokens of both tokenizers never reach over a space that follows a visible
character. So what lies between such spaces is encoded once and remembered,
and only a range's first and last piece are open.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import accumulate, chain
from operator import add
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.store import read, stored
from cabflow.llm.textbytes import lists

BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
SPACE_AFTER_SPACE = re.compile(r"\s ")
#: A space where ranges can look for their first piece; one after a visible ASCII character is enough.
CUT = re.compile(rb"(?<=[!-~]) ")
CHUNK_BYTES = 1 << 16
FAN_IN = 16
CACHE_PIECES = 300_000
BLOCK_LINKS = 1 << 21
#: Texts whose unknown pieces are encoded together.
TEXTS_AT_ONCE = 32

Tokens = list[tuple[int, int]]  # id and last byte of each


class Aligned(NamedTuple):
    """Closed groups, as ``a1,a2|b1;a3|b2``, and their links: ids of the first tokenizer above those of the second."""

    groups: str = ""
    links: bytes = b""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0


def joined(parts: Iterable[Aligned]) -> Aligned:
    """One after the other; parts without groups add nothing."""
    parts = [p for p in parts if p.n_groups]
    if not parts:
        return Aligned()
    groups, links, n_a, n_b, n_groups = zip(*parts)
    return Aligned(";".join(groups), b"".join(links), sum(n_a), sum(n_b), sum(n_groups))


def close(a: Tokens, b: Tokens) -> Aligned:
    """Groups of tokens that begin at one cut and end at another. Tokens are linked if they share bytes."""
    groups, links, i, j, first_a, first_b = [], [], 0, 0, 0, 0
    while i < len(a):
        (id_a, end_a), (id_b, end_b) = a[i], b[j]
        links.append(id_a << 32 | id_b)
        i += end_a <= end_b
        j += end_b <= end_a
        if end_a == end_b:
            if i - first_a == 1 == j - first_b:
                groups.append(f"{id_a}|{id_b}")
            else:
                groups.append("|".join([",".join([str(t) for t, _ in x]) for x in (a[first_a:i], b[first_b:j])]))
            first_a, first_b = i, j
    return Aligned(";".join(groups), array("q", links).tobytes(), len(a), len(b), len(groups))


class Fragment(NamedTuple):
    """The tokens that end in a range of bytes; without a cut, all are in ``first``."""

    first: tuple[Tokens, Tokens] = ([], [])
    cut: bool = False
    closed: Aligned = Aligned()
    last: tuple[Tokens, Tokens] = ([], [])

    @staticmethod
    def of(a: Tokens, b: Tokens) -> Fragment:
        cuts = {end for _, end in a} & {end for _, end in b}
        if not cuts:
            return Fragment((a, b))
        low, high = min(cuts), max(cuts)
        take = lambda after, upto: tuple([t for t in x if after < t[1] <= upto] for x in (a, b))
        return Fragment(take(-1, low), True, close(*take(low, high)), take(high, float("inf")))

    def __add__(self, other: Fragment) -> Fragment:
        if not other.cut:
            open_part = _follow(self.last if self.cut else self.first, other.first)
            return self._replace(last=open_part) if self.cut else self._replace(first=open_part)
        if not self.cut:
            return other._replace(first=_follow(self.first, other.first))
        middle = close(*_follow(self.last, other.first))
        return Fragment(self.first, True, joined((self.closed, middle, other.closed)), other.last)

    def whole(self) -> Aligned:
        """The groups of a whole text, which begins and ends with a cut."""
        return joined((close(*self.first), self.closed))


def _follow(x: tuple[Tokens, Tokens], y: tuple[Tokens, Tokens]) -> tuple[Tokens, Tokens]:
    return x[0] + y[0], x[1] + y[1]


class PieceAligner(dict):
    """Aligned tokens of a space and a piece, for the pieces of texts met lately; None if bytes differ."""

    def __init__(self, first: str, second: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(first)
        self.a.encode_special_tokens = True
        # byte-level vocabularies write one letter for each byte
        self.size_a = {i: len(token) for token, i in self.a.get_vocab().items()}
        self.b = SentencePieceProcessor(model_file=second)
        self.space = self.b.piece_to_id("▁")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        self.size_b = list(map(len, self.bytes_b))
        self.sizes_a = np.zeros(max(self.size_a) + 1, np.int64)
        self.sizes_a[list(self.size_a)] = list(self.size_a.values())
        self.sizes_b = np.array(self.size_b)
        self.written = [f"{i}{mark}" for i in range(max(len(self.sizes_a), len(self.sizes_b))) for mark in ",|;\n"]
        self.older: dict[str, Aligned | None] = {}

    def tokens(self, pieces: list[str]) -> Iterator[tuple[Tokens, Tokens] | None]:
        """Tokens of both for a space and each piece, or None if theirs are not its bytes."""
        both = zip(pieces, (self.a.encode(" " + p, add_special_tokens=False) for p in pieces), self.b.encode(pieces, num_threads=1))
        for piece, ids_a, ids_b in both:
            data, ids_a, ids_b = (" " + piece).encode(), ids_a.ids, ids_b or [self.space]
            ends = [list(accumulate(map(size.__getitem__, ids))) for ids, size in ((ids_a, self.size_a), (ids_b, self.size_b))]
            same = ends[0][-1] == len(data) and b"".join([self.bytes_b[i] for i in ids_b]) == data
            yield (list(zip(ids_a, ends[0])), list(zip(ids_b, ends[1]))) if same else None

    def aligned(self, pieces: list[str]) -> Iterator[tuple[str, Aligned | None]]:
        """Each piece with the aligned tokens of a space and the piece, in any order.

        Pieces that end in a visible character are encoded as one text.
        """
        visible, others = [], []
        for p in pieces:
            (visible if p and not p[-1].isspace() else others).append(p)
        known, ids_b, sizes = [], [], []
        for piece, ids in zip(visible, self.b.encode(visible, num_threads=1) if visible else []):
            data = (" " + piece).encode()
            if b"".join([self.bytes_b[i] for i in ids]) == data:
                known.append(piece)
                ids_b += ids
                sizes.append(len(data))
            else:
                yield piece, None
        if known:
            a, b = np.array(self.a.encode(" " + " ".join(known), add_special_tokens=False).ids), np.array(ids_b)
            yield from zip(known, self._close_all(a, b, np.cumsum(sizes)))
        yield from zip(others, (tokens and close(*tokens) for tokens in self.tokens(others)) if others else [])

    def _close_all(self, a: np.ndarray, b: np.ndarray, pieces: np.ndarray) -> Iterator[Aligned]:
        """What :func:`close` gives for each of many pieces, from all their ids and the last byte of each piece."""
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        ends = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        links = (a[at_a] << 32 | b[at_b]).tobytes()
        cuts = ends[ends_a[at_a] == ends_b[at_b]]
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        # the mark after an id: "," within a group's ids, "|" and ";" after the last of either, a line feed after a piece
        mark_a = (ends_a == cuts[group_a]).astype(np.int64)
        mark_b = np.where(ends_b == cuts[group_b], 2 + np.isin(ends_b, pieces), 0)
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        ids = np.concatenate((4 * a + mark_a, 4 * b + mark_b))[order]
        groups = "".join(map(self.written.__getitem__, ids.tolist())).split("\n")
        upto = [np.searchsorted(x, pieces, "right") for x in (ends, ends_a, ends_b, cuts)]
        high = (8 * upto[0]).tolist()
        numbers = (np.diff(x, prepend=0).tolist() for x in upto[1:])
        return (Aligned(g, links[i:j], *n) for g, i, j, *n in zip(groups, [0, *high], high, *numbers))

    def learn(self, pieces: list[str]) -> None:
        """Makes sure that all these pieces are known."""
        new = list({p for p in pieces if p not in self})
        if len(self) + len(new) > CACHE_PIECES:
            self.older = self.copy()
            self.clear()
            new = list(set(pieces))
        self.update((p, self.older[p]) for p in new if p in self.older)
        new = [p for p in new if p not in self.older]
        self.update(self.aligned(new))

    def texts(self, texts: Iterable[str | None]) -> Iterator[Aligned | None]:
        """Whole texts, each after a space; None for null and empty ones."""
        split = [pieces_of(text) if text else [] for text in texts]
        self.learn(list(chain.from_iterable(split)))
        for pieces in split:
            parts = list(map(self.__getitem__, pieces))
            yield None if None in parts or not parts else joined(parts)

    def text(self, text: str) -> Aligned | None:
        """A whole text after a space."""
        return next(self.texts([text]))

    def fragment(self, text: str, at: int, low: int, high: int) -> Fragment | None:
        """The tokens that end after byte ``low`` and up to ``high``, for a space and a text that begin at byte ``at``."""
        found, closed, end = Fragment(), [], at
        pieces = pieces_of(text)
        self.learn(pieces)
        for piece in pieces:
            start, end = end, end + len(piece.encode()) + 1
            if end <= low or start >= high:
                continue
            if low <= start and end <= high:
                closed.append(self[piece])
                if closed[-1] is None:
                    return None
                continue
            if (tokens := next(self.tokens([piece]))) is None:
                return None
            part = Fragment.of(*([(i, start + e) for i, e in x if low < start + e <= high] for x in tokens))
            if start >= low:  # it begins with a cut
                found, closed = found + Fragment(cut=True, closed=joined(closed)), []
            found += part
        return found + Fragment(cut=True, closed=joined(closed)) if closed else found


def pieces_of(text: str) -> list[str]:
    """A text after a space, cut at every space that follows a visible character, without these spaces."""
    if text.startswith(" ") or SPACE_AFTER_SPACE.search(text):
        first, *pieces = BEFORE_SPACE.split(text)
        return [first, *(piece[1:] for piece in pieces)]
    return text.split(" ")


@lru_cache(maxsize=1)
def aligner_of(first: str, second: str) -> PieceAligner:
    """One aligner for each Python worker, so that later tasks know the pieces of earlier ones."""
    return PieceAligner(first, second)


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int, int]]:
    """Cuts a space and a text into ranges of about ``size`` bytes: the pieces around a range, their first byte, and the range.

    Ranges end anywhere, also within tokens. Only a piece longer than ``size`` is left whole.
    """
    data = b" " + text.encode()
    low = before = 0
    while low < len(data):
        high = low + size
        if high >= len(data):
            high = around = after = len(data)
        else:
            found = CUT.search(data, high)
            after = found.start() if found else len(data)
            around = high + 1
            while (around := data.rfind(b" ", before, around)) > before and not 33 <= data[around - 1] <= 126:
                pass
            around = max(around, before)
            if after - around > size:
                high = around = after
        yield data[before + 1:after].decode(), before, low, high
        low, before = high, around


def _blocks(texts: Iterable[tuple[int, Aligned | None]]) -> Iterator[pa.RecordBatch]:
    """Rows of aligned texts. The links of a block of texts are places in a list of pairs, which its first row holds."""
    def flush() -> pa.RecordBatch:
        n, ids = len(held), [i for i, _ in held]
        per_text = [np.unique(np.frombuffer(t.links, np.int64), return_counts=True) for _, t in held]
        text = np.repeat(np.arange(n), [len(c) for c, _ in per_text])
        times = np.concatenate([t for _, t in per_text])
        pairs, at = np.unique(np.concatenate([c for c, _ in per_text]), return_inverse=True)
        totals = np.bincount(at, times, len(pairs)).astype(np.int64)
        once = np.zeros(len(pairs), np.int64)
        hashes = [hashlib.sha256(t.groups.encode()).hexdigest() if t.groups else "" for _, t in held]
        numbers = [[t.n_a, t.n_b, t.n_groups] for _, t in held]
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid4().int >> 65] * n, pa.int64()), pa.array(ids, pa.int64()),
             *(pa.array(x, pa.int64()) for x in zip(*numbers)), pa.array(hashes),
             lists(at, text, n, pa.int32()), lists(times, text, n, pa.int32()),
             lists(pairs, once, n, pa.int64()), lists(totals, once, n, pa.int64())],
            names=[c.split()[0] for c in BLOCK_COLUMNS])

    held, links = [], 0
    for doc, text in texts:
        held.append((doc, text or Aligned()))
        links += len(held[-1][1].links) // 8 + 100
        if links > BLOCK_LINKS:
            yield flush()
            held, links = [], 0
    if held:
        yield flush()


BLOCK_COLUMNS = ["block long", "id long", "n_a long", "n_b long", "n_groups long", "hash string",
                 "at array<int>", "times array<int>", "pairs array<long>", "totals array<long>"]


def _long_texts(docs: DataFrame, first: str, second: str, size: int) -> DataFrame:
    """Fragments of texts in byte ranges, composed as a tree until each text is one: ``id, data``."""
    def cut(batches):
        for b in batches:
            for row, doc, text in zip(*b.columns):
                for part, (pieces, at, low, high) in enumerate(byte_ranges(text.as_py(), size)):
                    yield pa.RecordBatch.from_pylist([{"row": row.as_py(), "id": doc.as_py(), "part": part, "text": pieces,
                                                       "at": at, "low": low, "high": high}], schema=cut_schema)

    def encode(batches):
        aligner = aligner_of(first, second)
        for b in batches:
            for x in (row for at in range(0, b.num_rows, 64) for row in b.slice(at, 64).to_pylist()):
                found = aligner.fragment(x["text"], x["at"], x["low"], x["high"])
                yield pa.RecordBatch.from_pylist([{"row": x["row"], "id": x["id"], "part": x["part"],
                                                   "data": pickle.dumps(found)}], schema=schema)

    def compose(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").to_pylist()
        parts = [pickle.loads(r["data"]) for r in rows]
        found = None if None in parts else reduce(add, parts)
        return pa.Table.from_pylist([{**rows[0], "part": rows[0]["part"] // FAN_IN, "data": pickle.dumps(found)}], schema=schema)

    key = [("row", pa.int64()), ("id", pa.int64()), ("part", pa.int64())]
    cut_schema = pa.schema([*key, ("text", pa.string()), ("at", pa.int64()), ("low", pa.int64()), ("high", pa.int64())])
    schema = pa.schema([*key, ("data", pa.binary())])
    columns = "row long, id long, part long, "
    ranges = (docs.select(F.monotonically_increasing_id().alias("row"), "id", "text")
              .mapInArrow(cut, columns + "text string, at long, low long, high long"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    now = stored(ranges.repartition(tasks, "row", "part").mapInArrow(encode, columns + "data binary"), "fragments")
    left = now.agg(F.max("part")).first()[0] or 0
    while left:
        now = stored(now.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("_branch"))
                     .applyInArrow(compose, columns + "data binary"), "fragments")
        left //= FAN_IN
    return now.select("id", "data")


def align_texts(docs: DataFrame, first: str, second: str, id_column: str = "doc_id", text_column: str = "text",
                chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Aligns the tokens of all texts: id, ``n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``first`` is the file of a byte-level tokenizer, ``second`` that of a
    SentencePiece model that puts a space before a text; the first gets that
    space too. Tokens are linked if they share bytes. The count of a pair of
    ids is how many links of all texts hold it; ``count_sum`` adds it up over
    a text's links, and ``n_best`` counts the links with the highest count of
    their second id. The hash is that of the text's groups (see
    :class:`Aligned`). Null and empty texts, and those that a tokenizer does
    not give back byte by byte, have no tokens: zeros and an empty hash. Every
    row gives one row, repeated rows too; other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    is_long = F.octet_length("text") > chunk_bytes

    def encode(batches):
        aligner = aligner_of(first, second)
        parts = (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE))
        yield from _blocks(x for p in parts for x in zip(p.column("id").to_pylist(), aligner.texts(p.column("text").to_pylist())))

    def finish(batches):
        texts = ((i.as_py(), pickle.loads(d.as_py())) for b in batches for i, d in zip(*b.columns))
        yield from _blocks((i, t and t.whole()) for i, t in texts)

    columns = ", ".join(BLOCK_COLUMNS)
    aligned = stored(docs.where(~is_long).mapInArrow(encode, columns)
                     .union(_long_texts(docs.where(is_long), first, second, chunk_bytes).mapInArrow(finish, columns)), "aligned")
    listed = (aligned.where(F.size("pairs") > 0)
              .select("block", F.posexplode(F.arrays_zip("pairs", "totals")).alias("place", "_of"))
              .select("block", "place", F.col("_of.pairs").alias("pair"), F.col("_of.totals").alias("total")))
    counts = stored(listed.groupBy("pair").agg(F.sum("total").alias("count")), "pair-counts")
    second_id = F.col("pair").bitwiseAND(F.lit(2**32 - 1))
    most = counts.groupBy(second_id.alias("_b")).agg(F.max("count").alias("_most"))
    ranked = stored(counts.join(most, second_id == F.col("_b")).select("pair", "count", (F.col("count") == F.col("_most")).alias("best")),
                    "pair-counts")

    def total(texts: pa.Table, known: pa.Table) -> pa.Table:
        count, best = np.zeros(known.num_rows, np.int64), np.zeros(known.num_rows, np.int64)
        place = known["place"].to_numpy()
        count[place], best[place] = known["count"].to_numpy(), known["best"].to_numpy()
        at, times = (texts[c].combine_chunks() for c in ("at", "times"))
        ends = np.concatenate(([0], np.cumsum(at.value_lengths().to_numpy())))
        at, times = at.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        sums = (np.diff(np.concatenate(([0], np.cumsum(x)))[ends]) for x in (times, times * best[at], times * count[at]))
        return pa.table([*(texts[c] for c in ("id", "n_a", "n_b", "n_groups")), *(pa.array(s) for s in sums), texts["hash"]],
                        names=names)

    names = [id_column, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    known = listed.join(ranked, "pair").select(F.col("block").alias("of"), "place", "count", F.col("best").cast("int").alias("best"))
    return (aligned.drop("pairs", "totals").groupBy("block").cogroup(known.groupBy("of"))
            .applyInArrow(total, ", ".join(f"`{c}` {'string' if c == names[-1] else 'long'}" for c in names)))


def align_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Aligns a byte-level and a SentencePiece vocabulary over all documents.

    ``tokenizers`` is the folder of their files, by default ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_texts(read(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                       os.path.join(folder, "piece_bpe_32k.model"))
