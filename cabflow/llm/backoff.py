"""Language-model scores of documents with stupid backoff, as joins.

A word is scored by how often it follows the word before it, or, if the two
were never seen together, by 0.4 times its own share of all words. Words and
pairs are counted by ranges of their hashes.

If texts are scored by their own counts, all their pairs are known. A pair then
adds the logarithm of its count, less that of its first word. So words and pairs
are sent once, packed by block of texts and range of hashes, to where their
range is counted, and the logarithms go back to the block. What occurs once has
logarithm 0 and is not sent back. This is done for one part of all hashes after
the other, as what is sent takes several times the room of the texts.

By the counts of other texts, every word adds its own share, and every known
pair, also one seen once, adds what it is better than that. Each table of counts
is joined once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.store import read, stored
from cabflow.llm.textbytes import mix, slices, words

BACKOFF = 0.4
#: Bits of the filter for known pairs: 2 MB, whatever the size of the corpus.
FILTER_BITS = 24
#: Bytes of text whose words and pairs are counted together, and those packed together.
RANGE_BYTES = 1 << 24
BLOCK_BYTES = (1 << 21) - 1
#: Texts of a block, so that two bytes hold a place in it.
BLOCK_TEXTS = 32_000
NOWHERE = 2**16 - 1
#: How many parts of the hashes are worked through one after the other.
PARTS = 2


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def known_bits(pairs: DataFrame) -> np.ndarray:
    """A bit for each range of pair hashes that has a known pair, as 64-bit words.

    It keeps most unknown pairs from being sent to the join. In a corpus so
    large that all bits are set, it keeps none, and results stay the same.
    """
    bit = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    found = (pairs.select(F.shiftright(bit, 6).alias("word"), 
                          F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")).alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    words = np.zeros(1 << FILTER_BITS - 6, np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return words.view(np.uint64)


def _exploded(docs: DataFrame, kind: str, known: np.ndarray | None = None) -> DataFrame:
    """Rows of words or word pairs.

    ``words``: ``id, gram, n``, each word of a text once. ``pairs``: the same
    for pairs, without those that ``known`` rules out. ``counts``: ``gram,
    first, second, n``, each pair of a stretch of text once.
    """
    names = ("gram", "first", "second", "n") if kind == "counts" else ("id", "gram", "n")

    def explode(batches):
        for b in batches:
            ids = b.column("id").to_numpy()
            for part in slices(b.column("text")):
                found = words(part, lower=True)
                doc, gram = found.doc, found.hash
                same = doc[1:] == doc[:-1]
                if kind != "words":
                    first, second, doc = gram[:-1][same], gram[1:][same], doc[1:][same]
                    gram = _pair(first, second)
                if known is not None:
                    bit = gram >> np.uint64(64 - FILTER_BITS)
                    maybe = (known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                    gram, doc = gram[maybe], doc[maybe]
                order = np.argsort(gram, kind="stable") if kind == "counts" else np.lexsort((gram, doc))
                new = np.ones(len(order), bool)
                new[1:] = gram[order][1:] != gram[order][:-1]
                if kind != "counts":
                    new[1:] |= doc[order][1:] != doc[order][:-1]
                starts = np.flatnonzero(new)
                at = order[starts]
                columns = {"gram": gram[at].view(np.int64), "n": np.diff(starts, append=len(order))}
                if kind == "counts":
                    columns |= {"first": first[at].view(np.int64), "second": second[at].view(np.int64)}
                else:
                    columns["id"] = ids[part.first:part.last][doc[at]]
                yield pa.RecordBatch.from_arrays([pa.array(columns[c]) for c in names], names=names)

    return docs.mapInArrow(explode, ", ".join(f"{c} long" for c in names))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all documents: ``gram, count``."""
    return stored(_exploded(docs, "words").groupBy("gram").agg(F.sum("n").alias("count")), "words")


def _packed(docs: DataFrame, ranges: int, turn: int) -> DataFrame:
    """Words and pairs of each block of texts, one row for each range of hashes, for one of ``PARTS`` parts of them.

    ``grams`` are the distinct hashes, ``runs`` how often each occurs, and
    ``places`` where: twice the number of the text, plus 1 if the logarithm of
    the count is to be taken away. One row of each block has its ``ids`` and,
    in the first part, numbers of ``words``.
    """
    def pack(batches):
        block = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        parts = ((b.column("id").slice(at, BLOCK_TEXTS), part) for b in batches for at in range(0, b.num_rows, BLOCK_TEXTS)
                 for part in slices(b.column("text").slice(at, BLOCK_TEXTS), BLOCK_BYTES))
        for block, (ids, part) in enumerate(parts, block):
            found = words(part, lower=True)
            same = found.doc[1:] == found.doc[:-1]
            begins, ends = np.ones(len(found.doc), bool), np.ones(len(found.doc), bool)
            begins[1:], ends[:-1] = ~same, ~same
            # a pair is divided by the count of its first word, and the first word of a text adds its own
            place = np.where(begins & ends, 2 * found.doc, np.where(begins | ends, NOWHERE, 2 * found.doc + 1))
            gram = np.concatenate((found.hash, _pair(found.hash[:-1][same], found.hash[1:][same])))
            place = np.concatenate((place, 2 * found.doc[1:][same])).astype(np.uint16)
            now = gram % np.uint64(PARTS) == turn
            gram, place = gram[now], place[now]
            order = np.argsort(gram)
            gram, place = gram[order], place[order]
            starts = np.flatnonzero(np.concatenate((np.ones(min(len(gram), 1), bool), gram[1:] != gram[:-1])))
            gram, runs = gram[starts], np.diff(starts, append=len(gram)).astype(np.uint32)
            starts = np.append(starts, len(place))
            cuts = np.searchsorted((gram >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
            listed = block % ranges
            rows = [(block, r, gram[low:high].tobytes(), runs[low:high].tobytes(), place[starts[low]:starts[high]].tobytes(),
                     *((ids.slice(part.first, len(part)).cast(pa.int64()).to_numpy().tobytes(),
                        np.bincount(found.doc[:0 if turn else None], minlength=len(part)).tobytes()) if r == listed else (None, None)))
                    for r, (low, high) in enumerate(zip(cuts, cuts[1:])) if low < high or r == listed]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    names = ["block", "range", "grams", "runs", "places", "ids", "words"]
    kinds = [pa.int64()] * 2 + [pa.binary()] * 5
    return docs.mapInArrow(pack, "block long, range long, grams binary, runs binary, places binary, ids binary, words binary")


def _unpacked(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in table[column].to_pylist() if x), kind)


def own_scores(docs: DataFrame) -> DataFrame:
    """Sums of logarithms by the texts' own counts: ``id, words, own``, without the share that a first word has of all."""
    def count(rows: pa.Table) -> pa.Table:
        grams, runs, places = (_unpacked(rows, c, k) for c, k in (("grams", np.uint64), ("runs", np.uint32), ("places", np.uint16)))
        row = np.repeat(np.arange(rows.num_rows), [len(x) // 8 for x in rows["grams"].to_pylist()])
        distinct, at = np.unique(grams, return_inverse=True)
        total = np.bincount(at, runs, len(distinct))[at]
        more = total > 1
        places, row, runs, gain = places[np.repeat(more, runs)], row[more], runs[more], np.log(total[more])
        cuts = np.searchsorted(row, np.arange(rows.num_rows + 1))
        ends = np.concatenate(([0], np.cumsum(runs, dtype=np.int64)))[cuts]
        cut = lambda x, at: pa.array([x[low:high].tobytes() for low, high in zip(at, at[1:])], pa.binary())
        return pa.table([rows["block"], rows["range"], cut(gain, cuts), cut(runs, cuts), cut(places, ends), rows["ids"], rows["words"]],
                        names=["block", "range", "gains", "runs", "places", "ids", "words"])

    def add(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("range")
        ids, n_words = _unpacked(rows, "ids", np.int64), _unpacked(rows, "words", np.int64)
        gains = np.repeat(_unpacked(rows, "gains", np.float64), _unpacked(rows, "runs", np.uint32))
        sums = np.bincount(_unpacked(rows, "places", np.uint16), gains, 2 * len(ids))
        return pa.table({"id": ids, "words": n_words, "own": sums[:2 * len(ids):2] - sums[1:2 * len(ids):2]})

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = [stored(_packed(docs, size // RANGE_BYTES // PARTS + 1, turn).groupBy("range")
                    .applyInArrow(count, "block long, range long, gains binary, runs binary, places binary, ids binary, words binary")
                    .groupBy("block").applyInArrow(add, "id long, words long, own double"), "own-scores") for turn in range(PARTS)]
    return stored(reduce(DataFrame.union, parts).groupBy("id").agg(F.sum("words").alias("words"), F.sum("own").alias("own"),
                                            F.count_if(F.col("words") > 0).alias("begins")), "own-scores")


def pair_gains(corpus: DataFrame, single: DataFrame, share: Column) -> DataFrame:
    """What each pair of the corpus adds to the share of its second word: ``gram, gain``."""
    pairs = stored(_exploded(corpus, "counts").groupBy("gram")
                   .agg(F.first("first").alias("first"), F.first("second").alias("second"), F.sum("n").alias("both")), "pairs")
    before = single.select(F.col("gram").alias("first"), F.col("count").alias("_before"))
    after = single.select(F.col("gram").alias("second"), share.alias("_share"))
    gain = F.log(F.col("both") / F.col("_before")) - F.col("_share")
    return stored(pairs.join(before, "first").join(after, "second").select("gram", gain.alias("gain")), "pair-gains")


def score_texts(docs: DataFrame, corpus: DataFrame | None = None, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Scores whole texts by the counts of ``corpus``, by default their own: id, ``words, log_score, per_word``.

    ``log_score`` is the sum over the text's words, ``per_word`` their mean. A
    word that the corpus lacks counts as seen once. Texts without words, and
    null ones, have 0 words and score 0, and no mean. Ids must be unique: rows
    of one id are scored as one text. Other columns are ignored.
    """
    take = lambda df: df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    docs, corpus = take(docs), None if corpus is None else take(corpus)
    if corpus is None:
        scores = own_scores(docs)
        total = float(scores.agg(F.sum("words")).first()[0] or 1)
        score = F.col("own") + F.col("begins") * F.log(F.lit(BACKOFF / total))
        return scores.select(F.col("id").alias(id_column), "words", score.alias("log_score"),
                             F.when(F.col("words") > 0, score / F.col("words")).alias("per_word"))
    single = word_counts(corpus)
    total = F.lit(float(single.agg(F.sum("count")).first()[0] or 1))
    share = F.log(F.coalesce("count", F.lit(1)) / total * BACKOFF)
    pairs = pair_gains(corpus, single, share)
    by_word = (_exploded(docs, "words").join(single, "gram", "left").groupBy("id")
               .agg(F.sum("n").alias("words"), F.sum(F.col("n") * share).alias("own")))
    by_pair = _exploded(docs, "pairs", known_bits(pairs)).join(pairs, "gram").groupBy("id").agg(F.sum(F.col("n") * F.col("gain")).alias("more"))
    by_word, by_pair = stored(by_word, "word-scores"), stored(by_pair, "pair-scores")
    score = F.coalesce("own", F.lit(0.0)) + F.coalesce("more", F.lit(0.0))
    return (docs.select("id").distinct().join(by_word, "id", "left").join(by_pair, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("words", F.lit(0)).alias("words"), score.alias("log_score"),
                    F.when(F.col("words") > 0, score / F.col("words")).alias("per_word")))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stupid-backoff scores of all documents by counts over all of them."""
    return score_texts(read(spark, root, "documents"))
