"""Documents that share most of their word shingles, by a grouped prefix join.

The shingles of every text are put in one fixed order, rare ones first. If two
texts are similar enough, the beginnings of their ordered sets share members,
so only texts that meet in such a prefix are compared. Texts with equal sets
count as one, and those with equal size and prefix form a group that enters
the join once; its members are compared when groups have met.

All that is wanted is who is linked with whom through others. So each shared
shingle first pairs its texts only with the one that has the fewest rarer
shingles, which in a group of near copies is the least edited one. The
remaining pairs are compared just where they would connect separate
components. Texts that no edit budget allows to be similar do not meet there:
the first shingle that two similar texts share lies so early in both that a
text with many edits of its own has none of the common ones in that place.
This keeps large groups of near copies from being compared pair by pair, and
loses no link.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.components import connected
from cabflow.llm.store import read, stored
from cabflow.llm.textbytes import Slice, distinct, lists, mix, shingles, slices, words

#: Similar texts share at least this many members of their prefixes, which are longer by one less.
MEETINGS = 4
SAMPLE = 10_000
COMMON = 200_000
#: The sizes that a text's partners can have span about this many levels. The text is sent once to each of them.
LEVELS = 8


def _sets(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    return distinct(*shingles(words(part, lower=True), size))


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes that several of about 10,000 sampled texts share, the most frequent last.

    They only move to the end of the common order, which makes the join faster.
    Its result is the same for any order.
    """
    rows = docs.count()
    sample = docs.where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1_000_000)) * F.lit(rows) < F.lit(1_000_000 * SAMPLE))

    def count(batches):
        for b in batches:
            for part in slices(b.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(_sets(part, size)[1].view(np.int64))], names=["gram"])

    found = (sample.select("text").mapInArrow(count, "gram long").groupBy("gram").count().where("count > 2")
             .orderBy(F.desc("count"), "gram").limit(COMMON).select("gram").toPandas())
    return found["gram"].to_numpy()[::-1].copy().view(np.uint64)


def signatures(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """Set size, a 128-bit hash of the set, and its prefix in the common order: ``id, n, s1, s2, prefix``."""
    by_hash = np.argsort(common)
    known = common[by_hash]

    def sign(batches):
        for b in batches:
            for part in slices(b.column("text")):
                doc, h = _sets(part, size)
                n = np.bincount(doc, minlength=len(part))
                starts = np.concatenate(([0], np.cumsum(n)))[:-1]
                sums = np.zeros((2, len(part)), np.uint64)
                rank = np.zeros(len(h), np.int64)
                if len(h):
                    for i in range(2):
                        sums[i, n > 0] = np.add.reduceat(mix(h ^ np.uint64(0x5851F42D4C957F2D * (i + 1) % 2**64)), starts[n > 0])
                    if len(known):
                        at = np.minimum(np.searchsorted(known, h), len(known) - 1)
                        rank = np.where(known[at] == h, by_hash[at] + 1, 0)
                order = np.lexsort((h, rank, doc))
                place = np.arange(len(h)) - starts[doc]
                keep = place < (n - -(-n * percent // 100) + MEETINGS)[doc]
                yield pa.RecordBatch.from_arrays(
                    [b.column("id")[part.first:part.last], pa.array(n.astype(np.int32)),
                     *(pa.array(s.view(np.int64)) for s in sums),
                     lists(h[order][keep].view(np.int64), doc[keep], len(part), pa.int64())],
                    names=["id", "n", "s1", "s2", "prefix"])

    return docs.mapInArrow(sign, "id long, n int, s1 long, s2 long, prefix array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """All distinct shingles of each text: ``id, grams``."""
    def collect(batches):
        for b in batches:
            for part in slices(b.column("text")):
                doc, h = _sets(part, size)
                yield pa.RecordBatch.from_arrays([b.column("id")[part.first:part.last],
                                                  lists(h.view(np.int64), doc, len(part), pa.int64())],
                                                 names=["id", "grams"])

    return docs.mapInArrow(collect, "id long, grams array<long>")


def _overlap(percent: int, a: str, b: str):
    """Shingles that two sets of these sizes must share."""
    return F.ceil((F.col(a) + F.col(b)) * F.lit(percent) / F.lit(100.0 + percent) - 1e-9)


def _meeting(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose prefixes share as many members as similar texts must."""
    side = lambda end: classes.select(F.col("rep").alias(end), F.col("n").alias(f"n{end}"), F.col("prefix").alias(f"p{end}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.size(F.array_intersect("pa", "pb")) >= F.least(F.lit(MEETINGS), _overlap(percent, "na", "nb")))
            .select("a", "b"))


def _level(n: Column, percent: int) -> Column:
    """Sizes by ranges of equal ratio; a share of 100% has those of 99%."""
    return F.floor(F.log(n.cast("double")) * F.lit(LEVELS / log(100 / min(percent, 99)))).cast("int")


def _pairs_apart(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different parts that can be similar by the place of a shared member.

    The first member that two similar sets share is followed by all others that
    they share. So its place leaves a bound on the other set's size, by which
    the larger set looks only among smaller ones of the levels that are possible.
    Where both also have the same member (``last``) before it, it is not the first.
    """
    n, place = F.col("n"), F.col("place")
    most = F.least(n, F.floor((n - place) * F.lit((100 + percent) / percent) + 1e-6) - n)
    least = F.ceil(n * F.lit(percent / 100) - 1e-6)
    larger = (apart.where(most >= least)
              .withColumn("level", F.explode(F.sequence(_level(least, percent), _level(most, percent)))))
    smaller = (apart.where(place <= n - _overlap(percent, "n", "n"))
               .select("gram", _level(n, percent).alias("level"), *(F.col(c).alias(c + "2") for c in ("last", "rep", "n", "place", "part"))))
    overlap = _overlap(percent, "n", "n2")
    return (larger.join(smaller, ["gram", "level"])
            .where("part <> part2 and (n > n2 or n = n2 and rep > rep2)").where(F.col("n2") * 100 >= n * percent)
            .where("last is null or last2 is null or last <> last2")
            .where((place <= n - overlap) & (F.col("place2") <= F.col("n2") - overlap))
            .select(F.col("rep").alias("a"), F.col("rep2").alias("b")).distinct())


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose whole sets are similar enough."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidates")
    sets = stored(shingle_sets(docs.join(ids, "id", "left_semi"), size), "sets")
    left, right = sets.toDF("a", "ga"), sets.toDF("b", "gb")
    shared = F.size(F.array_intersect("ga", "gb"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumns({"_shared": shared, "_all": F.size("ga") + F.size("gb")})
            .where(F.col("_shared") * 100 >= (F.col("_all") - F.col("_shared")) * percent).select("a", "b"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Components of texts linked by similar shingle sets: id, ``n_shingles, component_id``.

    Two texts are linked if the shared part of their sets of ``size``-word
    shingles is at least ``percent`` of all their shingles; A-Z count as a-z. A
    text with fewer words has its whole sequence as one shingle. A component is
    named by its smallest id. Null texts and texts without words have no
    shingles and no links. Every input row gives one row, repeated rows too;
    other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(signatures(docs, size, percent, common_shingles(docs, size)), "signatures")
    # equal sets count as one, and equal sizes and prefixes as one group
    classes = stored(
        signed.where("n > 0").groupBy("n", "s1", "s2").agg(F.min_by(F.struct("id", "prefix"), "id").alias("one"))
        .select("n", "s1", "s2", F.col("one.id").alias("rep"), F.col("one.prefix").alias("prefix")), "classes")
    same_prefix = ["n", F.xxhash64("prefix").alias("key")]
    groups = stored(classes.groupBy(*same_prefix).agg(
        F.min_by(F.struct("rep", "prefix"), "rep").alias("one"), F.count("*").alias("members")), "groups")
    with_last = F.transform("one.prefix", lambda gram, i: F.struct(gram.alias("gram"), F.get("one.prefix", i - 1).alias("last")))
    places = (groups.select("n", "members", F.col("one.rep").alias("lead"), F.posexplode(with_last).alias("place", "at"))
              .select("n", "members", "lead", "place", "at.gram", "at.last"))
    # most shingles occur once; they are told apart before the places are shuffled, so that the disk never holds both shuffles
    hubs = stored(places.groupBy("gram").agg(F.sum("members").alias("met"), F.min(F.struct("place", "lead", "n")).alias("hub"))
                  .where("met > 1").select("gram", "hub"), "hubs")
    postings = stored(places.drop("members").join(hubs, "gram"), "postings")
    leads = groups.where("members > 1").select("n", "key", F.col("one.rep").alias("lead"))
    members = classes.select("rep", *same_prefix).join(leads, ["n", "key"]).select("lead", "rep")

    close = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * percent
    stars = (postings.where("lead <> hub.lead").where(close("n", "hub.n"))
             .select(F.col("hub.lead").alias("a"), F.col("lead").alias("b")).distinct())
    inside = members.where("lead <> rep").toDF("a", "b")
    links = stored(_verified(stored(_meeting(stars, classes, percent).union(inside), "pairs"), docs, size, percent), "links")
    parts = stored(connected(links), "components")

    # what the stars left apart: members that still meet across components
    early = F.col("place") <= F.col("n") - F.ceil(F.col("n") * F.lit(percent / 100) - 1e-6)
    expanded = (postings.where(early).drop("hub").join(members, "lead", "left").withColumn("rep", F.coalesce("rep", "lead"))
                .join(parts, F.col("rep") == F.col("node"), "left")
                .select("gram", "last", "rep", "n", "place", F.coalesce("component", "rep").alias("part")))
    mixed = expanded.groupBy("gram").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    apart = stored(expanded.join(mixed.select("gram"), "gram", "left_semi"), "apart")
    pairs = _meeting(stored(_pairs_apart(apart, percent), "meetings"), classes, percent)
    more = stored(_verified(stored(pairs, "pairs"), docs, size, percent), "links")
    if more.count():
        parts = connected(links.union(more))

    named = (classes.select("n", "s1", "s2", "rep").join(parts, F.col("rep") == F.col("node"), "left")
             .select("n", "s1", "s2", F.coalesce("component", "rep").alias("component_id")))
    return (signed.select("id", "n", "s1", "s2").join(named, ["n", "s1", "s2"], "left")
            .select(F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """Keeps the document with the smallest id of each component; columns stay as they are."""
    found = similar_documents(docs, size, percent, id_column)
    kept = found.where(F.col(id_column) == F.col("component_id")).select(id_column)
    return docs.join(kept, id_column, "left_semi")


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of all documents that share 90% of their three-word shingles."""
    return similar_documents(read(spark, root, "documents"), 3, 90)
