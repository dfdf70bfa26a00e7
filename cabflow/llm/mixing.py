"""Mixing sources to target weights by repeating documents.

Words are summed for each source, the wanted shares give each source a
repetition rate, and a document is emitted ``floor(rate)`` times, plus one
copy drawn with a probability equal to the fraction. Draws are hashes of the
document's id, so that reruns agree and no row needs to move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.store import read, stored

BINS = 4096


def count_words(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Target words of each source, from ``_source`` and ``_total`` (one row per source).

    Sources in order of code points, null last, take the ``weights`` in turn
    and share all words. A target stops at ``max_repeats`` times the source's
    words; what is above is shared among the others by weight, until no
    target is above. In the order of ``room / weight`` the capped sources come
    first, so one pass of running sums finds them.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    shares = sizes.withColumns({"_weight": weight}).withColumn("_room", F.col("_total") * float(max_repeats))
    by_room = everything.orderBy(F.col("_room") / F.col("_weight"), F.col("_source").asc_nulls_last())
    before, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("_total").over(everything) - F.coalesce(F.sum("_room").over(before), F.lit(0.0)))
             / F.sum("_weight").over(rest))
    shares = shares.withColumn("_level", level)
    shares = shares.withColumn("_turn", F.row_number().over(by_room))
    # the first source that its share does not fill sets the level for all after it, also for those with an equal ratio
    free = F.min(F.when(F.col("_level") * F.col("_weight") <= F.col("_room"), F.struct(
        "_turn", F.col("_level").alias("level")))).over(everything)
    return shares.select("_source", "_total", F.least("_room", F.coalesce(free["level"] * F.col("_weight"), "_room"))
                         .alias("_target"))


def _mixed(docs: DataFrame, weights: Sequence[float], max_repeats: float, id_column: str, text_column: str,
           source_column: str, seed: int) -> DataFrame:
    """``docs`` with ``_size, _total, _target, _repeats``; see :func:`mix_sources`."""
    drawn = F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(BINS))
    sized = docs.withColumns({"_size": count_words(text_column), "_bin": drawn})
    bins = stored(sized.groupBy(F.col(source_column).alias("_source"), "_bin").agg(F.sum("_size").alias("_words")),
                  "mix-bins")
    targets = source_targets(bins.groupBy("_source").agg(F.sum("_words").alias("_total")), weights, max_repeats)
    rate = F.when(F.col("_total") > 0, F.least(F.col("_target") / F.col("_total"), F.lit(float(max_repeats)))).otherwise(0.0)
    targets = targets.withColumn("_rate", rate).withColumn("_whole", F.floor("_rate"))
    same = F.col("_source").eqNullSafe(F.col("_of"))
    running = F.sum("_words").over(Window.partitionBy("_of").orderBy("_bin"))
    wanted = (F.col("_rate") - F.col("_whole")) * F.col("_total")
    cuts = (bins.withColumnRenamed("_source", "_of").withColumn("_running", running).join(targets, same)
            .groupBy("_source", "_total", "_target", "_whole")
            .agg(F.min(F.struct(F.abs(F.col("_running") - wanted).alias("gap"), F.col("_bin").alias("bin"))).alias("near"),
                 F.first(wanted).alias("_wanted")))
    cutoff = F.when(F.col("near.gap") < F.col("_wanted"), F.col("near.bin")).otherwise(F.lit(-1))
    # one row per source; as a stored table its size is known, and Spark broadcasts it only if it is small
    rates = stored(cuts.select("_source", "_total", "_target", "_whole", cutoff.alias("_cutoff")), "mix-rates")
    repeats = (F.col("_whole") + (F.col("_bin") <= F.col("_cutoff")).cast("int")).cast("int")
    return (sized.join(rates, F.col(source_column).eqNullSafe(F.col("_source")))
            .select(*docs.columns, "_size", "_total", "_target", repeats.alias("_repeats")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                seed: int = 7) -> DataFrame:
    """Adds ``size, source_size, target, repeats`` to the rows of ``docs``.

    ``repeats`` says how often the mix takes the document: 0 or more times,
    never above ``max_repeats``. The cutoff of the draws is moved from the
    fraction to the nearest of 4096 hash bins where the drawn words meet the
    fraction of the source's words, as a few long documents would otherwise
    throw a small source off its target. Sources without words have target 0
    and their documents are not taken. Null is a source of its own. Repeated
    rows share one draw. Columns of ``docs`` named like an added one are replaced.
    """
    added = {"_size": "size", "_total": "source_size", "_target": "target", "_repeats": "repeats"}
    mixed = _mixed(docs, weights, max_repeats, id_column, text_column, source_column, seed)
    return mixed.select(*[c for c in docs.columns if c not in added.values()], *[F.col(c).alias(n) for c, n in added.items()])


def emit_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3, id_column: str = "doc_id",
             text_column: str = "text", source_column: str = "source", seed: int = 7) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix_sources` takes it, with its own columns."""
    mixed = _mixed(docs, weights, max_repeats, id_column, text_column, source_column, seed)
    return (mixed.where("_repeats > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_repeats"))))
            .select(*docs.columns))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources takes from each document.

    Returns ``doc_id, size, source_size, target, taken``.
    """
    docs = read(spark, root, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("repeats")).alias("taken"))
