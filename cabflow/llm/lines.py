"""Lines that many documents share, dropped from all of them but one.

Every line is taken out with its place and a hash of its normal form. Hashes
are counted over documents, and the places of lines above the limit come back
to their document, which is put together again from the lines that stay. The
text of a line never moves by itself. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.store import read, stored

SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: str) -> Column:
    """A line without white space around it, with A-Z as a-z."""
    return F.btrim(F.translate(line, UPPER, UPPER.lower()), F.lit(SPACE))


def drop_shared_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Replaces texts by their lines that are not shared, and adds ``n_lines, n_dropped``.

    Lines with equal keys (see :func:`line_key`) are the same. A key of at
    least ``least_chars`` characters found in at least ``least_docs`` documents
    loses all its lines, except in the document with the largest id that holds
    it. The other lines stay as they are, in their order. A null or empty text
    is one empty line, and so is what is left of a text that loses all lines.
    Rows with one id are one document. Rows without an id neither count nor
    lose lines. Columns of ``docs`` named like an added one are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    # the rows of one id can differ in text, and then have their own places
    named = docs.withColumns({"_id": F.col(id_column), "_text": F.xxhash64(F.lit(1), text_column),
                              "_lines": F.split(text_column, "\n")}).drop(text_column)
    lines = (named.where("_id is not null").select("_id", "_text", F.posexplode("_lines").alias("_place", "_line"))
             .withColumn("_key", line_key("_line")).where(F.char_length("_key") >= least_chars)
             # two hashes with their own starts, as 64 bits are too few for the lines of a large corpus
             .select("_id", "_text", "_place", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit(2), "_key").alias("_h2")))
    lines = stored(lines, "lines")
    shared = (lines.select("_h1", "_h2", "_id").distinct().groupBy("_h1", "_h2")
              .agg(F.count("*").alias("_docs"), F.max("_id").alias("_keeper")).where(F.col("_docs") >= least_docs)
              .drop("_docs"))
    dropped = (lines.join(stored(shared, "shared-lines"), ["_h1", "_h2"]).where("_id <> _keeper")
               .groupBy("_id", "_text").agg(F.collect_set("_place").alias("_dropped")))
    found = named.join(stored(dropped, "dropped-lines"), ["_id", "_text"], "left")
    # lines are split before the join, so that looking one up does not split the text again
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    kept = F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(F.transform(places, lambda at: F.col("_lines")[at]))
    count = lambda lines, none: F.when(F.col(lines).isNull(), none).otherwise(F.size(lines)).cast("long")
    return found.select(*[F.array_join(kept, "\n").alias(c) if c == text_column else F.col(c) for c in docs.columns],
                        count("_lines", 1).alias("n_lines"), count("_dropped", 0).alias("n_dropped"))


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents without shared lines: ``doc_id, n_lines, n_dropped, kept_sha256``."""
    kept = drop_shared_lines(read(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
