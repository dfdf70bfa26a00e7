"""Bounded samples of labelled documents, for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.store import stored


def fold(id_column: str, folds: int) -> Column:
    """Fold of a document, from the checksum of its id written as text."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def bounded_sample(rows: DataFrame, per_label: int, label: str = "label", id_column: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of their ids.

    All rows of a rarer label stay. Rows without a label are left out. The
    choice does not depend on how the rows are laid out.
    """
    known = rows.where(F.col(label).isNotNull())
    counts = stored(known.groupBy(F.col(label).alias("_label")).count(), "label-counts")
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit(11)), F.lit(1_000_000))
    return (known.join(counts, F.col(label) == F.col("_label"))
            .where(draw * F.col("count") < F.lit(1_000_000 * per_label)).select(*rows.columns))
