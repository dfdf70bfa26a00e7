"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed byte trigrams of its
words. The labelled vectors of each language are clustered, and a new text
takes the language of the centroid with the largest cosine. A text that lies
farther from its centroid than nearly all training texts did is flagged as
rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.samples import bounded_sample, fold
from cabflow.llm.store import read
from cabflow.llm.textbytes import LOWER, Slice, slices

BITS = 11
UNKNOWN = "und"
_LETTER = np.zeros(256, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def trigram_counts(part: Slice) -> np.ndarray:
    """Hashed trigram counts, one row per text; all that is not a letter counts as a space."""
    n = len(part)
    if len(part.data) < 3:
        return np.zeros((n, 1 << BITS), np.float32)
    c = _LETTER[LOWER[part.data]]
    h = ((c[:-2] * np.uint32(0x9E3779B1) + c[1:-1]) * np.uint32(0x85EBCA77) + c[2:]) * np.uint32(0xC2B2AE3D)
    doc = np.repeat(np.arange(n), np.diff(part.starts))
    keep = (c[1:-1] > 0) & (doc[:-2] == doc[2:])
    cells = doc[:-2][keep] * (1 << BITS) + (h[keep] >> np.uint32(32 - BITS))
    return np.bincount(cells, minlength=n << BITS).reshape(n, -1).astype(np.float32)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """Centroids with their languages, the weights of trigrams and the least cosine that each centroid accepts."""

    languages: list[str]
    of: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.idf)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number, cosine and whether the text is too far away, for each row."""
        cosine = self.vectors(counts) @ self.centroids.T
        best = cosine.argmax(1)
        top = cosine[np.arange(len(best)), best]
        return self.of[best], top, top < self.least[best]


def _clusters(x: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Spherical k-means from evenly spaced starts."""
    centers = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(steps):
        own = (x @ centers.T).argmax(1)
        centers = unit(np.stack([x[own == j].sum(0) if (own == j).any() else centers[j] for j in range(len(centers))]))
    return centers


def fit_languages(rows: DataFrame, per_language: int = 400, clusters: int = 4, text_column: str = "text",
                  language_column: str = "lang", id_column: str = "doc_id") -> LanguageModel | None:
    """Learns from about ``per_language`` texts of each language; None if there are none.

    The sample, of ``per_language`` small vectors for each language, is fitted
    on Spark's driver.
    """
    sample = bounded_sample(rows.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                                        F.col(language_column).alias("label")).where(F.col("text").rlike(r"\p{L}")),
                            per_language)

    def count(batches):
        for b in batches:
            for part in slices(b.column("text")):
                counts = np.minimum(trigram_counts(part), 65535).astype("<u2")
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id")[part.first:part.last].cast(pa.string()), b.column("label")[part.first:part.last],
                     pa.array([x.tobytes() for x in counts], pa.binary())], names=["id", "label", "counts"])

    found = sample.mapInArrow(count, "id string, label string, counts binary").toPandas().sort_values(["label", "id"])
    if not len(found):
        return None
    counts = np.stack([np.frombuffer(x, "<u2") for x in found["counts"]]).astype(np.float32)
    model = LanguageModel(sorted(found["label"].unique()), np.zeros(0, int), np.zeros((0, 0)),
                          np.log((len(counts) + 1) / ((counts > 0).sum(0) + 1)).astype(np.float32) + np.float32(0.1), np.zeros(0))
    x = model.vectors(counts)
    of, centers, least = [], [], []
    for i, language in enumerate(model.languages):
        own = x[(found["label"] == language).to_numpy()]
        c = _clusters(own, clusters)
        cosine = own @ c.T
        of += [i] * len(c)
        centers.append(c)
        for j in range(len(c)):
            mine = cosine[cosine.argmax(1) == j, j]
            least.append(np.quantile(mine, 0.005) * 0.5 if len(mine) else 0.0)
    model.of, model.centroids, model.least = np.array(of), np.concatenate(centers), np.array(least)
    return model


def identify(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """Language of every whole text: id, ``lang_pred, score, rejected``.

    ``score`` is the cosine to the nearest centroid, 0 to 1. A text that is
    null or has no letter gets ``und`` and 0, as does every text if the model
    has learned nothing. Repeated rows are judged alike; other columns are ignored.
    """
    sent = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def judge(batches):
        for b in batches:
            for part in slices(b.column("text")):
                letters = b.column("letters")[part.first:part.last].to_numpy(zero_copy_only=False)
                language, score, far = np.zeros(len(part), int), np.zeros(len(part)), np.ones(len(part), bool)
                if model:
                    language, score, far = model.nearest(trigram_counts(part))
                known = letters & bool(model)
                yield pa.RecordBatch.from_arrays(
                    [b.column("id")[part.first:part.last],
                     pa.array([model.languages[i] if k else UNKNOWN for i, k in zip(language, known)], pa.string()),
                     pa.array(np.where(known, np.clip(score, 0, 1), 0.0).astype(float)), pa.array(far | ~known)],
                    names=["id", "lang_pred", "score", "rejected"])

    kind = sent.schema["id"].dataType.simpleString()
    return sent.mapInArrow(judge, f"id {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed(
        "id", id_column)


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all documents; a quarter of them is never learned from.

    Returns ``doc_id, held_out, lang_pred, score, rejected``.
    """
    docs = read(spark, root, "documents")
    model = fit_languages(docs.where(fold("doc_id", 4) != 2))
    return identify(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                                        "lang_pred", "score", "rejected")
