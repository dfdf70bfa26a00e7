"""Text quality by attention over the passages of a document.

Every passage of 64 words is encoded by how its kinds of characters follow one
another and how often its words repeat. Only documents have labels, so a gate
learns from them how much each passage counts, and the document is judged by
the weighted mean of its encoded passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.samples import bounded_sample, fold
from cabflow.llm.store import read, stored
from cabflow.llm.textbytes import Slice, distinct, slices, words

PASSAGE_WORDS = 64
#: Kinds of bytes: control, lower case, upper case, digit, blank, line feed, sentence marks, quotes and
#: brackets, exclamation mark, other symbols, bytes of letters beyond ASCII.
KINDS = 12
_KIND = np.full(256, 9, np.int64)
_KIND[:32] = 0
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 1, 2, 3
_KIND[[32, 9]], _KIND[10] = 4, 5
_KIND[[ord(c) for c in ".,;:?"]], _KIND[[ord(c) for c in "'\"()-"]], _KIND[ord("!")] = 6, 7, 8
_KIND[128:192], _KIND[192:] = 10, 11
FEATURES = KINDS * KINDS + 5


def passages(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Text number and features of each passage; a text without words has one passage of zeros."""
    found = words(part, lower=True)
    n = len(part)
    counts = np.bincount(found.doc, minlength=n)
    per_doc = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate(([0], np.cumsum(per_doc)))
    doc = np.repeat(np.arange(n), per_doc)
    x = np.zeros((first[-1], FEATURES), np.float32)
    if not len(found.doc):
        return doc, x
    place = np.arange(len(found.doc)) - np.concatenate(([0], np.cumsum(counts)))[found.doc]
    passage = first[found.doc] + place // PASSAGE_WORDS
    # a passage's bytes run from its first word to the next passage
    opens = np.flatnonzero(np.diff(passage, prepend=-1))
    begin = found.start[opens]
    of_byte = np.repeat(passage[opens], np.diff(begin, append=len(part.data)))
    kind = _KIND[part.data[begin[0]:]]
    pairs = of_byte[1:] * KINDS * KINDS + kind[:-1] * KINDS + kind[1:]
    x[:, :KINDS * KINDS] = np.bincount(pairs, minlength=len(x) * KINDS * KINDS).reshape(len(x), -1)
    x[:, :KINDS * KINDS] /= np.maximum(1, x[:, :KINDS * KINDS].sum(1, keepdims=True))
    x[:, :KINDS * KINDS] = np.sqrt(x[:, :KINDS * KINDS])
    size = np.maximum(1, np.bincount(passage, minlength=len(x)))
    again = np.zeros(len(passage), bool)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (passage[1:] == passage[:-1])
    x[:, -5] = np.bincount(passage, again, len(x)) / size
    x[:, -4] = np.bincount(distinct(passage, found.hash)[0], minlength=len(x)) / size
    x[:, -3] = np.bincount(passage, found.end - found.start, len(x)) / size / 10
    # pairs of words that the whole text repeats
    if len(found.doc) > 1:
        both = found.doc[1:] == found.doc[:-1]
        two = (found.hash[1:] * np.uint64(3) + found.hash[:-1])[both]
        once = np.bincount(distinct(found.doc[1:][both], two)[0], minlength=n)
        x[:, -2] = (once / np.maximum(1, counts - 1))[doc]
    x[:, -1] = 1
    return doc, x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder, two halves of the gate and its output, and the final weights."""

    mean: np.ndarray
    scale: np.ndarray
    parts: list[np.ndarray]

    def forward(self, x: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, dict]:
        w, v, u, g, c, b = self.parts
        h = np.tanh(x @ w)
        tv, su = np.tanh(h @ v), _sigmoid(h @ u)
        e = np.exp(np.clip((tv * su) @ g, -15, 15))
        a = e / np.bincount(doc, e, n)[doc]
        starts = np.flatnonzero(np.diff(doc, prepend=-1))
        z = np.add.reduceat(a[:, None] * h, starts)
        return _sigmoid(z @ c + b[0]), {"h": h, "tv": tv, "su": su, "a": a, "z": z, "starts": starts}

    def scores(self, doc: np.ndarray, x: np.ndarray, n: int) -> np.ndarray:
        return self.forward((x - self.mean) / self.scale, doc, n)[0]


def fit_attention(doc: np.ndarray, x: np.ndarray, label: np.ndarray, hidden: int = 24, gate: int = 8,
                  steps: int = 250, rate: float = 0.02, decay: float = 1e-3) -> AttentionModel:
    """Fits encoder, gate and weights together, by Adam on the log loss of the documents."""
    rng = np.random.default_rng(5)
    mean, scale = x.mean(0), x.std(0) + 0.02
    mean[-1], scale[-1] = 0, 1
    x = ((x - mean) / scale).astype(np.float32)
    model = AttentionModel(mean, scale, [rng.normal(0, s, d).astype(np.float32) for s, d in (
        (0.08, (x.shape[1], hidden)), (0.3, (hidden, gate)), (0.3, (hidden, gate)), (0.3, gate), (0.3, hidden), (0.1, 1))])
    first, second = [np.zeros_like(p) for p in model.parts], [np.zeros_like(p) for p in model.parts]
    n = len(label)
    for step in range(1, steps + 1):
        w, v, u, g, c, b = model.parts
        p, s = model.forward(x, doc, n)
        d_out = ((p - label) / n).astype(np.float32)
        d_z = d_out[:, None] * c
        d_a = (s["h"] * d_z[doc]).sum(1)
        d_e = s["a"] * (d_a - np.bincount(doc, s["a"] * d_a, n)[doc])
        d_gate = d_e[:, None] * g
        d_tv, d_su = d_gate * s["su"] * (1 - s["tv"] ** 2), d_gate * s["tv"] * s["su"] * (1 - s["su"])
        d_h = s["a"][:, None] * d_z[doc] + d_tv @ v.T + d_su @ u.T
        grads = [x.T @ (d_h * (1 - s["h"] ** 2)), s["h"].T @ d_tv, s["h"].T @ d_su, (s["tv"] * s["su"]).T @ d_e,
                 s["z"].T @ d_out, np.array([d_out.sum()])]
        for i, grad in enumerate(grads):
            grad = grad + decay * model.parts[i] * (i != 5)
            first[i] = 0.9 * first[i] + 0.1 * grad
            second[i] = 0.99 * second[i] + 0.01 * grad ** 2
            move = first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
            model.parts[i] = (model.parts[i] - rate * move).astype(np.float32)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``doc_id, text, label`` of about ``per_label`` documents with each label.

    They are chosen from the narrow table of labels (``doc_id, label``), so that only their texts are moved.
    """
    chosen = stored(bounded_sample(labels, per_label), "labels")
    return docs.select("doc_id", "text").join(chosen, "doc_id")


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> AttentionModel | None:
    """Learns from about ``per_label`` documents with each label (``labels``: ``doc_id, label``).

    Their passages, of 149 numbers each, are fitted on Spark's driver. A long
    text brings at most 200 passages to the fit, evenly spaced. Scores are
    chances by the proportion of the labels. None if there are no labels.
    """
    rates = {r[0]: r[1] for r in labels.where("label is not null").groupBy("label").count().collect()}
    if not rates:
        return None

    def encode(batches):
        for b in batches:
            for part in slices(b.column("text")):
                doc, x = passages(part)
                rows = [x[doc == i] for i in range(len(part))]
                rows = [r[np.linspace(0, len(r) - 1, min(200, len(r))).astype(int)] for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id")[part.first:part.last].cast(pa.string()),
                     b.column("label")[part.first:part.last].cast(pa.int32()),
                     pa.array([r.astype("<f4").tobytes() for r in rows], pa.binary())], names=["id", "label", "x"])

    found = labelled_sample(docs, labels, per_label).mapInArrow(encode, "id string, label int, x binary").toPandas()
    found = found.sort_values("id")
    if not len(found):
        return None
    rows = [np.frombuffer(x, "<f4").reshape(-1, FEATURES) for x in found["x"]]
    label = found["label"].to_numpy().astype(np.float32)
    model = fit_attention(np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows), label)
    # the sample holds the labels in other proportions than the documents do
    if len(rates) == 2:
        good = label.mean()
        model.parts[5] = model.parts[5] + np.log(rates[1] / rates[0]) - np.log(good / (1 - good))
    return model


def score_quality(docs: DataFrame, model: AttentionModel | None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Score of every whole text, 0 to 1: id and ``score``.

    Null and empty texts are scored as one empty passage. Without a model all
    score 0.5. Repeated rows are judged alike; other columns are ignored.
    """
    def judge(batches):
        for b in batches:
            for part in slices(b.column("text")):
                score = np.full(len(part), 0.5)
                if model:
                    score = model.scores(*passages(part), len(part))
                yield pa.RecordBatch.from_arrays([b.column("id")[part.first:part.last], pa.array(score.astype(float))],
                                                 names=["id", "score"])

    sent = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = sent.schema["id"].dataType.simpleString()
    return sent.mapInArrow(judge, f"id {kind}, score double").withColumnRenamed("id", id_column)


def keep_good(docs: DataFrame, model: AttentionModel | None, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """Keeps the documents that score at least ``threshold``; columns stay as they are."""
    place = docs.columns.index(text_column)

    def choose(batches):
        for b in batches:
            keep = np.ones(b.num_rows, bool)
            for part in slices(b.column(place)):
                if model:
                    keep[part.first:part.last] = model.scores(*passages(part), len(part)) >= threshold
            yield b.filter(pa.array(keep))

    return docs.mapInArrow(choose, docs.schema)


def training_labels(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """Labels outside the held-out fold: ``doc_id, label``."""
    return labels.where(fold("doc_id", folds) != held_out).select("doc_id", F.col(label).alias("label"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents: ``doc_id, held_out, score, predicted``; good from a score of 0.7."""
    docs = read(spark, root, "documents")
    model = fit_quality(docs, training_labels(read(spark, root, "labels"), "quality", 4, 2))
    return score_quality(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                                             (F.col("score") >= 0.7).cast("int").alias("predicted"))
