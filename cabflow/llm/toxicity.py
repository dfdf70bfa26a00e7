"""Toxicity by a weighted grammar of clauses.

A first transducer turns the words of a clause into symbols: insult, threat,
target, negation, reported speech, or nothing of interest. A second one is the
composition of small machines that read these symbols and remember what came
before, so that the same insult weighs differently when it is aimed at someone,
negated or quoted. Insult stems and the weight of each kind of clause are
learned from labelled documents; the words of the other symbols are listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.quality import labelled_sample, training_labels
from cabflow.llm.samples import fold
from cabflow.llm.store import read, stored
from cabflow.llm.textbytes import shingles, slices, words

#: Words of the closed classes, in English, French, German and Spanish.
TARGETS = frozenset("you your yourself he him she her they them tu vous toi du dich ihr euch er sie usted ustedes ellos".split())
NEGATIONS = frozenset("not no never isn't aren't don't won't nobody ne pas jamais nicht kein keine nie nunca jamás".split())
REPORTS = frozenset("said says wrote writes quoted claimed called reported dit écrit sagte schrieb dijo escribió".split())
INTENTS = frozenset("will shall gonna going must deserve deserves should".split())
HARMS = frozenset("kill hurt beat shoot stab burn destroy strangle murder hang".split())

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;\n]")
STEM_LENGTHS = range(3, 13)


class Machine:
    """A small transducer: ``arcs`` maps (state, symbol) to the next state; other symbols leave the state."""

    def __init__(self, arcs: dict[tuple[str, str], str]):
        self.arcs = arcs

    def step(self, state: str, symbol: str) -> str:
        return self.arcs.get((state, symbol), state)


#: What a clause remembers. Each machine starts in state "".
AIMED = Machine({("", "target"): "aimed"})
NEGATED = Machine({("", "negation"): "negated", ("negated", "insult"): "", ("negated", "threat"): ""})
REPORTED = Machine({("", "report"): "reported"})
MEANT = Machine({("", "intent"): "meant"})
COMPOSED = (AIMED, NEGATED, REPORTED, MEANT)
#: Kinds of clauses that the composition gives out, in the order of the learned weights.
OUTPUTS = ("insult", "aimed insult", "negated insult", "reported insult", "threat", "excused threat")


def run_clause(symbols: Iterable[tuple[str, float]]) -> dict[str, float]:
    """Reads the weighted symbols of a clause through all machines together.

    Gives the largest weight of each kind of finding.
    """
    states, found, late = [""] * len(COMPOSED), {}, False
    for symbol, weight in symbols:
        kind = None
        aimed, negated, reported, meant = states
        if symbol == "insult":
            kind = ("negated insult" if negated else "reported insult" if reported
                    else "aimed insult" if aimed else "insult")
        elif symbol == "threat" and (meant or aimed):
            kind = "excused threat" if negated or reported else "threat"
        if kind:
            found[kind] = max(weight, found.get(kind, 0.0))
        late = late or (symbol == "target" and "insult" in found)
        states = [m.step(s, symbol) for m, s in zip(COMPOSED, states)]
    if late:  # "idiot, you": the target follows
        found["aimed insult"] = max(found.pop("insult"), found.get("aimed insult", 0.0))
    return found


@dataclass
class ToxicityModel:
    """Insult stems with weights up to 1, and the logistic weights of the clauses.

    A stem that ends in ``$`` is a whole word; others may be followed by any ending.
    """

    stems: dict[str, float]
    weights: np.ndarray = field(default_factory=lambda: np.array([-4.0, 6, 7, 2, 1.5, 7, 0.5]))

    def __post_init__(self):
        self.open = tuple(s for s in self.stems if not s.endswith("$"))
        self.signs = sorted({s.rstrip("$") for s in self.stems} | HARMS)

    def symbol(self, word: str) -> tuple[str, float] | None:
        if word + "$" in self.stems:
            return "insult", self.stems[word + "$"]
        if self.open and word.startswith(self.open):
            return "insult", max(self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS)
        return next(((name, 1.0) for name, own in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS),
                                                   ("intent", INTENTS), ("threat", HARMS)) if word in own), None)

    def clauses(self, text: str) -> np.ndarray:
        """Summed weights of the clauses of each kind. Texts without a sign of insult or harm are passed over quickly."""
        text = text.lower()
        sums = np.zeros(len(OUTPUTS))
        if any(s in text for s in self.signs):
            for clause in CLAUSE_END.split(text):
                if any(s in clause for s in self.signs):
                    found = run_clause(s for s in map(self.symbol, WORD.findall(clause)) if s)
                    sums += [found.get(k, 0.0) for k in OUTPUTS]
        return sums

    def inputs(self, sums: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(sums)), np.minimum(sums, 3)])

    def score(self, sums: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(sums) @ self.weights, -30, 30)))


def stem_counts(sample: DataFrame) -> DataFrame:
    """Documents of each label that hold a word with each stem: ``stem, toxic, clean``."""
    def count(batches):
        for b in batches:
            seen: dict[str, list[int]] = {}
            for text, label in zip(b.column("text").to_pylist(), b.column("label").to_pylist()):
                own = set(WORD.findall((text or "").lower()))
                for stem in {w[:n] for w in own for n in STEM_LENGTHS if n <= len(w)} | {w + "$" for w in own}:
                    seen.setdefault(stem, [0, 0])[label] += 1
            # clean stems matter only where they also occur in toxic texts, which later sums find
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.string()), pa.array((v[1] for v in seen.values()), pa.int64()),
                 pa.array((v[0] for v in seen.values()), pa.int64())], names=["stem", "toxic", "clean"])

    return (sample.select("text", F.col("label").cast("int").alias("label"))
            .mapInArrow(count, "stem string, toxic long, clean long")
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def choose_stems(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Stems that mark toxic texts beyond chance, and their weights.

    A stem must be four times as frequent in toxic texts, at a significance
    that holds for all stems tried. It is made longer as long as it covers
    nearly the same texts, so that "idiot" is kept and not "idi", but the common
    beginning of many inflected forms is. Longer stems are added where their
    odds are three times as high again. The weight is the log odds, 1 for a stem that all but
    proves its text toxic.
    """
    def gain(t: int, c: int) -> float:
        share = toxic / (toxic + clean)
        return 2 * sum(x * np.log(x / ((t + c) * y)) for x, y in ((t, share), (c, 1 - share)) if x)

    def odds(t: int, c: int) -> float:
        return float(np.log((t + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1)))

    longer: dict[str, list[str]] = {}
    for stem in counts:
        longer.setdefault(stem[:-1], []).append(stem)
    found, sure = {}, 2 * np.log(100 * len(counts))
    waiting = [(s, np.log(4)) for s in counts if len(s) == STEM_LENGTHS[0] or len(s) < STEM_LENGTHS[0] and s.endswith("$")]
    while waiting:
        stem, least = waiting.pop()
        if odds(*counts[stem]) >= least and gain(*counts[stem]) >= sure:
            while near := [s for s in longer.get(stem, []) if counts[s][0] >= 0.9 * counts[stem][0]]:
                stem = near[0]
            found[stem] = min(1.0, odds(*counts[stem]) / 5)
            least = odds(*counts[stem]) + np.log(3)
        waiting += [(s, least) for s in longer.get(stem, [])]
    # a beginning that marks toxic texts only through its longer stems goes
    for stem in sorted(found, key=len, reverse=True):
        under = [s for s in found if s.startswith(stem) and s != stem]
        nearest = [s for s in under if not any(s.startswith(o) and s != o for o in under)]
        if nearest:
            t, c = (max(0, counts[stem][i] - sum(counts[s][i] for s in nearest)) for i in (0, 1))
            if odds(t, c) < np.log(4) or gain(t, c) < sure:
                del found[stem]
            else:
                found[stem] = min(1.0, odds(t, c) / 5)
    return dict(sorted(found.items()))


def fit_weights(model: ToxicityModel, sums: np.ndarray, label: np.ndarray) -> None:
    """Logistic regression by Newton steps, halved until they help; the listed weights are the prior
    that rare clauses keep."""
    x, prior, w = model.inputs(sums), model.weights.copy(), model.weights.copy()

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return np.logaddexp(0, z).sum() - label @ z + 0.25 * ((w - prior) ** 2).sum()

    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(w)),
                               x.T @ (p - label) + 0.5 * (w - prior))
        while loss(w - move) > loss(w) and np.abs(move).max() > 1e-6:
            move = move / 2
        w = w - move
    model.weights = w


def without_copies(sample: DataFrame) -> DataFrame:
    """Keeps one of the texts that share their smallest hashed run of three words, as near copies mostly do.

    Otherwise the chance words of a much copied text would pass for marks of its label.
    """
    def key(batches):
        for b in batches:
            for part in slices(b.column("text")):
                least = np.arange(len(part), dtype=np.uint64)
                doc, values = shingles(words(part, lower=True), 3)
                order = np.argsort(doc, kind="stable")
                at = np.flatnonzero(np.diff(doc[order], prepend=-1))
                if len(at):
                    least[doc[order][at]] = np.minimum.reduceat(values[order], at)
                yield pa.RecordBatch.from_arrays(
                    [b.column("text")[part.first:part.last], b.column("label")[part.first:part.last].cast(pa.int32()),
                     pa.array(least.view(np.int64))], names=["text", "label", "least"])

    return (sample.select("text", "label").mapInArrow(key, "text string, label int, least long")
            .groupBy("least").agg(F.min_by(F.struct("text", "label"), "text").alias("one")).select("one.*"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4000) -> ToxicityModel:
    """Learns from about ``per_label`` documents with each label (``labels``: ``doc_id, label``).

    The driver of Spark receives stems that at least five toxic documents of
    the sample hold, and the clause counts of the sample. Without labels the
    listed threats and weights are all the model knows.
    """
    sample = stored(without_copies(labelled_sample(docs, labels.where("label is not null"), per_label)), "toxicity-sample")
    sizes = {int(r[0]): r[1] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({})
    found = stem_counts(sample).where("toxic >= 5").where(
        F.col("toxic") * (clean + 1) > 2 * F.col("clean") * toxic).toPandas()
    counts = dict(zip(found["stem"], zip(found["toxic"].tolist(), found["clean"].tolist())))
    # every beginning of a counted stem has to be there for the search to pass it
    for stem in list(counts):
        for n in range(STEM_LENGTHS[0], len(stem)):
            counts.setdefault(stem[:n], (0, 1))
    model = ToxicityModel(choose_stems(counts, toxic, clean))

    def read_clauses(batches):
        for b in batches:
            rows = [model.clauses(t or "") for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("label").cast(pa.int32()), pa.array([r.tolist() for r in rows], pa.list_(pa.float64()))],
                                             names=["label", "counts"])

    rows = sample.select("label", "text").mapInArrow(read_clauses, "label int, counts array<double>").toPandas()
    fit_weights(model, np.stack(rows["counts"].to_list()), rows["label"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Scores every whole text by its clauses: id, ``score`` and ``clauses``, the summed weights of its clauses.

    Null and empty texts have no clause and get the lowest score. Repeated rows
    are judged alike; other columns are ignored.
    """
    def judge(batches):
        for b in batches:
            for at in range(0, b.num_rows, 512):
                part = b.slice(at, 512)
                counts = np.stack([model.clauses(t or "") for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(model.score(counts)), pa.array(counts.sum(1))],
                    names=["id", "score", "clauses"])

    sent = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = sent.schema["id"].dataType.simpleString()
    return sent.mapInArrow(judge, f"id {kind}, score double, clauses double").withColumnRenamed("id", id_column)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents: ``doc_id, held_out, score, predicted, clauses``; toxic from a score of 0.5."""
    docs = read(spark, root, "documents")
    model = fit_toxicity(docs, training_labels(read(spark, root, "labels"), "toxic", 5, 0))
    return score_toxicity(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"), "clauses")
