"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cabflow.llm import (
    backoff, decontaminate, language, mixing, neighbours, ngram_join, quality, shards, store, tokens, toxicity,
)

SCHEMA = "doc_id long, text string, source string, size string, n string, shard string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def invented(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = invented(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    rows = [None, "", "   \n\t ", "one", "One", "one two", base, base.upper(), near, base, invented(2, 30_000),
            "a  b   c\n\nd", "é ü 日本 ß!", "<|endoftext|> x", base + " " + invented(3, 120)]
    return rows + [invented(i, 5 + i % 50) for i in range(10, 90)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd texts, with extra columns named like those that operators add."""
    rows = [(i * 3, t, [None, "a", "b", "B"][i % 4], "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_whole_and_gapless(docs, empty, texts):
    rows = shards.shard_by_bytes(docs.where("doc_id <> 30"), 4).toPandas()
    assert len(rows) == len(texts) - 1
    sizes = [len((t or "").encode()) + 1 for i, t in enumerate(texts) if i != 10]
    held = {s: sum(sizes[i - (i > 10)] for i in g["doc_id"] // 3) for s, g in rows.groupby("shard")}
    assert max(held.values()) - min(held.values()) < 2 * max(sizes)
    for _, group in rows.groupby("shard"):
        assert sorted(group["slot"]) == list(range(len(group)))
    assert shards.shard_by_bytes(empty, 4).count() == 0


def test_one_text_over_many_shards(spark):
    copies = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    counts = [r["count"] for r in shards.shard_by_bytes(copies, 8).groupBy("shard").count().collect()]
    assert len(counts) == 8 and max(counts) - min(counts) <= 20


def test_mix_meets_targets(spark, docs, empty):
    rows = [(i, invented(i, 20 + i % 90), "s%d" % (i % 3 if i % 10 else 7)) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(frame)
    found = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.first("target").alias("t"),
                                        F.first("source_size").alias("s"), F.max("repeats").alias("most")).toPandas()
    assert (abs(found["taken"] / found["t"] - 1) < 0.02).all() and found["most"].max() <= 3
    assert (found["t"] <= 3 * found["s"] + 1e-6).all() and abs(found["t"].sum() / found["s"].sum() - 1) < 1e-9
    own = frame.withColumns({"size": F.lit("own"), "target": F.lit("kept")})
    taken = mixing.emit_mix(own)
    assert taken.columns == own.columns and taken.where("size = 'own' and target = 'kept'").count() == mixed.agg(F.sum("repeats")).first()[0]
    odd = mixing.mix_sources(docs).toPandas()
    assert len(odd) == docs.count() and odd["target"].notna().all()
    assert mixing.mix_sources(empty).count() == 0


def test_targets_equal_a_simple_loop(spark):
    """Sources of random sizes, many of them equal, against sharing out by hand."""
    rng = random.Random(6)
    for _ in range(12):
        sizes = {f"s{i}": rng.choice([0, 1000, 1000, 2000, 5000, rng.randint(1, 90_000)]) for i in range(rng.randint(1, 9))}
        weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
        capped: dict[str, float] = {}
        while True:
            left = sum(sizes.values()) - sum(capped.values())
            free = {s: left * weight[s] / sum(w for o, w in weight.items() if o not in capped) for s in sizes if s not in capped}
            above = {s: 3.0 * sizes[s] for s, t in free.items() if t > 3 * sizes[s]}
            if not above:
                break
            capped |= above
        frame = spark.createDataFrame(list(sizes.items()), "_source string, _total long")
        found = {r["_source"]: r["_target"] for r in mixing.source_targets(frame, (5, 2, 1), 3).collect()}
        assert found == pytest.approx(capped | free) and sum(found.values()) == pytest.approx(sum(sizes.values()))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_token_files_round_trip(docs, empty, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = {r["doc_id"]: tuple(r)[1:] for r in tokens.tokenize(docs, TOKENIZER).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[i * 3] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert tokens.tokenize(empty, TOKENIZER).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_token_files_are_written_in_small_batches(scratch_dir):
    """A writer holds a batch several times over, so batches must not grow with the file."""
    texts = iter([(1, "a b " * 400_000)])
    path = f"{scratch_dir}/part-0.arrow"
    _, n_tokens = tokens._write_part(texts, pafs.LocalFileSystem(), path, tokens.encoder_of(TOKENIZER), 2048, 0)
    with pa.memory_map(path) as f:
        file = pa.ipc.open_file(f)
        batches = [file.get_batch(i) for i in range(file.num_record_batches)]
        assert sum(b.column("mask").flatten().true_count for b in batches) == n_tokens > 800_000
        assert max(b.nbytes for b in batches) < 1_200_000


def test_texts_reach_python_in_small_batches(spark, small):
    """Texts are long, and several batches of them are in memory at a time."""
    before = spark.conf.get(store.BATCH_ROWS)
    try:
        for given, most in (("10000", 2000), ("0", 2000), ("500", 500)):
            spark.conf.set(store.BATCH_ROWS, given)
            store.read(spark, small, "documents")
            sizes = spark.range(0, 5000, 1, 1).mapInArrow(
                lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
            assert max(r.n for r in sizes.collect()) == most
    finally:
        spark.conf.set(store.BATCH_ROWS, before)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_shingle_join_equals_brute_force(spark, docs, empty, texts, size, percent):
    rng = random.Random(4)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    for family in range(12):  # near copies on both sides of the threshold
        base = invented(500 + family, 90).split()
        for _ in range(12):
            own = list(base)
            for _ in range(rng.randint(0, 6)):
                own[rng.randrange(len(own))] = invented(rng.randrange(10**6), 1)
            rows.append((1000 + len(rows), " ".join(own)))
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    own = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and own[a] != own[b]:
            low, high = sorted((own[a], own[b]))
            own = {k: low if v == high else v for k, v in own.items()}
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), own[i]) for i, s in sets.items()}
    assert ngram_join.similar_documents(empty).count() == 0


def test_pairs_apart_meet_by_place_and_once(spark):
    """Sets of 100 that share only common members, after 12 of their own or after one: few can be similar."""
    rows = [(gram, gram - 1 if gram else None, rep, 100, place + gram, rep)
            for rep in range(40) for place in [1 if rep < 2 else 12] for gram in range(3)]
    apart = spark.createDataFrame(rows, "gram long, last long, rep long, n int, place int, part long")
    assert [tuple(r) for r in ngram_join._pairs_apart(apart, 90).collect()] == [(1, 0)]


@pytest.mark.parametrize("percent", [50, 80, 90, 99, 100])
def test_texts_are_sent_to_few_size_levels(spark, percent):
    """However large a text is and whatever share is asked for, its partners' sizes span few levels."""
    sizes = spark.range(1, 20_000, 7).select(F.col("id").alias("n"), F.ceil(F.col("id") * percent / 100).alias("least"))
    levels = ngram_join._level(F.col("n"), percent) - ngram_join._level(F.col("least"), percent) + 1
    low, high = sizes.agg(F.min(levels), F.max(levels)).first()
    assert low >= 1 and high <= ngram_join.LEVELS + 2


def test_leaks_within_the_edit_budget(spark, docs, empty):
    passage = invented(900, 40)
    edited = passage[:50] + "zz" + passage[51:120] + passage[121:]
    wrong = "".join(c if i % 6 else "z" for i, c in enumerate(passage))
    rows = [(1, invented(1, 200) + " " + passage.upper() + " end"), (2, edited), (3, wrong), (4, None), (5, passage[:60])]
    bench = spark.createDataFrame([(7, passage), (8, None), (9, "short"), (10, invented(901, 60))], "item_id long, text string")
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(frame, bench).collect()}
    assert found == {(1, 7), (2, 7)}
    assert {r["doc_id"] for r in decontaminate.without_leaks(frame, bench).collect()} == {3, 4, 5}
    assert decontaminate.find_leaks(docs, bench).count() == 0 and decontaminate.find_leaks(empty, bench).count() == 0
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0


def test_quotations_from_anywhere_in_an_item(spark):
    item, middle, short = invented(910, 60)[:233], invented(914, 60)[:150], invented(911, 40)[:119]
    quotes = [item[41:191], *(item[i:i + 120] for i in range(len(item) - 119))]
    edited = short[:45] + "".join("z" if i % 6 == 0 else c for i, c in enumerate(short[45:75])) + short[75:]
    rows = [(i, f"{invented(912, 30)} {q} {invented(913, 30)}") for i, q in enumerate([*quotes, middle[15:135], edited])]
    bench = spark.createDataFrame([(1, item), (2, middle), (3, short)], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    n = len(quotes)
    assert {(r["doc_id"], r["item_id"]) for r in found} == {*((i, 1) for i in range(n)), (n, 2), (n + 1, 3)}


def test_neighbours_recall_and_ties(spark):
    x = np.random.default_rng(1).normal(size=(3000, 24)).astype(np.float32)
    x[100:400] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24),
                                                         (5003, [None] * 24), (5004, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, frame.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for q, group in found.groupby("query_id"):
        score = (x.astype(float) * x[q].astype(float)).sum(1)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(len(x)), -score))[:20]) & set(group["vec_id"]))
    assert found["query_id"].nunique() == 150 and hits / len(found) > 0.9
    assert found[found["query_id"] == 100].sort_values("rank")["vec_id"].tolist() == list(range(101, 121))
    assert neighbours.nearest(frame.limit(0), frame).count() == 0


@pytest.mark.parametrize("known", [None, 20])
def test_backoff_equals_counts(docs, empty, texts, known):
    """By the counts of all texts, and by those of the first 20, which lack words and pairs of the others."""
    from collections import Counter
    split = {i * 3: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in enumerate(texts)}
    corpus = [words for i, words in split.items() if known is None or i < known * 3]
    one = Counter(w for words in corpus for w in words)
    two = Counter(p for words in corpus for p in zip(words, words[1:]))
    total = sum(one.values())
    for r in backoff.score_texts(docs, known and docs.where(F.col("doc_id") < known * 3)).collect():
        words = split[r["doc_id"]]
        want = sum(np.log(two[a, w] / one[a]) if two[a, w] else np.log(0.4 * max(one[w], 1) / total)
                   for a, w in zip([None, *words], words))
        assert r["words"] == len(words) and r["log_score"] == pytest.approx(want, abs=1e-6)
    assert backoff.score_texts(empty).count() == 0


def test_backoff_sends_packed_words(docs, texts, monkeypatch):
    """Words and pairs travel packed by block and range of hashes, and how they are packed leaves scores as they are."""
    want = {r["doc_id"]: r["log_score"] for r in backoff.score_texts(docs).collect()}
    sent = backoff._packed(docs.select(F.col("doc_id").alias("id"), "text"), 3, 0)
    assert sent.count() <= 5 * 3 and sent.where("ids is not null").count() <= 5
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(backoff, "BLOCK_TEXTS", 7)
    monkeypatch.setattr(backoff, "RANGE_BYTES", 10_000)
    found = {r["doc_id"]: r["log_score"] for r in backoff.score_texts(docs).collect()}
    assert len(found) == len(texts) and found == pytest.approx(want, abs=1e-6)


@pytest.mark.parametrize("job,label,least", [(quality.score_documents, "quality", 0.95), (toxicity.score_documents, "toxic", 0.93)])
def test_held_out_accuracy(spark, medium, job, label, least):
    found = job(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert len(found) > 50 and (found["predicted"] == found[label]).mean() >= least
    assert found["score"].between(0, 1).all()


def test_languages_of_held_out_texts(spark, medium, docs, empty):
    read = spark.read.parquet(f"{medium}/documents.parquet")
    found = language.identify_documents(spark, medium).join(read, "doc_id").where("held_out").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.97
    none = language.identify(docs, language.fit_languages(empty.withColumn("lang", F.lit("x"))))
    assert {r["lang_pred"] for r in none.collect()} == {"und"}


def test_models_without_labels_and_odd_texts(spark, docs, empty):
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert quality.fit_quality(docs, labels) is None
    assert quality.score_quality(docs, None).count() == docs.count() and quality.score_quality(empty, None).count() == 0
    model = toxicity.fit_toxicity(docs, labels)
    assert toxicity.score_toxicity(docs, model).where("score >= 0.5").count() == 0


def test_clauses_are_weighed_by_context():
    model = toxicity.ToxicityModel({"fool$": 1.0, "scoundr": 1.0})
    kinds = lambda text: [k for k, v in zip(toxicity.OUTPUTS, model.clauses(text)) if v]
    assert kinds("What a fool.") == ["insult"] and kinds("You scoundrels!") == ["aimed insult"]
    assert kinds("He is not a fool.") == ["negated insult"] and kinds("The paper called it a fool thing") == ["reported insult"]
    assert kinds("I will hurt you. Foolish.") == ["threat"]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_pipeline_keeps_columns_between_stages(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns, name
    assert corpus_pipeline.run(spark, small).count() > 0
