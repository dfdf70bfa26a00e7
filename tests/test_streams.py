"""Message decoding, re-sequencing, rolling statistics and stream-equals-batch checks."""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabflow.operators.sequence import positions_within
from cabflow.plans import stream_jobs
from cabflow.streaming import blocks, seen
from cabflow.streaming.messages import decode_messages, encode_messages, from_kafka, parse_messages
from tests.oracle import assert_same_frames, rows_of_spark


def test_positions_exact_under_skew(spark):
    # one hot key holding most rows, spread over many range partitions
    rows = [("hot" if i % 10 else f"k{i % 7}", i) for i in range(5000)]
    df = spark.createDataFrame(rows, "k string, t long")
    got = {(r["k"], r["t"]): r["pos"] for r in positions_within(df, ["k"], ["t"], partitions=16).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t"]).sort_values(["k", "t"])
    pdf["pos"] = pdf.groupby("k").cumcount() + 1
    assert got == {(k, t): p for k, t, p in pdf.itertuples(index=False)}


def _messages(spark):
    # made-up messages for the test: bad JSON, a redelivered copy, ids as text, case drift
    rows = [
        ("trips.yellow", 0, 0, "2024-01-01 00:00:00", "5", json.dumps({"PULocationID": 5, "tpep_pickup_datetime": "2024-01-01T00:00:00", "trip_distance": 1.0, "passenger_count": 1, "total_amount": 10.0})),
        ("trips.yellow", 0, 1, "2024-01-01 00:01:00", "5", '{"PULocationID": 5, "trip_distance": '),
        ("trips.yellow", 0, 1, "2024-01-01 00:01:00", "5", '{"PULocationID": 5, "trip_distance": '),
        ("trips.yellow", 0, 2, "2024-01-01 00:02:00", "79.0", json.dumps({"pulocationid": "79.0", "Trip_Distance": 2.0, "total_amount": None})),
        ("trips.highvolume", 1, 0, "2024-01-01 00:03:00", "N/A", json.dumps({"PULocationID": "N/A", "request_datetime": "2024-01-01T00:02:30", "trip_miles": 3.0})),
        ("trips.yellow", 0, 3, "2024-01-01 00:04:00", None, None),
        ("trips.yellow", 0, 4, "2024-01-01 00:05:00", "79", json.dumps({"PULocationID": 79.5, "passenger_count": 2})),
    ]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, msg_timestamp string, msg_key string, msg_value string") \
        .withColumn("msg_timestamp", F.col("msg_timestamp").cast("timestamp_ntz"))


def test_decode(spark):
    out = {(r["topic"], r["offset"]): r for r in decode_messages(_messages(spark)).collect()}
    assert len(out) == 6
    assert out[("trips.yellow", 1)]["valid"] is False
    assert out[("trips.yellow", 3)]["valid"] is False
    assert out[("trips.yellow", 2)]["pulocationid"] == 79
    assert out[("trips.yellow", 2)]["trip_distance"] == 2.0
    assert out[("trips.yellow", 4)]["pulocationid"] is None
    hv = out[("trips.highvolume", 0)]
    assert hv["source"] == "fhvhv" and hv["pulocationid"] is None
    assert str(hv["event_time"]) == "2024-01-01 00:02:30" and hv["pickup_datetime"] is None
    assert str(out[("trips.yellow", 2)]["event_time"]) == "2024-01-01 00:02:00"


def test_encode_round_trip(spark, small):
    from cabflow.plans import ingest
    trips = ingest.clean_trips(spark, small, services=("yellow",))
    msgs = encode_messages(trips)
    n = trips.count()
    assert msgs.count() == n
    assert sorted(r[0] for r in msgs.select("seq").collect()) == list(range(1, n + 1))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in trips.schema.fields)
    back = msgs.select(F.from_json("msg_value", schema).alias("t")).select("t.*")
    assert sorted(map(str, rows_of_spark(back))) == sorted(map(str, rows_of_spark(trips)))


def test_messages_are_published_in_order(spark, small, scratch_dir):
    stream_jobs.encode_trip_messages(spark, small, out=scratch_dir + "/out")
    folder = scratch_dir + "/out/topic=trips.yellow"
    seqs = [n for name in sorted(os.listdir(folder)) if name.endswith(".parquet")
            for n in pd.read_parquet(f"{folder}/{name}", columns=["seq"])["seq"]]
    assert seqs and seqs == list(range(1, len(seqs) + 1))


def _brute_rolling(pdf, key, attrs, n, skip):
    out = {}
    pdf = pdf.sort_values(["msg_timestamp", "topic", "partition", "offset"])
    for k, grp in pdf.groupby(key, sort=False):
        hist = {a: [] for a in attrs}
        for r in grp.itertuples(index=False):
            for a in attrs:
                v = getattr(r, a)
                if pd.isna(v):
                    if skip:
                        out[(r.topic, r.partition, r.offset, a)] = (None, None, None)
                        continue
                    v = 0.0
                hist[a].append(float(v))
                w = np.array(hist[a][-n:])
                out[(r.topic, r.partition, r.offset, a)] = (w.mean(), w.std(ddof=1) if len(w) > 1 else 0.0, len(w))
    return out


def _compare(rows, brute, attrs):
    assert len(rows) * len(attrs) == len(brute)
    for r in rows:
        for a in attrs:
            exp = brute[(r["topic"], r["partition"], r["offset"], a)]
            got = (r[f"{a}_mean"], r[f"{a}_std"], r[f"{a}_count"])
            if exp[0] is None:
                assert got == (None, None, None)
            else:
                assert got[2] == exp[2] and abs(got[0] - exp[0]) < 1e-9 and abs(got[1] - exp[1]) < 1e-7


ATTRS = ["trip_distance", "passenger_count", "total_amount"]


def test_rolling_matches_brute_force(spark, small):
    valid = stream_jobs.valid_messages(spark, small)
    zones = {r["LocationID"]: r["Borough"] for r in spark.read.parquet(small + "/taxi_zones.parquet").collect()}
    pdf = valid.toPandas()
    pdf["borough"] = [zones.get(z) or "Unknown" if not pd.isna(z) else "Unknown" for z in pdf["pulocationid"]]
    pdf["location"] = ["Unknown" if pd.isna(z) else str(int(z)) for z in pdf["pulocationid"]]
    for job, key, skip in [(stream_jobs.rolling_borough_stats, "borough", False),
                           (stream_jobs.rolling_location_stats, "location", True)]:
        rows = job(spark, small).collect()
        _compare(rows, _brute_rolling(pdf, key, ATTRS, 100, skip), ATTRS)


def _split_messages(spark, small, folder, parts=4):
    """Writes the message table as several files in arrival order (with a redelivered copy)."""
    msgs = spark.read.parquet(small + "/trip_messages.parquet").toPandas()
    msgs = msgs.sort_values(["msg_timestamp", "topic", "partition", "offset"]).reset_index(drop=True)
    msgs = pd.concat([msgs, msgs.iloc[[len(msgs) // 2]]]).sort_values(
        ["msg_timestamp", "topic", "partition", "offset"], kind="stable")
    os.makedirs(folder)
    for i, chunk in enumerate(np.array_split(msgs, parts)):
        spark.createDataFrame(chunk, schema=spark.read.parquet(small + "/trip_messages.parquet").schema) \
            .coalesce(1).write.parquet(f"{folder}/part{i}")
    import glob
    import shutil
    files = sorted(glob.glob(f"{folder}/part*/*.parquet"))
    root = folder + "/tables"
    os.makedirs(root + "/trip_messages")
    for i, f in enumerate(files):
        shutil.copy(f, f"{root}/trip_messages/m{i:03d}.parquet")
        os.utime(f"{root}/trip_messages/m{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    shutil.copy(small + "/taxi_zones.parquet", root + "/taxi_zones.parquet")
    return root


@pytest.mark.parametrize("kind", ["borough", "location"])
def test_stream_equals_batch_across_restart(spark, small, scratch_dir, kind):
    root = _split_messages(spark, small, scratch_dir + "/in")
    out = scratch_dir + "/out"
    job = stream_jobs.stream_borough_stats if kind == "borough" else stream_jobs.stream_location_stats
    batch = stream_jobs.rolling_borough_stats if kind == "borough" else stream_jobs.rolling_location_stats
    job(spark, root, out=out, max_files_per_trigger=1)
    again = job(spark, root, out=out, max_files_per_trigger=2)  # restart: nothing is re-emitted
    expected = batch(spark, root)
    assert_same_frames(again, expected)


def test_late_files_lose_no_message(spark, small, scratch_dir):
    root = _split_messages(spark, small, scratch_dir + "/in")
    folder = root + "/trip_messages"
    for i, name in enumerate(sorted(os.listdir(folder), reverse=True)):  # the newest messages come first
        os.utime(f"{folder}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    valid = stream_jobs.valid_messages(spark, small)
    out = scratch_dir + "/trips"
    for _ in range(2):  # the second run goes on from the first one's checkpoint
        got = stream_jobs.stream_ingest_trips(spark, root, out=out, max_files_per_trigger=1)
    assert_same_frames(got, stream_jobs.clean_messages(valid))
    got = stream_jobs.stream_top_locations(spark, root, out=scratch_dir + "/top", max_files_per_trigger=1)
    pdf = valid.toPandas()
    for side, column in (("pickup", "pulocationid"), ("dropoff", "dolocationid")):
        counts = pdf[column].dropna().astype(int).value_counts()
        want = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]
        rows = got.where(F.col("side") == side).orderBy("rank").collect()
        assert [(r["location_id"], r["trips"]) for r in rows] == want


def test_reorder_blocks(spark, small, scratch_dir):
    root = _split_messages(spark, small, scratch_dir + "/in", parts=5)
    for most in (1, 2):  # the second run finds nothing new, and the last blocks are still there
        rows = stream_jobs.stream_reorder_blocks(spark, root, out=scratch_dir + "/out", max_files_per_trigger=most).toPandas()
    valid = stream_jobs.valid_messages(spark, small)
    assert_same_frames(spark.createDataFrame(rows, blocks.SCHEMA), blocks.reorder_blocks(valid))
    valid = valid.toPandas().sort_values(["topic", "partition", "offset"])
    valid["n"] = valid.groupby(["topic", "partition"]).cumcount()
    valid["block"] = valid["n"] // 100
    valid = valid.sort_values(["topic", "partition", "block", "event_time", "offset"])
    valid["position"] = valid.groupby(["topic", "partition", "block"]).cumcount() + 1
    merged = rows.merge(valid, on=["topic", "partition", "offset"], suffixes=("", "_x"))
    assert len(merged) == len(valid) == len(rows)
    assert (merged["block"] == merged["block_x"]).all() and (merged["position"] == merged["position_x"]).all()


def test_blocks_fill_over_batches(spark, scratch_dir):
    rng = np.random.default_rng(2)
    times = pd.Timestamp("2024-01-01") + pd.to_timedelta(rng.integers(0, 50, 23), "s")
    rows = [("t", i % 2, i // 2, t.to_pydatetime()) for i, t in enumerate(times)]
    frame = lambda part: spark.createDataFrame(part, "topic string, partition int, offset long, event_time timestamp_ntz")
    passed = []
    for epoch, (low, high) in enumerate([(0, 3), (2, 4), (4, 4), (4, 17), (17, 23)]):  # with repeats and an empty one
        for _ in range(2):  # each runs again after its end
            done = [tuple(r) for r in blocks.reorder_batch(frame(rows[low:high]), scratch_dir, epoch, size=4).collect()]
        passed += done
    waiting = [tuple(r) for r in blocks.waiting_blocks(spark, scratch_dir, size=4).collect()]
    assert sorted(passed + waiting) == sorted(tuple(r) for r in blocks.reorder_blocks(frame(rows), 4).collect())
    assert len(passed) == 20 and len(waiting) == 3


def test_seen_offsets_stay_few(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(seen, "BLOCK_OFFSETS", 16)
    frame = lambda offsets: spark.createDataFrame([("t", p, o) for p in (0, 1) for o in offsets], "topic string, partition int, offset long")
    known: set[int] = set()
    # repeats, a gap that a late first copy fills, and an empty micro-batch
    for epoch, offsets in enumerate([[*range(40), 3], [*range(30, 60), *range(70, 90)], [], [5, 65, 95], [*range(60, 100)]]):
        for _ in range(2):
            fresh = [r["offset"] for r in seen.new_messages(frame(offsets), scratch_dir, epoch).where("partition = 1").collect()]
        assert sorted(fresh) == sorted(set(offsets) - known)
        known |= set(offsets)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch_dir}/0").collect()) == [("t", 0, 0, 99), ("t", 1, 0, 99)]


def test_jobs_take_other_sources(spark, small, scratch_dir):
    """The same messages as a broker gives them, here from JSON files with a broker's columns."""
    raw = spark.read.parquet(small + "/trip_messages.parquet").select(
        "topic", "partition", "offset", F.col("msg_timestamp").cast("timestamp").alias("timestamp"),
        F.col("msg_key").cast("binary").alias("key"), F.col("msg_value").cast("binary").alias("value"))
    raw.repartition(3).write.json(scratch_dir + "/broker")
    source = from_kafka(spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", "2").json(scratch_dir + "/broker"))
    valid = stream_jobs.valid_messages(spark, small)
    got = stream_jobs.stream_ingest_trips(spark, small, out=scratch_dir + "/trips", source=source)
    assert_same_frames(got, stream_jobs.clean_messages(valid))
    got = stream_jobs.stream_top_locations(spark, small, out=scratch_dir + "/top", source=source)
    assert_same_frames(got, stream_jobs.stream_top_locations(spark, small, out=scratch_dir + "/files"))


def test_ingest_after_a_lost_checkpoint(spark, small, scratch_dir):
    root = _split_messages(spark, small, scratch_dir + "/in")
    out = scratch_dir + "/trips"
    first = stream_jobs.stream_ingest_trips(spark, root, out=out, max_files_per_trigger=1).count()
    os.rename(out + "_checkpoint", out + "_lost")
    again = stream_jobs.stream_ingest_trips(spark, root, out=out, max_files_per_trigger=3)
    assert again.count() == first and again.select("topic", "partition", "offset").distinct().count() == first
    bad = spark.read.parquet(out + "_quarantine")
    assert 0 < bad.count() == bad.select("topic", "partition", "offset").distinct().count()


def test_window_means_of_a_stream(spark, small, scratch_dir, monkeypatch):
    run, queries = stream_jobs._run, []
    monkeypatch.setattr(stream_jobs, "_run", lambda *args: queries.append(run(*args)))
    root = _split_messages(spark, small, scratch_dir + "/in", parts=5)
    for most in (1, 2):
        got = stream_jobs.stream_window_means(spark, root, out=scratch_dir + "/out", max_files_per_trigger=most)
    assert_same_frames(got, stream_jobs.window_means(stream_jobs.trip_feature_vectors(spark, small)))
    kept = [o for p in queries[0].recentProgress for o in p["stateOperators"]]  # hours that are over leave the state
    assert sum(o["numRowsRemoved"] for o in kept) > kept[-1]["numRowsTotal"]


def test_window_means_and_ingest(spark, small):
    feats = stream_jobs.trip_feature_vectors(spark, small)
    means = stream_jobs.window_means(feats)
    sums = {}
    for r in feats.collect():
        if (r["msg_timestamp"] - r["event_time"]).total_seconds() <= 2 * 3600:
            for back in range(4):
                start = pd.Timestamp(r["event_time"]).floor("15min") - pd.Timedelta(minutes=15 * back)
                sums.setdefault(start, []).append(r["features"])
    got = means.collect()
    assert len(got) == len(sums)
    for r in got:
        own = np.array(sums[pd.Timestamp(r["window_start"])], dtype=float)
        assert r["n"] == len(own) and r["window_end"] - r["window_start"] == pd.Timedelta(hours=1)
        assert np.allclose([r[c] for c in means.columns[3:]], own.mean(axis=0))
    ingested = stream_jobs.stream_ingest_trips(spark, small)
    assert ingested.count() == ingested.select("topic", "partition", "offset").distinct().count()


def test_parse_keeps_all_rows(spark):
    assert parse_messages(_messages(spark)).count() == 7
