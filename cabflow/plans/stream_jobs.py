"""Jobs over the trip message log, as batch reports and as streaming queries.

The batch forms read the message table once. The streaming forms read it as a
stream of files, or take any other stream with its columns as ``source``, such
as :func:`cabflow.streaming.messages.read_kafka`. They keep offsets and state in
a checkpoint under the session's output folder, and are run here to the end of
the available input (``availableNow``) before their stored output is read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.columns import trip_duration
from cabflow.operators import quality
from cabflow.operators.canonical import drop_incomplete
from cabflow.operators.enrich import with_borough
from cabflow.operators.topk import sort_trips, top_k_per_group
from cabflow.plans import ingest
from cabflow.plans.canonical_sql import CLEAN_TRIPS_SQL
from cabflow.plans.inputs import dimension
from cabflow.schema import CANONICAL_COLUMNS, SERVICES
from cabflow.session import dataset_path
from cabflow.sources.catalog import table_path
from cabflow.sources.sinks import write_parquet
from cabflow.streaming import blocks, clustering, daily_kmeans, rolling
from cabflow.streaming.messages import (
    MESSAGE_COLUMNS, MESSAGE_KEY, SERVICE_TOPICS, decode_messages, encode_messages, parse_messages,
    quarantine, read_kafka, read_message_stream, read_message_table, write_messages,
)
from cabflow.streaming.seen import new_messages

MESSAGES = "trip_messages"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def _messages(spark, root) -> DataFrame:
    return read_message_table(spark, table_path(root, MESSAGES))


def _stream(spark, root, max_files_per_trigger=None, source: DataFrame | None = None) -> DataFrame:
    if source is None:
        return read_message_stream(spark, table_path(root, MESSAGES), max_files_per_trigger)
    return source.select(*MESSAGE_COLUMNS)


def _run(writer, checkpoint: str, path: str | None = None, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def _store_epoch(rows: DataFrame, epoch: int, out: str) -> None:
    """Stores the rows of a micro-batch; if it runs again, they replace what it stored before."""
    (rows.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(out))


def opened_table(spark: SparkSession, path: str, schema: str | T.StructType, by: Sequence[str]) -> DataFrame:
    """The table stored under ``path``, which is made without rows if there is none yet."""
    empty = spark.createDataFrame([], schema)
    empty.write.mode("append").partitionBy(*by).parquet(path)
    return spark.read.schema(empty.schema).parquet(path)


def _epochs(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """What all micro-batches stored, with their ``epoch``; no rows if there was no input."""
    return opened_table(spark, out, f"{schema}, epoch int", ["epoch"])


# ---- decoding and encoding ----------------------------------------------------------

def decode_trip_messages(spark: SparkSession, root: str, out: str | None = None,
                         bootstrap_servers: str | None = None) -> DataFrame:
    """Distinct messages of both topics parsed into trip fields; bad ones quarantined.

    With ``bootstrap_servers`` the topics themselves are read, from their
    earliest offsets to the latest, instead of the stored message table.
    """
    out = out or dataset_path(spark, root, "message_quarantine")
    messages = (read_kafka(spark, bootstrap_servers, SERVICE_TOPICS.values(), stream=False) if bootstrap_servers
                else _messages(spark, root))
    write_parquet(quarantine(messages), out)
    return decode_messages(messages)


def valid_messages(spark: SparkSession, root: str) -> DataFrame:
    return decode_messages(_messages(spark, root)).where(F.col("valid"))


def encode_trip_messages(spark: SparkSession, root: str, service: str = "yellow",
                         topic: str | None = None, out: str | None = None,
                         bootstrap_servers: str | None = None) -> DataFrame:
    """Clean trips of one service as keyed JSON messages, published to the service's topic.

    Without a broker the messages are written to files with the same columns.
    """
    topic = topic or SERVICE_TOPICS.get(service, f"trips.{service}")
    messages = encode_messages(ingest.clean_trips(spark, root, services=(service,)), CANONICAL_COLUMNS)
    out = out or dataset_path(spark, root, "published_messages")
    write_messages(sort_trips(messages, ["seq"]), topic, path=out, bootstrap_servers=bootstrap_servers)
    if bootstrap_servers:
        return messages
    return (spark.read.parquet(out).where(F.col("topic") == topic)
                 .select("seq", "msg_key", "msg_value"))


# ---- re-sequencing and rolling statistics -------------------------------------------

def stream_reorder_blocks(spark: SparkSession, root: str, out: str | None = None,
                          max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Blocks of 100 arrivals of each topic partition in order of event time.

    Full blocks are stored as they are completed. The last, unfinished block of
    each partition is returned with them, and goes on filling when the stream
    is started again.
    """
    out = out or dataset_path(spark, root, "stream_reorder_blocks")
    waiting = out + "_waiting"

    def store(batch: DataFrame, epoch: int):
        valid = parse_messages(batch).where(F.col("valid"))
        _store_epoch(blocks.reorder_batch(valid, waiting, epoch), epoch, out)

    _run(_stream(spark, root, max_files_per_trigger, source).writeStream.foreachBatch(store), out + "_checkpoint")
    return _epochs(spark, out, blocks.SCHEMA).drop("epoch").unionByName(blocks.waiting_blocks(spark, waiting))


def rolling_borough_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per message: stats of its borough's last 100 messages (missing values as 0)."""
    return rolling.rolling_borough_stats(valid_messages(spark, root), dimension(spark, root, "taxi_zones"))


def rolling_location_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per message: stats of its zone's last 100 valid values of each attribute."""
    return rolling.rolling_location_stats(valid_messages(spark, root))


def _append_csv(rows: DataFrame, key: str, epoch: int, out: str) -> None:
    """Adds a micro-batch to the CSV folders of its keys; a repeated micro-batch replaces its own files."""
    (rows.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("header", "true").option("timestampNTZFormat", TIMESTAMP_FORMAT).partitionBy(key, "epoch").csv(out))


def _read_csv(spark, path, schema: T.StructType, key: str) -> DataFrame:
    """Reads a per-key CSV folder; the key comes back from the partition folders."""
    data = T.StructType([f for f in schema.fields if f.name != key])
    back = (spark.read.schema(data).option("header", "true")
                 .option("timestampNTZFormat", TIMESTAMP_FORMAT)
                 .option("basePath", path).csv(path))
    return back.withColumn(key, F.col(key).cast("string")).select(*[f.name for f in schema.fields])


def _run_rolling(spark: SparkSession, root: str, out: str, key: str, stats: Callable[[DataFrame, rolling.Roll], DataFrame],
                 max_files_per_trigger: int | None, source: DataFrame | None) -> DataFrame:
    """Appends ``stats`` of every new valid message to CSV by ``key`` and reads all of them back."""
    def append(batch: DataFrame, epoch: int):
        fresh = new_messages(batch, out + "_seen", epoch).persist()
        valid = parse_messages(fresh).where(F.col("valid"))
        _append_csv(stats(valid, rolling.roll_on(out + "_latest", epoch)), key, epoch, out)
        fresh.unpersist()

    _run(_stream(spark, root, max_files_per_trigger, source).writeStream.foreachBatch(append), out + "_checkpoint")
    return _read_csv(spark, out, rolling.output_schema(key), key)


def stream_borough_stats(spark: SparkSession, root: str, out: str | None = None,
                         max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Rolling borough statistics over the message stream, appended to per-borough CSV."""
    out = out or dataset_path(spark, root, "stream_borough_stats")
    zones = dimension(spark, root, "taxi_zones")
    return _run_rolling(spark, root, out, "borough",
                        lambda valid, roll: rolling.rolling_borough_stats(valid, zones, roll=roll),
                        max_files_per_trigger, source)


def stream_location_stats(spark: SparkSession, root: str, out: str | None = None,
                          max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Rolling per-zone statistics over the message stream, appended to per-location CSV."""
    out = out or dataset_path(spark, root, "stream_location_stats")
    return _run_rolling(spark, root, out, "location",
                        lambda valid, roll: rolling.rolling_location_stats(valid, roll=roll), max_files_per_trigger, source)


# ---- top locations ------------------------------------------------------------------

def location_counts(valid: DataFrame) -> DataFrame:
    """Trips by pickup and by drop-off zone: ``side, location_id, trips``."""
    return (valid.select(F.lit("pickup").alias("side"), F.col("pulocationid").alias("location_id"))
                 .unionAll(valid.select(F.lit("dropoff").alias("side"), F.col("dolocationid").alias("location_id")))
                 .where(F.col("location_id").isNotNull())
                 .groupBy("side", "location_id").agg(F.count(F.lit(1)).alias("trips")))


def rank_locations(counts: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    top = top_k_per_group(counts, ["side"], [F.col("trips").desc(), F.col("location_id").asc()], k)
    named = with_borough(top, zones, "location_id")
    return named.select("side", F.col("rank").cast("int").alias("rank"), "location_id", "trips", "borough")


def stream_top_locations(spark: SparkSession, root: str, out: str | None = None,
                         max_files_per_trigger: int | None = None, k: int = 10, source: DataFrame | None = None) -> DataFrame:
    """Running top pickup and drop-off zones, reported after every trigger."""
    out = out or dataset_path(spark, root, "stream_top_locations")
    zones = dimension(spark, root, "taxi_zones")

    def report(batch: DataFrame, epoch: int):
        valid = parse_messages(new_messages(batch, out + "_seen", epoch)).where(F.col("valid"))
        counts = location_counts(valid)
        if epoch:  # the totals of the micro-batch before, in two folders that take turns
            counts = (counts.unionByName(spark.read.parquet(f"{out}_totals/{(epoch - 1) % 2}"))
                      .groupBy("side", "location_id").agg(F.sum("trips").alias("trips")))
        counts.write.mode("overwrite").parquet(f"{out}_totals/{epoch % 2}")
        _store_epoch(rank_locations(spark.read.parquet(f"{out}_totals/{epoch % 2}"), zones, k), epoch, out)

    _run(_stream(spark, root, max_files_per_trigger, source).writeStream.foreachBatch(report), out + "_checkpoint")
    reported = _epochs(spark, out, "side string, rank int, location_id int, trips long, borough string")
    last = reported.agg(F.max("epoch")).first()[0]
    return reported.where(F.col("epoch") == last).drop("epoch")


# ---- demand monitor -------------------------------------------------------------------

def usual_demand(trips: DataFrame, zones: DataFrame, year: int) -> DataFrame:
    """Mean trips per service, borough, weekday and hour over the dates of ``year``."""
    dates = [dt.date(year, 1, 1) + dt.timedelta(i) for i in range(366)]
    n_dates = F.element_at(F.array(*[F.lit(sum(d.year == year and d.weekday() == w for d in dates)) for w in range(7)]),
                           F.col("weekday") + 1)
    by_zone = (trips.where(F.col("year") == year)
               .groupBy("service", "pulocationid", F.weekday("pickup_datetime").alias("weekday"), F.hour("pickup_datetime").alias("hour"))
               .agg(F.count(F.lit(1)).alias("trips")))
    return (with_borough(by_zone, zones, "pulocationid").groupBy("service", "borough", "weekday", "hour")
            .agg((F.sum("trips") / F.first(n_dates)).alias("usual_trips")))


def hourly_demand(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Messages per hour of their event, service and borough."""
    by_zone = (valid.groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour_start"),
                             F.col("source").alias("service"), "pulocationid").agg(F.count(F.lit(1)).alias("trips")))
    return (with_borough(by_zone, zones, "pulocationid").groupBy("hour_start", "service", "borough")
            .agg(F.sum("trips").alias("trips")))


def stream_demand_monitor(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None,
                          source: DataFrame | None = None, usual_year: int = 2023) -> DataFrame:
    """Hourly trips per borough and service from the message stream, next to the usual number.

    Every micro-batch stores the new totals of the hours that it changes, so an
    hour that was reported is corrected when messages come late.
    """
    out = out or dataset_path(spark, root, "stream_demand_monitor")
    zones = dimension(spark, root, "taxi_zones")
    schema = "hour_start timestamp_ntz, service string, borough string, trips long"
    key = ["hour_start", "service", "borough"]

    def newest(before: int | None = None) -> DataFrame:
        stored = _epochs(spark, out, schema)
        stored = stored if before is None else stored.where(F.col("epoch") < before)
        return stored.groupBy(*key).agg(F.max_by("trips", "epoch").alias("trips"))

    def correct(batch: DataFrame, epoch: int):
        valid = parse_messages(new_messages(batch, out + "_seen", epoch)).where(F.col("valid"))
        known = newest(epoch).withColumnRenamed("trips", "_known")
        changed = hourly_demand(valid, zones).join(known, key, "left")
        _store_epoch(changed.select(*key, (F.col("trips") + F.coalesce("_known", F.lit(0))).alias("trips")), epoch, out)

    _run(_stream(spark, root, max_files_per_trigger, source).writeStream.foreachBatch(correct), out + "_checkpoint")
    usual = usual_demand(ingest.clean_trips(spark, root, services=tuple(STREAM_SERVICES)), zones, usual_year)
    hours = newest().withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
    return (hours.join(usual, ["service", "borough", "weekday", "hour"], "left")
            .select(*key, "trips", F.coalesce("usual_trips", F.lit(0.0)).alias("usual_trips")))


STREAM_DEMAND_MONITOR_SQL = f"""
WITH zone AS (SELECT LocationID AS id, min(Borough) AS borough FROM taxi_zones GROUP BY 1),
usual AS (
  SELECT service, coalesce(borough, 'Unknown') AS borough, isodow(pickup_datetime) AS d, hour(pickup_datetime) AS h, count(*) AS n
  FROM ({CLEAN_TRIPS_SQL}) LEFT JOIN zone ON id = pulocationid WHERE year = 2023 GROUP BY ALL),
dates AS (SELECT isodow(day) AS d, count(*) AS n_dates
          FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS day) GROUP BY 1),
now AS (
  SELECT date_trunc('hour', event_time) AS hour_start, source AS service, coalesce(borough, 'Unknown') AS borough, count(*) AS trips
  FROM valid_messages LEFT JOIN zone ON id = pulocationid GROUP BY ALL)
SELECT hour_start, now.service, now.borough, trips, coalesce(n / n_dates, 0) AS usual_trips
FROM now LEFT JOIN usual ON usual.service = now.service AND usual.borough = now.borough
     AND usual.d = isodow(hour_start) AND h = hour(hour_start)
LEFT JOIN dates ON dates.d = isodow(hour_start)
"""


# ---- feature vectors, windows and clusters --------------------------------------------

FEATURE_INPUTS = ("pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount", "passenger_count")


def feature_vectors(valid: DataFrame, *also: str) -> DataFrame:
    """[distance, fare, passengers, minutes, tip] of complete messages; a missing tip is 0. ``also`` names more columns to keep."""
    complete = drop_incomplete(valid, FEATURE_INPUTS)
    minutes = trip_duration(F.col("pickup_datetime"), F.col("dropoff_datetime"), "minutes")
    features = F.array(F.col("trip_distance"), F.col("fare_amount"), F.col("passenger_count"), minutes,
                       F.coalesce(F.col("tip_amount"), F.lit(0.0)))
    return complete.select("topic", "partition", "offset", "msg_timestamp", "event_time",
                           features.alias("features"), *also)


def trip_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    return feature_vectors(valid_messages(spark, root))


LATE_SECONDS = 2 * 3600
MEANS = ("mean_distance", "mean_fare", "mean_passengers", "mean_minutes", "mean_tip")


def _window_sums(features: DataFrame, length: str, slide: str, *also) -> DataFrame:
    """Rows and sums of features per event-time window, late rows left out."""
    on_time = features.where(trip_duration(F.col("event_time"), F.col("msg_timestamp")) <= LATE_SECONDS)
    # Spark takes one window an operator, and ``also`` may hold another
    return on_time.withColumn("w", F.window("event_time", length, slide)).groupBy("w", *also).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col("features")[i]).alias(name) for i, name in enumerate(MEANS)])


def _means(sums: DataFrame) -> DataFrame:
    return sums.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                       F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                       "n", *[(F.col(name) / F.col("n")).alias(name) for name in MEANS])


def window_means(features: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Count and feature means per sliding event-time window, late rows left out."""
    return _means(_window_sums(features, length, slide))


def stream_window_means(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None,
                        source: DataFrame | None = None, length: str = "1 hour", slide: str = "15 minutes",
                        delay: str = "1 hour") -> DataFrame:
    """Count and feature means per sliding event-time window over the message stream.

    Sums are kept by window and hour of arrival. The watermark is on the
    arrival, as an event's own time can be wrong by years. Once arrivals are
    ``delay`` past an hour, its sums are final and leave the state, together
    with the offsets that tell copies; what comes later still is left out.
    """
    out = out or dataset_path(spark, root, "stream_window_means")
    arrived = F.col("msg_timestamp").cast("timestamp")  # watermarks need an instant
    messages = (_stream(spark, root, max_files_per_trigger, source).withColumn("arrived", arrived)
                .withWatermark("arrived", delay).dropDuplicates([*MESSAGE_KEY, "arrived"]))
    features = feature_vectors(parse_messages(messages, "arrived").where(F.col("valid")), "arrived")
    sums = _window_sums(features, length, slide, F.window("arrived", "1 hour").alias("hour"))
    _run(sums.writeStream.outputMode("update").foreachBatch(lambda batch, epoch: _store_epoch(batch, epoch, out)),
         out + "_checkpoint")
    span = "struct<start: timestamp, end: timestamp>"
    stored = _epochs(spark, out, f"w {span}, hour {span}, n long, " + ", ".join(f"{m} double" for m in MEANS))
    # an hour's sums were stored again whenever they changed
    newest = stored.groupBy("w", "hour").agg(F.max_by(F.struct("n", *MEANS), "epoch").alias("s")).select("w", "s.*")
    return _means(newest.groupBy("w").agg(*[F.sum(c).alias(c) for c in ("n", *MEANS)]))


def _stream_features(spark, root, max_files_per_trigger=None) -> DataFrame:
    messages = _stream(spark, root, max_files_per_trigger).dropDuplicates(list(MESSAGE_KEY))
    return feature_vectors(parse_messages(messages).where(F.col("valid")))


def _run_snapshots(spark, emitted: DataFrame, out: str) -> DataFrame:
    _run(emitted.writeStream.outputMode("append").foreachBatch(lambda batch, epoch: _store_epoch(batch, epoch, out)),
         out + "_checkpoint")
    return spark.read.parquet(out)


def stream_kmeans(spark: SparkSession, root: str, k: int = 5, batch: int = 200, out: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Mini-batch k-means centres after every run of ``batch`` vectors, stored per batch id."""
    out = out or dataset_path(spark, root, "stream_kmeans")
    emitted = clustering.stream_kmeans(_stream_features(spark, root, max_files_per_trigger), k, batch)
    final = clustering.final_kmeans(_run_snapshots(spark, emitted, out))
    return final.select("batch_id", "cluster", "centroid", "count")


def stream_kmeans_batches(spark: SparkSession, root: str, k: int = 5, out: str | None = None,
                          max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Typical kinds of trip, as ``k`` centroids that every day of arrivals moves.

    Vectors are stored by day of arrival. A micro-batch brings the centroids of
    its days up to date, and of the days after them if it came late.
    """
    out = out or dataset_path(spark, root, "stream_kmeans_batches")
    vectors = out + "_vectors"

    def add(batch: DataFrame, epoch: int):
        features = feature_vectors(parse_messages(batch).where(F.col("valid")))
        features = features.withColumn("batch_date", F.to_date("msg_timestamp")).drop("event_time").persist()
        first = features.agg(F.min("batch_date")).first()[0]
        if first is not None:
            insert_new(features, vectors, by=("batch_date",))
            stored = spark.read.schema(features.schema).parquet(vectors)
            days = [d for d, in stored.where(F.col("batch_date") >= F.lit(first)).select("batch_date").distinct().collect()]
            before = opened_table(spark, out, daily_kmeans.SCHEMA, ["batch_date"]).where(F.col("batch_date") < F.lit(first))
            last = before.where(F.col("batch_date") == F.lit(before.agg(F.max("batch_date")).first()[0])).orderBy("cluster")
            clusters = [daily_kmeans.Cluster(*c) for c in last.select("centroid", "count", "opened").collect()]
            rows = daily_kmeans.kmeans_days(stored, days, clusters, k)
            (spark.createDataFrame(rows, daily_kmeans.SCHEMA).coalesce(1).write.mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(out))
        features.unpersist()

    _run(_stream(spark, root, max_files_per_trigger, source).writeStream.foreachBatch(add), out + "_checkpoint")
    return opened_table(spark, out, daily_kmeans.SCHEMA, ["batch_date"]).select("batch_date", "cluster", "centroid", "count")


def stream_threshold_clusters(spark: SparkSession, root: str, radius: float = 10.0, ttl: float = 3600.0,
                              out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live radius clusters after the last vector of the stream."""
    out = out or dataset_path(spark, root, "stream_threshold_clusters")
    emitted = clustering.stream_threshold_clusters(_stream_features(spark, root, max_files_per_trigger),
                                                   radius, ttl)
    final = clustering.latest_snapshot(_run_snapshots(spark, emitted, out))
    return final.select("cluster_id", "centre", "size", "last_seen")


def stream_decay_clusters(spark: SparkSession, root: str, eps: float = 0.5, mu: float = 5.0,
                          decay: float = 0.001, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Fading clusters, core and outlier, after the last vector of the stream."""
    out = out or dataset_path(spark, root, "stream_decay_clusters")
    emitted = clustering.stream_decay_clusters(_stream_features(spark, root, max_files_per_trigger),
                                               eps, mu, decay)
    final = clustering.latest_snapshot(_run_snapshots(spark, emitted, out))
    return final.select("cluster_id", "centre", "weight", "is_core")


# ---- exactly-once ingest of messages ------------------------------------------------

STREAM_SERVICES = {name: SERVICES[name] for name in ("yellow", "fhvhv")}
INGESTED_COLUMNS = ("topic", "partition", "offset", "service", "pickup_datetime", "dropoff_datetime",
                    "pulocationid", "dolocationid", "passenger_count", "trip_distance", "fare_amount",
                    "tip_amount", "total_amount")


def clean_messages(decoded: DataFrame) -> DataFrame:
    """Valid decoded messages of known services that break no cleaning rule."""
    trips = (decoded.where(F.col("valid") & F.col("source").isin(*STREAM_SERVICES))
                    .withColumn("service", F.col("source"))
                    .withColumn("year", F.year("pickup_datetime")))
    return quality.clean_trips(trips, STREAM_SERVICES).select(*INGESTED_COLUMNS)


def insert_new(rows: DataFrame, path: str, by: Sequence[str] = ("topic", "partition")) -> None:
    """Adds the messages to the table under ``path`` that it does not hold yet.

    Topic, partition and offset identify a message, whose content never
    changes. A write that was cut short is completed when it runs again. Of the
    table, only files that reach into the rows' range of offsets are read.
    """
    rows = rows.dropDuplicates(list(MESSAGE_KEY)).persist()
    table = opened_table(rows.sparkSession, path, rows.schema, by)
    low, high = rows.agg(F.min("offset"), F.max("offset")).first()
    if low is not None:
        held = table.where(F.col("offset").between(low, high)).select(*MESSAGE_KEY)
        rows.join(held, list(MESSAGE_KEY), "left_anti").write.mode("append").partitionBy(*by).parquet(path)
    rows.unpersist()


def stream_ingest_trips(spark: SparkSession, root: str, out: str | None = None,
                        max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Merges valid clean messages into a trip table; quarantines invalid ones with their text.

    The tables hold a message once, however often it is delivered and wherever
    the stream starts again, also if its checkpoint was lost.
    """
    out = out or dataset_path(spark, root, "stream_trips")

    def merge(batch: DataFrame, epoch: int):
        batch = batch.persist()
        insert_new(clean_messages(parse_messages(batch)), out)
        insert_new(quarantine(batch), out + "_quarantine")
        batch.unpersist()

    _run(_stream(spark, root, max_files_per_trigger, source).writeStream.foreachBatch(merge), out + "_checkpoint")
    return spark.read.parquet(out).select(*INGESTED_COLUMNS)
