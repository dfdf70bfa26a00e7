"""Keyed JSON trip messages: encoding, decoding, sources and sinks.

A message carries a key (the pickup zone as text) and a flat JSON trip
object. The columns of a message table, whether read from Kafka or from
files, are ``topic, partition, offset, msg_timestamp, msg_key, msg_value``;
the triple (topic, partition, offset) identifies a message, and a copy
delivered twice has the same triple and content.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.sequence import positions_within
from cabflow.schema import CANONICAL_COLUMNS

MESSAGE_KEY = ("topic", "partition", "offset")
MESSAGE_COLUMNS = ("topic", "partition", "offset", "msg_timestamp", "msg_key", "msg_value")
ARRIVAL_ORDER = ("msg_timestamp", "topic", "partition", "offset")

# Topic of each service's messages, and the service of each topic.
SERVICE_TOPICS = {"yellow": "trips.yellow", "fhvhv": "trips.highvolume"}
TOPIC_SERVICES = {v: k for k, v in SERVICE_TOPICS.items()}

DECODED_COLUMNS = ("topic", "partition", "offset", "msg_timestamp", "source", "valid", "event_time",
                   "pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid",
                   "trip_distance", "passenger_count", "fare_amount", "tip_amount", "total_amount")


# ---- sources and sinks ---------------------------------------------------------------

def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """The message log as a batch table."""
    return spark.read.parquet(path)


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream of Parquet files, oldest file first.

    ``path`` may be a folder or one file (then its folder is watched for
    that name only).
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics, starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None, stream: bool = True) -> DataFrame:
    """Subscribes to ``topics`` from the earliest offset, as message-table columns.

    Without ``stream``, everything up to the latest offsets is read once. Needs
    the Spark Kafka connector on the classpath.
    """
    reader = ((spark.readStream if stream else spark.read).format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets))
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return from_kafka(reader.load())


def from_kafka(raw: DataFrame) -> DataFrame:
    """The columns of the Kafka source as those of a message table."""
    return raw.select("topic", "partition", "offset",
                      F.col("timestamp").cast("timestamp_ntz").alias("msg_timestamp"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"))


def write_messages(messages: DataFrame, topic: str, path: str | None = None,
                   bootstrap_servers: str | None = None) -> None:
    """Publishes keyed messages to ``topic``; without a broker writes them to ``path``.

    The file copy has the same columns a consumer sees (topic, key, value), in
    one folder for each topic. Rows keep their order, and earlier files of the
    topic are replaced.
    """
    if bootstrap_servers:
        (messages.select(F.lit(topic).alias("topic"), F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
        return
    if path is None:
        raise ValueError("need a broker or a path")
    messages.drop("topic").write.mode("overwrite").parquet(f"{path}/topic={topic}")


# ---- encoding ------------------------------------------------------------------------

def iso_text(ts: Column) -> Column:
    """ISO-8601 text 'yyyy-MM-ddTHH:mm:ss', with the fraction only when it is non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.when(ts.isNull(), F.lit(None)).when(frac == "", whole).otherwise(F.concat(whole, F.lit("."), frac))


def encode_messages(trips: DataFrame, columns=CANONICAL_COLUMNS) -> DataFrame:
    """Canonical trips to keyed JSON messages numbered in pickup-time order.

    ``seq`` counts from 1 by pickup time, then by the other columns (nulls
    last); ``msg_key`` is the pickup zone or ``Unknown``; ``msg_value`` holds
    every column, NULLs as JSON null, timestamps as ISO text.
    """
    order = [F.col("pickup_datetime").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in columns if c != "pickup_datetime"]
    fields = []
    for c in columns:
        dtype = trips.schema[c].dataType.simpleString()
        fields.append((iso_text(F.col(c)) if dtype.startswith("timestamp") else F.col(c)).alias(c.lower()))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    key = F.coalesce(F.col("pulocationid").cast("string"), F.lit("Unknown"))
    numbered = positions_within(trips, [], order, "seq")
    return numbered.select(F.col("seq").cast("bigint").alias("seq"), key.alias("msg_key"), value.alias("msg_value"))


# ---- decoding ------------------------------------------------------------------------

def _field(m: Column, name: str) -> Column:
    """Value of JSON field ``name`` matched without regard to case."""
    picked = F.map_filter(m, lambda k, v: F.lower(k) == F.lit(name.lower()))
    return F.get(F.map_values(picked), 0)


def _ts(m: Column, name: str) -> Column:
    return _field(m, name).try_cast("timestamp_ntz")


def _num(m: Column, name: str) -> Column:
    v = _field(m, name).try_cast("double")
    return F.when(~F.isnan(v), v)


def _zone(m: Column, name: str) -> Column:
    v = _num(m, name)
    return F.when(v % F.lit(1.0) == F.lit(0.0), v.try_cast("int"))


def source_of(topic: Column) -> Column:
    out = None
    for t, service in TOPIC_SERVICES.items():
        out = F.when(topic == t, F.lit(service)) if out is None else out.when(topic == t, F.lit(service))
    return out.otherwise(F.regexp_extract(topic, r"([^.]+)$", 1))


def parse_messages(messages: DataFrame, *also: str) -> DataFrame:
    """Parses each message's JSON into typed trip fields (no de-duplication). ``also`` names more columns to keep.

    ``valid`` is false when the value is NULL or not a JSON object; then the
    parsed fields are NULL and ``event_time`` is the arrival time.
    """
    m = F.from_json(F.col("msg_value"), "map<string,string>")
    parsed = messages.withColumn("_m", m)
    mm = F.col("_m")
    pickup = F.coalesce(_ts(mm, "pickup_datetime"), _ts(mm, "tpep_pickup_datetime"))
    event = F.coalesce(pickup, _ts(mm, "request_datetime"), F.col("msg_timestamp"))
    cols = {
        "source": source_of(F.col("topic")),
        "valid": mm.isNotNull(),
        "event_time": event,
        "pickup_datetime": pickup,
        "dropoff_datetime": F.coalesce(_ts(mm, "dropoff_datetime"), _ts(mm, "tpep_dropoff_datetime")),
        "pulocationid": _zone(mm, "pulocationid"),
        "dolocationid": _zone(mm, "dolocationid"),
        "trip_distance": _num(mm, "trip_distance"),
        "passenger_count": _num(mm, "passenger_count"),
        "fare_amount": _num(mm, "fare_amount"),
        "tip_amount": _num(mm, "tip_amount"),
        "total_amount": _num(mm, "total_amount"),
    }
    return parsed.withColumns(cols).select(*DECODED_COLUMNS, *also)


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct (topic, partition, offset), parsed; bad messages flagged invalid."""
    return parse_messages(messages.dropDuplicates(list(MESSAGE_KEY)))


def quarantine(messages: DataFrame) -> DataFrame:
    """Distinct messages whose value is not a JSON object, with their raw text."""
    bad = F.from_json(F.col("msg_value"), "map<string,string>").isNull()
    return messages.dropDuplicates(list(MESSAGE_KEY)).where(bad).select(
        "topic", "partition", "offset", "msg_timestamp", "msg_key", "msg_value")
