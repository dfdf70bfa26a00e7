"""Sharding by histogram sort: shards of near-equal bytes, copies kept together.

Rows are ordered by a hash of their text, then by id. The places where the
order is cut into shards are found without sorting: exact bytes are counted
between evenly spaced probes, and the probes around each wanted cut are set
closer until a cut meets the tolerance. Rows then move once, to their shard.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.store import read, stored

PROBE_BITS = 12  # probes between two known boundaries: 4096
HASH_BITS = 60


def text_bytes(text: str = "text"):
    """UTF-8 bytes of a text plus 1 for its end mark; null has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def find_splitters(keys: DataFrame, n_shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Splitters ``(hash, id)``: shard ``i`` holds the keys from splitter ``i - 1`` up to, not including, ``i``.

    ``keys`` has ``_hash`` (0 up to 2 ** 60), ``_id`` and ``_size``. A splitter
    lies between two hashes, so that equal texts share a shard, unless that
    misses the wanted bytes by more than ``tolerance`` of a shard. Then the
    copies of one text are split by id. Each round brings one row per probe
    between neighbouring boundaries to Spark's driver: at most
    ``4096 * (n_shards - 1)`` rows.
    """
    total = keys.agg(F.sum("_size")).first()[0] or 0
    allowed = tolerance * total / n_shards
    # every open cut: wanted bytes, bytes below the lower boundary, that boundary, width, hash if within one
    open_cuts = [(total * i / n_shards, 0, 0, 1 << HASH_BITS, None) for i in range(1, n_shards)]
    done: list[tuple[int, int]] = []
    lowest = None
    while open_cuts:
        ranges = sorted({(low, width, within, below) for _, below, low, width, within in open_cuts}, key=str)
        counts: dict[tuple, list[tuple[int, int]]] = {}
        for by_id in (False, True):
            own = [r for r in ranges if (r[2] is not None) == by_id]
            if not own:
                continue
            key = F.col("_id") if by_id else F.col("_hash")
            number, step = F.lit(None).cast("int"), F.lit(None).cast("long")
            for i, (low, width, within, _) in enumerate(own):
                hit = (key >= low) & (key <= low + (width - 1))
                hit = hit & (F.col("_hash") == within) if by_id else hit
                shift = max(0, (width - 1).bit_length() - PROBE_BITS)
                number = F.when(hit, F.lit(i)).otherwise(number)
                step = F.when(hit, F.shiftright(key - F.lit(low), shift)).otherwise(step)
            found = (keys.select(number.alias("r"), step.alias("b"), "_size").where("r is not null")
                     .groupBy("r", "b").agg(F.sum("_size").alias("size")).collect())
            for r, b, size in found:
                counts.setdefault(own[r], []).append((b, size))
        left = []
        for want, below, low, width, within in open_cuts:
            shift = max(0, (width - 1).bit_length() - PROBE_BITS)
            for b, size in sorted(counts.get((low, width, within, below), [])):
                if below + size >= want:
                    break
                below += size
            at = low + (b << shift)
            # the boundary before this bin, or the one after it
            near, gap = min(((at, want - below), (at + (1 << shift), below + size - want)), key=lambda x: x[1])
            if gap <= allowed or (within is not None and shift == 0):
                done.append((near, -2**63) if within is None else (within, near))
            elif shift:
                left.append((want, below, at, 1 << shift, within))
            else:  # one hash holds more bytes than the tolerance: split its rows by id
                if lowest is None:
                    lowest = {}
                if at not in lowest:
                    lowest[at] = keys.where(F.col("_hash") == at).agg(F.min("_id"), F.max("_id")).first()
                first, last = lowest[at]
                left.append((want, below, first, last - first + 1, at))
        open_cuts = left
    return sorted(done)


def shard_by_bytes(df: DataFrame, n_shards: int, id_column: str = "doc_id", text_column: str = "text",
                   tolerance: float = 0.01, block_rows: int = 256) -> DataFrame:
    """Adds ``shard`` and ``slot`` to the rows of ``df``; shards hold near-equal bytes.

    Slots run from 0 without gaps in each shard. They are numbered in blocks
    of about ``block_rows`` rows, dealt by a hash of the id, so that neither a
    shard nor the copies of one text have to fit one task. Columns of ``df`` named like an added
    one are replaced. Null and empty texts count as one byte. Repeated rows
    each get a slot. An empty table gives an empty result.
    """
    df = df.drop("shard", "slot")
    hashed = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))), 64 - HASH_BITS)
    keyed = df.withColumns({"_hash": hashed, "_id": F.col(id_column).cast("long"), "_size": text_bytes(text_column)})
    keys = stored(keyed.select("_hash", "_id", "_size"), "shard-keys")
    rows = keys.count()
    splitters = find_splitters(keys, n_shards, tolerance) if rows else []

    shard = F.lit(0)
    for at, first in splitters:
        after = F.col("_hash") >= at if first == -2**63 else \
            (F.col("_hash") > at) | ((F.col("_hash") == at) & (F.col("_id") >= first))
        shard = shard + after.cast("int")
    cell = ["shard", "_block"]
    dealt = lambda x: x.withColumns({
        "shard": shard, "_block": F.pmod(F.xxhash64("_id"), F.lit(max(1, rows // (n_shards * block_rows))))})
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt(keys).groupBy(*cell).count()
               .select(*cell, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")))
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("_hash", "_id")) - 1
    return (dealt(keyed).withColumn("_place", place).join(offsets, cell)
            .withColumn("slot", F.col("_offset") + F.col("_place"))
            .select(*df.columns, "shard", "slot"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Puts all documents into 16 shards of near-equal bytes.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. A text
    that is null has the checksum of no bytes.
    """
    docs = read(spark, root, "documents").select("doc_id", "text")
    docs = docs.select("doc_id", "text", text_bytes().alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_by_bytes(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
