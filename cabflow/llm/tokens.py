"""Token ids in Arrow files of equal-length sequences.

A file is in Arrow's random-access format, uncompressed, with two fixed-size
list columns: ``ids``, ``length`` token ids to a row, and ``mask``, true where
a row holds a token and false in the padding of the last row. A reader maps
the file and takes row ``i`` without copying or parsing anything. The texts of
a file follow one another without gaps, in order of id. Beside each file
``part-N.arrow`` lies ``part-N.docs.arrow``: id, first token and number of
tokens of each text.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.store import read, scratch, stored

#: Latin letters, then sentence marks: byte-level tokenizers cut such a piece between the two.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?]*)")
BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
SPACE_AFTER_SPACE = re.compile(r"\s ")
#: Known pieces take about 110 MB of each Python worker; a dict of more than 699,050 entries doubles its table.
CACHE_PIECES = 690_000


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceIds(dict):
    """Packed ids of a space and a piece, learned when a piece is first asked for."""

    def __init__(self, tokenizer, kind: np.dtype):
        super().__init__()
        self.tokenizer, self.kind = tokenizer, kind
        self.code = {2: "H", 4: "I"}[kind.itemsize]
        self.letters = _byte_letters()
        self.marks: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if found := PLAIN.fullmatch(piece):
            word, marks = found.groups()
            if marks:
                ids = self[word] + (self.marks.get(marks) or self.marks.setdefault(marks, self.whole(marks)))
            else:  # letters are never cut before merging, so the merges can be asked for directly
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(self.letters)
                ids = array(self.code, [t.id for t in self.tokenizer.model.tokenize(self.letters[32] + word)]).tobytes()
        else:
            ids = self.whole(" " + piece)
        self[piece] = ids
        return ids


class PieceEncoder:
    """Encodes texts to packed ids with a tokenizers file, one piece at a time.

    A byte-level tokenizer always cuts before a space that follows a visible
    character, so the ids of a text are those of its pieces between such
    spaces, and frequent pieces are encoded once. Tokenizers of other kinds
    encode whole texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype(id_type(tokenizer.get_vocab_size()))
        first = tokenizer.pre_tokenizer
        self.by_piece = isinstance(first, ByteLevel) and not first.add_prefix_space and tokenizer.normalizer is None
        self.known = PieceIds(tokenizer, self.kind)

    def encode(self, text: str) -> bytes:
        """Packed ids of a text, as ``add_special_tokens=False`` gives them."""
        if not self.by_piece:
            return self.known.whole(text)
        if len(self.known) > CACHE_PIECES:
            self.known.clear()
        if SPACE_AFTER_SPACE.search(text):
            first, *pieces = BEFORE_SPACE.split(text)
            pieces = [piece[1:] for piece in pieces]
        else:
            first, *pieces = text.split(" ")
        return self.known.whole(first) + b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def encoder_of(path: str) -> PieceEncoder:
    """One encoder for each Python worker, so that later tasks know the pieces of earlier ones."""
    return PieceEncoder(path)


def id_type(vocabulary: int) -> str:
    """The smallest little-endian unsigned type that holds every id."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _files(root: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(root if "://" in root else f"file://{os.path.abspath(root)}")


def _write_part(texts: Iterator[tuple[int, str]], fs: pafs.FileSystem, path: str, encoder: PieceEncoder,
                length: int, end_id: int, rows: int = 256) -> tuple[int, int]:
    """Writes one file and its list of texts; gives the number of texts and of tokens.

    Both are written under other names and moved when complete, so that a
    task that runs again replaces the files of a lost one.
    """
    kind = pa.from_numpy_dtype(encoder.kind)
    schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
    docs_schema = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64())])
    attempt = f"{path}.{TaskContext.get().taskAttemptId() if TaskContext.get() else 0}"
    end, size = np.array([end_id], encoder.kind).tobytes(), encoder.kind.itemsize
    held, n_docs, n_tokens = bytearray(), 0, 0
    with (fs.open_output_stream(attempt) as out, pa.ipc.new_file(out, schema) as to,
          fs.open_output_stream(f"{attempt}.docs") as docs_out, pa.ipc.new_file(docs_out, docs_schema) as docs_to):
        def put(data: bytes, tokens: int) -> None:
            ids = pa.array(np.frombuffer(data, encoder.kind))
            mask = pa.array(np.arange(len(ids)) < tokens)
            to.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(x, length) for x in (ids, mask)],
                                           schema=schema))

        def flush(batch: list[tuple[int, str]]) -> None:
            nonlocal n_docs, n_tokens
            listed = []
            for (doc_id, _), ids in zip(batch, (encoder.encode(text) for _, text in batch)):
                held.extend(ids + end)
                listed.append((doc_id, n_tokens, len(ids) // size + 1))
                n_tokens += listed[-1][2]
            n_docs += len(batch)
            docs_to.write_batch(pa.record_batch([pa.array(x, pa.int64()) for x in zip(*listed)], schema=docs_schema))
            block = rows * length * size
            whole = len(held) // block * block
            for at in range(0, whole, block):
                put(bytes(held[at:at + block]), rows * length)
            del held[:whole]

        batch, chars = [], 0
        for doc_id, text in texts:
            batch.append((doc_id, text))
            chars += len(text)
            if chars > 1_000_000:
                flush(batch)
                batch, chars = [], 0
        if batch:
            flush(batch)
        if held:
            tokens = len(held) // size
            put(bytes(held) + bytes(-len(held) % (length * size)), tokens)
    fs.move(attempt, path)
    fs.move(f"{attempt}.docs", path.replace(".arrow", ".docs.arrow"))
    return n_docs, n_tokens


def write_sequences(docs: DataFrame, path: str, tokenizer: str, length: int = 2048, end_id: int = 0,
                    id_column: str = "doc_id", text_column: str = "text", parts: int | None = None) -> DataFrame:
    """Encodes texts in ascending order of id into files under ``path``.

    Returns one row per file: ``part, docs, tokens`` and ``start``, the number
    of tokens in all files before it. ``end_id`` follows every text; a null
    text counts as empty. Repeated ids are all written, next to each other. Other columns are not read.
    An empty table writes no file. ``path`` must be open to all executors.
    ``parts`` is the number of files; by default one for each shuffle partition.
    """
    spark = docs.sparkSession
    fs, inner = _files(path)
    fs.create_dir(inner, recursive=True)

    def encode(batches):
        fs, inner = _files(path)
        part = TaskContext.get().partitionId()
        texts = ((i, t or "") for b in batches for at in range(0, b.num_rows, 256)
                 for i, t in zip(*(c.to_pylist() for c in b.slice(at, 256).columns)))
        first = next(texts, None)
        if first is not None:
            done = _write_part(chain([first], texts), fs, f"{inner}/part-{part:06}.arrow", encoder_of(tokenizer),
                               length, end_id)
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (part, *done)],
                                             names=["part", "docs", "tokens"])

    count = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange(count, "id").sortWithinPartitions("id"))
    written = stored(ordered.mapInArrow(encode, "part long, docs long, tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame, path: str) -> DataFrame:
    """Reads the texts of written files back: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the tokens of all texts before it in all files. The
    checksum is over the text's ids, with its end id, as little-endian
    unsigned 32-bit integers.
    """
    def load(batches):
        fs, inner = _files(path)
        for b in batches:
            for part, start in zip(b.column("part").to_pylist(), b.column("start").to_pylist()):
                name = f"{inner}/part-{part:06}.arrow"
                with fs.open_input_file(name.replace(".arrow", ".docs.arrow")) as f:
                    docs = pa.ipc.open_file(f).read_all()
                local = isinstance(fs, pafs.LocalFileSystem)
                with pa.memory_map(name) if local else fs.open_input_file(name) as f:
                    yield from _checksums(pa.ipc.open_file(f), docs, start)

    spread = files.select("part", "start").repartition(max(1, files.count()), "part")
    return spread.mapInArrow(load, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _checksums(sequences: pa.ipc.RecordBatchFileReader, docs: pa.Table, start: int) -> Iterator[pa.RecordBatch]:
    """Walks through a file batch by batch and sums up the ids of each text."""
    ends = np.cumsum(docs["n_tokens"].to_numpy())
    sums, at, doc, crc = np.zeros(len(ends), np.int64), 0, 0, 0
    for i in range(sequences.num_record_batches):
        rows = sequences.get_batch(i)
        ids = rows.column("ids").flatten().to_numpy(zero_copy_only=False)
        ids = ids[:int(rows.column("mask").flatten().true_count)].astype("<u4")
        stop = at + len(ids)
        while doc < len(ends) and at < stop:
            upto = min(int(ends[doc]), stop)
            crc = zlib.crc32(ids[at - stop + len(ids):upto - stop + len(ids)], crc)
            at = upto
            if at == ends[doc]:
                sums[doc], crc, doc = crc, 0, doc + 1
    for b in docs.select(["doc_id", "first", "n_tokens"]).combine_chunks().to_batches():
        yield pa.RecordBatch.from_arrays(
            [b.column(0), pa.array(b.column(1).to_numpy() + start), b.column(2), pa.array(sums)],
            names=["doc_id", "start", "n_tokens", "ids_crc32"])


def tokenize(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Writes ``docs`` as token files in the shared folder and reads each text's place and checksum back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch(docs.sparkSession, "sequences")
    return read_documents(write_sequences(docs, path, tokenizer), path)


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents: ``doc_id, start, n_tokens, ids_crc32``."""
    return tokenize(read(spark, root, "documents"))
