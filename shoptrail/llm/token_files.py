"""Token ids as Arrow files of equal-length sequences.

Each file holds record batches of two fixed-size-list columns: ``ids`` and
``mask`` (true for a token, false for padding after the file's last one). All
batches but the last have the same number of rows, so sequence ``i`` is found
by arithmetic and read as a view of the mapped file, without a copy.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.llm.files import located
from shoptrail.llm.tokens import encoder

ROWS_PER_BATCH = 64


class TokenFile:
    """Random access to the sequences and tokens of one file."""

    def __init__(self, path: str):
        files, plain = located(path)
        source = (pa.memory_map(plain) if isinstance(files, fs.LocalFileSystem)
                  else files.open_input_file(plain))
        self.reader = pa.ipc.open_file(source)
        self.length = self.reader.schema.field("ids").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of sequence ``i``, as views of the file."""
        batch = self.reader.get_batch(i // ROWS_PER_BATCH)
        row = i % ROWS_PER_BATCH
        return (batch["ids"].slice(row, 1).flatten().to_numpy(),
                batch["mask"].slice(row, 1).flatten())

    def tokens(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from position ``first`` of the file on."""
        size, parts = ROWS_PER_BATCH * self.length, []
        while count:
            ids = self.reader.get_batch(first // size)["ids"].flatten().to_numpy()
            part = ids[first % size:first % size + count]
            parts.append(part)
            first, count = first + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


class _Writer:
    def __init__(self, folder: str, task: int, length: int, id_type: np.dtype):
        self.length, self.id_type = length, id_type
        self.path = posixpath.join(folder, f"tokens-{task:06d}-{uuid.uuid4().hex[:12]}.arrow")
        files, plain = located(self.path)
        files.create_dir(posixpath.dirname(plain), recursive=True)
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(id_type), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.sink = files.open_output_stream(plain)
        self.out = pa.ipc.new_file(self.sink, self.schema)
        self.waiting, self.size, self.written = [], 0, 0

    def add(self, ids: bytes) -> tuple[int, int]:
        """Append one document; its first position and number of ids."""
        values = np.frombuffer(ids, "<u4").astype(self.id_type)
        first = self.written + self.size
        self.waiting.append(values)
        self.size += len(values)
        if self.size >= ROWS_PER_BATCH * self.length:
            self._flush(ROWS_PER_BATCH * self.length)
        return first, len(values)

    def _flush(self, step: int) -> None:
        """Write all whole batches of ``step`` ids."""
        ids = np.concatenate(self.waiting)
        whole = len(ids) // step * step
        for low in range(0, whole, step):
            self._write(ids[low:low + step], step)
        self.waiting, self.size = [ids[whole:]], len(ids) - whole
        self.written += whole

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < real)
        self.out.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
             for values in (ids, mask)], schema=self.schema))

    def close(self) -> None:
        if self.size:
            ids = np.concatenate(self.waiting)
            padding = np.zeros(-len(ids) % self.length, self.id_type)
            self._write(np.concatenate([ids, padding]), len(ids))
        self.out.close()
        self.sink.close()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2,
                      length: int = 2048) -> DataFrame:
    """Tokenise whole texts in ascending ``doc_id`` order into files under ``folder``.

    Returns the index, written to ``folder/index``: ``doc_id, file, first`` (position
    in the file), ``n_tokens`` and ``start`` (ids of all documents before it). Null
    and empty texts hold only ``end_id``; null ids come first, and rows with the
    same id keep one fixed order. A file left by a lost task is in no index.
    """
    spark = docs.sparkSession
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(name, kind) for name, kind in (
        ("task", T.LongType()), ("file", T.StringType()), ("first", T.LongType()),
        ("n_tokens", T.LongType())))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, writer = encoder(tokenizer), TaskContext.get().partitionId(), None
        small = words.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            writer = writer or _Writer(f"{folder}/data", task, length,
                                       np.dtype(np.uint16 if small else np.uint32))
            places = [writer.add(ids + end) for ids in words.encode_column(batch["text"])]
            count = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([task] * count, pa.int64()),
                 pa.array([writer.path] * count, pa.string()),
                 pa.array([first for first, _ in places], pa.int64()),
                 pa.array([n for _, n in places], pa.int64())], names=schema.fieldNames())
        if writer:
            writer.close()

    order = ["doc_id", F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, schema).write.parquet(f"{folder}/index"))
    index = spark.read.parquet(f"{folder}/index")
    # One row per file is left here, so a single window over them is small.
    files = index.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("task", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return (index.join(starts, "task")
            .select("doc_id", "file", "first", "n_tokens",
                    (F.col("base") + F.col("first")).alias("start")))


def read_token_files(index: DataFrame) -> DataFrame:
    """``index`` plus ``ids``: each document's ids as read from its file, as
    little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = opened = None
        for batch in batches:
            rows = zip(batch["file"].to_pylist(), batch["first"].to_pylist(),
                       batch["n_tokens"].to_pylist())
            found, size, start = [], 0, 0
            for file, first, count in rows:
                if file != path:
                    path, opened = file, TokenFile(file)
                found.append(opened.tokens(first, count).astype("<u4").tobytes())
                size += 4 * count
                if size > 1 << 23:
                    yield _with_ids(batch.slice(start, len(found)), found)
                    start, found, size = start + len(found), [], 0
            if found:
                yield _with_ids(batch.slice(start, len(found)), found)

    schema = T.StructType([*index.schema.fields, T.StructField("ids", T.BinaryType())])
    return index.mapInArrow(read, schema)


def _with_ids(batch: pa.RecordBatch, ids: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())],
                                      names=[*batch.schema.names, "ids"])
