"""Pack tokenised documents into as few equal-capacity sequences as possible.

Large-item matching: pieces above a third of the capacity fit at most twice in
a sequence, so they are matched first, the largest with the largest that still
fits; smaller pieces then go, in falling size, where they leave the least room.

Lengths are whole numbers up to the capacity, so the packing is worked out on
the count of pieces per length, which is small whatever the corpus. Its steps
say which ranks of a length go where; every piece then finds its own place.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.llm.tokens import encoder
from shoptrail.session import run_dir

STEP_SCHEMA = ("length long, first_rank long, end_rank long, first_sequence long, "
               "per_sequence long, at long")


def packing_steps(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Where the pieces of each length go, as rows of :data:`STEP_SCHEMA`.

    Pieces ranked ``first_rank`` up to ``end_rank`` of ``length`` fill the
    sequences from ``first_sequence`` on, ``per_sequence`` in each, beginning
    at offset ``at``.
    """
    left = {length: n for length, n in counts.items() if n}
    ranked: dict[int, int] = defaultdict(int)
    steps: list[tuple[int, ...]] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> [(first, how many)]
    rooms: list[int] = []
    sequences = 0

    def place(length: int, n: int, first: int, each: int, at: int) -> None:
        steps.append((length, ranked[length], ranked[length] + n, first, each, at))
        ranked[length] += n
        left[length] -= n

    def leave(size: int, first: int, n: int) -> None:
        if size and n:
            if not room[size]:
                insort(rooms, size)
            room[size].append((first, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        mate = bisect_left(large, capacity - length + 1) - 1
        other = large[mate] if mate >= 0 else None
        if other == length and left[length] == 1:
            mate -= 1
            other = large[mate] if mate >= 0 else None
        if other is None:
            n, used = left[length], length
            place(length, n, sequences, 1, 0)
        elif other == length:
            n, used = left[length] // 2, 2 * length
            place(length, 2 * n, sequences, 2, 0)
        else:
            n, used = min(left[length], left[other]), length + other
            place(length, n, sequences, 1, 0)
            place(other, n, sequences, 1, length)
        leave(capacity - used, sequences, n)
        sequences += n
        large = [length for length in large if left[length]]

    for length in sorted((length for length, n in left.items() if n), reverse=True):
        while left[length]:
            tight = bisect_left(rooms, length)
            if tight == len(rooms):
                n = -(-left[length] // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            size = rooms[tight]
            first, n = room[size].pop()
            if not room[size]:
                rooms.pop(tight)
            each = min(size // length, left[length])
            filled = min(n, left[length] // each)
            place(length, filled * each, first, each, capacity - size)
            leave(size - each * length, first, filled)
            leave(size, first + filled, n - filled)
    return steps


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenised texts, each with ``end_id`` after it, cut at every ``capacity`` ids.

    Columns: ``doc_id, piece, start, length, ids`` (little-endian unsigned
    32-bit), and ``task, nth``: the piece is the ``nth`` of its length that
    this task met.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(name, kind) for name, kind in (
        ("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()),
        ("ids", T.BinaryType()), ("task", T.LongType()), ("nth", T.LongType())))])
    names = schema.fieldNames()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, met = encoder(tokenizer), TaskContext.get().partitionId(), defaultdict(int)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            kinds = [batch["doc_id"].type, pa.int32(), pa.int64(), pa.int64(), pa.binary(),
                     pa.int64(), pa.int64()]
            rows, size = [], 0
            for doc_id, ids in zip(batch["doc_id"].to_pylist(),
                                   words.encode_column(batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, part, task, met[length]))
                    met[length] += 1
                    size += len(part)
                    if size > 1 << 23:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def packed(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its place: ``doc_id, piece, start,
    length, ids, sequence_id, offset``.

    Only documents longer than ``capacity`` are cut. Null and empty texts are
    one piece that holds ``end_id``; repeated rows are packed as often as they
    occur. Pieces are written to the session's shared folder once.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "token-pieces")
    (token_pieces(docs, tokenizer, end_id, capacity)
     .write.option("compression", "zstd").parquet(f"{folder}/pieces"))
    pieces = spark.read.parquet(f"{folder}/pieces")
    counts = pieces.groupBy("length", "task").count()
    before = (Window.partitionBy("length").orderBy("task")
              .rowsBetween(Window.unboundedPreceding, -1))
    # Written, so that Spark knows its size when it chooses how to join it.
    (counts.select("length", "task", "count",
                   F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
     .write.parquet(f"{folder}/starts"))
    starts = spark.read.parquet(f"{folder}/starts")
    totals = {row["length"]: row["total"] for row in
              starts.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    steps = spark.createDataFrame(packing_steps(totals, capacity), STEP_SCHEMA)
    ranked = (pieces.join(starts.drop("count"), ["length", "task"])
              .withColumn("rank", F.col("earlier") + F.col("nth")))
    here = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(steps), "length")
            .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
            .select("doc_id", "piece", "start", "length", "ids",
                    (F.col("first_sequence") + F.floor(here / F.col("per_sequence")))
                    .alias("sequence_id"),
                    (F.col("at") + here % F.col("per_sequence") * F.col("length"))
                    .alias("offset")))
