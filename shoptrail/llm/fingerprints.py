"""Document fingerprints by consistent weighted sampling.

A text is a bag of weighted terms (pairs of neighbouring words, by how often
they occur). For each of the fingerprint's samples every term draws from
gamma-distributed values that depend on the term alone, and the term with the
least result is kept with its quantised weight (Ioffe, "Improved consistent
sampling, weighted minhash and L1 sketching"). Two texts agree on a sample with
the probability of their generalised Jaccard similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.text_arrays import hashed_words, mix, shingle_hashes

SAMPLES = 64
TERMS_AT_ONCE = 1 << 12
_TABLE_BITS = 12

# Each term takes a row of each table, named by its own 12 bits of the term's
# hash, so that hardly two terms share all three.
_rng = np.random.default_rng(11)
_shape = (1 << _TABLE_BITS, SAMPLES)
_STEP = _rng.gamma(2, 1, _shape).astype(np.float32)
_LOG_SCALE = np.log(_rng.gamma(2, 1, _shape)).astype(np.float32)
_SHIFT = _rng.random(_shape, dtype=np.float32)


def fingerprint(text: str | None) -> np.ndarray:
    """The samples of a text, 16 bits each; zeros if it has no words."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    words, _ = hashed_words(data, np.array([0, len(data)]))
    if not len(words):
        return np.zeros(SAMPLES, np.uint16)
    before_first = np.zeros(1, np.uint64)
    terms, weights = np.unique(shingle_hashes(np.concatenate((before_first, words)), 2),
                               return_counts=True)
    logs = np.log(weights).astype(np.float32)[:, None]
    least, kept = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    columns, mask = np.arange(SAMPLES), np.uint64((1 << _TABLE_BITS) - 1)
    for low in range(0, len(terms), TERMS_AT_ONCE):
        some = terms[low:low + TERMS_AT_ONCE]
        step = _STEP[some & mask]
        shift = _SHIFT[(some >> np.uint64(_TABLE_BITS)) & mask]
        level = np.floor(logs[low:low + TERMS_AT_ONCE] / step + shift)
        result = (_LOG_SCALE[(some >> np.uint64(2 * _TABLE_BITS)) & mask]
                  - step * (level - shift + 1))
        row = result.argmin(axis=0)
        best = result[row, columns]
        better = best < least
        least[better] = best[better]
        sample = mix(some[row] + level[row, columns].astype(np.int64).astype(np.uint64))
        kept[better] = sample[better]
    return (kept >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples: an estimate of the texts' similarity."""
    return float((a == b).mean())


def _ranges(docs: DataFrame, count: int):
    """Column with the number of the ``place`` range that a row falls in."""
    shares = [i / count for i in range(count)]
    starts = np.unique(docs.approxQuantile("place", shares, 0.1 / count) or [0.0])

    @F.pandas_udf("int")
    def number(place: pd.Series) -> pd.Series:
        found = np.searchsorted(starts, place.to_numpy(np.float64), "right") - 1
        return pd.Series(np.maximum(found, 0).astype(np.int32))

    return number("place")


def with_next_text(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """``doc_id, text`` in runs that can be read pairwise, and ``run, borrowed``.

    Rows are dealt to tasks by ranges of ``doc_id`` and sorted, and each range
    ends with a borrowed copy of the row that follows it (of the very first
    row after the last). Null ids come first; repeated ids are in a fixed order.
    """
    spark = docs.sparkSession
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                         place.alias("place"))
    placed = placed.withColumn("run", _ranges(placed, ranges))
    # One small row per range from here on.
    order = Window.orderBy("run")
    heads = placed.groupBy("run").agg(F.min("place").alias("place"))
    heads = heads.select("run", "place", F.coalesce(
        F.lag("run").over(order), F.max("run").over(Window.partitionBy())).alias("lent_to"))
    borrowed = (placed.join(F.broadcast(heads), ["run", "place"]).groupBy("lent_to", "doc_id")
                .agg(F.min_by("text", F.xxhash64("text")).alias("text"))
                .select("doc_id", "text", F.col("lent_to").alias("run"), F.lit(True).alias("borrowed")))
    own = placed.select("doc_id", "text", "run", F.lit(False).alias("borrowed"))
    return (own.union(borrowed).repartition("run")
            .sortWithinPartitions("run", "borrowed", F.col("doc_id").asc_nulls_first(),
                                  F.xxhash64("text")))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the start of ``following``."""
    size = len(text) // 4
    return text[:len(text) - size] + following[:size]


def compared_fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy and the next document.

    Columns: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. The edited copy has the last quarter of the text
    replaced by the start of the next document in ``doc_id`` order. Null texts
    are empty; a text without words has a fingerprint of zeros.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, run, borrowed in zip(*(batch[i].to_pylist() for i in range(4))):
                samples = fingerprint(text)
                if last and last[2] == run:
                    changed = edited(last[1], text)
                    other = fingerprint(changed)
                    rows.append((last[0], len(last[1]),
                                 hashlib.sha256(changed.encode()).hexdigest(),
                                 last[3].astype(">u2").tobytes().hex(),
                                 other.astype(">u2").tobytes().hex(),
                                 likeness(last[3], other), likeness(last[3], samples)))
                last = None if borrowed else (doc_id, text, run, samples)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        batch["doc_id"].type, pa.int64(), pa.string(), pa.string(), pa.string(),
                        pa.float64(), pa.float64()))],
                    names=["doc_id", "n_chars", "edited_sha256", "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_next_text(docs).mapInArrow(compare, (
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"))
