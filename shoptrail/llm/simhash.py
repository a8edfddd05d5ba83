"""Near-duplicate documents by SimHash, found through deletion variants.

Two fingerprints that differ in at most four bits are cut into three segments;
at least one segment then differs in at most one bit. So every fingerprint is
indexed under each of its segments with one bit left out (64 variants in all),
fingerprints that share a variant meet, and their full distance is checked.
Copies with equal fingerprints are merged before the index is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.llm.columns import set_aside
from shoptrail.llm.links import component_roots
from shoptrail.session import run_dir

BITS = 64
SMALL_BUCKET = 16   # buckets up to this size are compared pair by pair
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, width: int = 4) -> int:
    """64-bit SimHash of a text's ``width``-word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words is one shingle; a text without words (or null) gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < width:
        words, width = [b" ".join(words)], 1
    ends = np.cumsum([len(word) + 1 for word in words])
    joined, count = b" ".join(words), len(words) - width + 1
    starts = [0, *ends[:count - 1].tolist()]
    stops = (ends[width - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for low in range(0, count, HASHES_AT_ONCE):
        part = np.array([digest(joined[a:b], 42) for a, b in
                         zip(starts[low:low + HASHES_AT_ONCE], stops[low:low + HASHES_AT_ONCE])],
                        dtype="<u8")
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``docs`` plus ``simhash`` (the fingerprint as a signed long)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), width) for text in batch["text"]],
                              dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints)],
                                             names=[*batch.schema.names, "simhash"])

    docs = docs.drop("simhash")
    schema = T.StructType([*docs.schema.fields, T.StructField("simhash", T.LongType())])
    return docs.mapInArrow(add, schema)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """``(first bit, width)`` of the fewest segments of which one differs in at
    most one bit when the whole differs in at most ``max_bits``."""
    count = max_bits // 2 + 1
    edges = [round(i * BITS / count) for i in range(count + 1)]
    return list(zip(edges, (b - a for a, b in zip(edges, edges[1:]))))


def _variants(max_bits: int):
    """Column of all one-wildcard segment variants of ``simhash``."""
    keys = []
    for number, (first, width) in enumerate(_segments(max_bits)):
        segment = F.shiftrightunsigned("simhash", first)
        for bit in range(width):
            mask = ((1 << width) - 1) ^ (1 << bit)
            kept = segment.bitwiseAND(F.lit(mask - (mask >> 63 << 64)))  # as a signed long
            keys.append(F.struct(F.lit(number * BITS + bit).cast("short").alias("wildcard"),
                                 kept.alias("segment")))
    return F.array(*keys)


def _linked_in_large(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is linked in one bucket: at most one per member.

    Members leave the pool once reached, so a dense bucket takes few
    comparisons and never yields all its pairs.
    """
    found, pool = [], prints.view(np.uint64)
    while len(pool):
        reached, pool = [pool[0]], pool[1:]
        while reached and len(pool):
            one = reached.pop()
            near = np.bitwise_count(pool ^ one) <= max_bits
            if near.any():
                new = pool[near]
                found.extend((int(one), int(other)) for other in new)
                reached.extend(new)
                pool = pool[~near]
    return found


def _bucket_links(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["members"]
            sizes = np.asarray(lists.value_lengths())
            flat = np.asarray(lists.flatten()).view(np.uint64)
            owner = np.repeat(np.where(sizes <= SMALL_BUCKET, np.arange(len(sizes)), -1), sizes)
            left, right = [], []
            for step in range(1, min(SMALL_BUCKET, int(sizes.max(initial=1)))):
                a, b = flat[:-step], flat[step:]
                near = ((owner[:-step] == owner[step:]) & (owner[step:] >= 0)
                        & (np.bitwise_count(a ^ b) <= max_bits))
                left.append(a[near])
                right.append(b[near])
            ends = np.cumsum(sizes)
            for i in np.flatnonzero(sizes > SMALL_BUCKET):
                pairs = _linked_in_large(flat[ends[i] - sizes[i]:ends[i]], max_bits)
                if pairs:
                    pairs = np.array(pairs, np.uint64)
                    left.append(pairs[:, 0])
                    right.append(pairs[:, 1])
            if left:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(side).view(np.int64)) for side in (left, right)],
                    names=["a", "b"])
    return link


def similar_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` between distinct ``simhash`` values at most ``max_bits``
    apart: enough of them to connect all that are linked."""
    # Fingerprints are small but yield 64 rows each: a stated number of
    # partitions keeps them from being gathered into a few tasks first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = (prints.select("simhash").distinct().repartition(tasks, F.xxhash64("simhash"))
                .select("simhash", F.explode(_variants(max_bits)).alias("variant")))
    buckets = (variants.groupBy("variant").agg(F.collect_list("simhash").alias("members"))
               .where(F.size("members") > 1).select("members"))
    return buckets.mapInArrow(_bucket_links(max_bits), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 4, max_bits: int = 4,
                          keep_text: bool = True) -> DataFrame:
    """``docs`` plus ``simhash``, ``group`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and linked documents form a group. ``group`` identifies it and is
    never null; ``component_id`` is its smallest ``doc_id`` (null if none of
    its documents has one). Null and empty texts have fingerprint zero and are
    grouped like any other; repeated rows stay. The fingerprinted rows are
    written to the session's shared folder once, without their text unless
    ``keep_text``, so no text is hashed twice.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "fingerprinted")
    marked = with_fingerprints(docs.drop("group", "component_id"), width)
    (marked if keep_text else marked.drop("text")).write.parquet(folder)
    marked = spark.read.parquet(folder)
    prints = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(similar_fingerprints(prints, max_bits))
    grouped = (prints.join(roots, prints.simhash == roots.node, "left")
               .select("simhash", "first_id", F.coalesce("root", "simhash").alias("group")))
    first = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    members = grouped.select("simhash", "group").join(first, "group")
    return marked.join(members, "simhash").select(*marked.columns, "group", "component_id")


def one_per_group(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group,
    with the columns of ``docs``. Of repeated rows with that id one stays; a
    group without any id keeps one document."""
    plain, restore = set_aside(docs, "doc_id", "text")
    groups = near_duplicate_groups(plain, width, max_bits)
    return restore(groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
                   .dropDuplicates(["group"]))
