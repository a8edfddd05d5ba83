"""A manifest that proves what a dataset holds: a Merkle tree over all of its rows.

Each row has a digest. Per group (the documents' source) the digests are hashed in
runs of 16, the results again in runs of 16, until one is left; the groups' digests
are hashed the same way to one root. Whoever knows the root can check a row with
the digests beside its way up.

A tree is cut into aligned blocks of a few levels. Within a block the nodes lie in
van Emde Boas order: its upper half first, then each subtree of its lower half, all
stored the same way. So a short way up touches few places, whatever the size of a
cache line or page, and every address follows from arithmetic alone. The roots of
the blocks are the leaves of the next blocks above them. One task handles one block,
so no group of any size ever meets in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 16
HEIGHT = 3  # levels of a block below its root, so 4096 leaves
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_ROW_BITS = 33  # of monotonically_increasing_id, within a partition
_EMPTY = b"0" * 64
_PATH = "left array<string>, right array<string>"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the columns' texts, each with its length in bytes; ``-`` is null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.when(text.isNull(), "-").otherwise(
        F.concat(F.octet_length(text), F.lit(":"), text)) for text in texts)), 256)


# --- one block ---------------------------------------------------------------

def block_size(levels: int) -> int:
    """Nodes of a full subtree with this many levels."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(depth: int, index, levels: int):
    """Where node ``index`` (a number or an array) of a depth lies in its block."""
    if levels == 1:
        return index
    top = levels // 2
    if depth < top:
        return address(depth, index, top)
    below = FANOUT ** (depth - top)
    return (block_size(top) + index // below * block_size(levels - top)
            + address(depth - top, index % below, levels - top))


def _hash(text: bytes) -> bytes:
    return hashlib.sha256(text).hexdigest().encode()


def levels_of(total: int, height: int) -> int:
    """Levels of a block in a tree with ``total`` leaves at this level."""
    levels = 1
    while levels <= height and total > 1:
        levels, total = levels + 1, -(-total // FANOUT)
    return levels


class Block:
    """The nodes of one block, ``count`` of them leaves."""

    def __init__(self, nodes: np.ndarray, count: int, levels: int):
        self.nodes, self.levels = nodes, levels
        self.counts = [count]  # nodes of each level, the lowest first
        for _ in range(levels - 1):
            self.counts.append(-(-self.counts[-1] // FANOUT))

    @classmethod
    def of(cls, leaves: np.ndarray, levels: int) -> Block:
        block = cls(np.full(block_size(levels), _EMPTY, "S64"), len(leaves), levels)
        block.nodes[address(levels - 1, np.arange(len(leaves)), levels)] = leaves
        for level in range(1, levels):
            block.nodes[address(levels - 1 - level, np.arange(block.counts[level]), levels)] = [
                _hash(block.run(level - 1, i)) for i in range(block.counts[level])]
        return block

    @classmethod
    def stored(cls, nodes: bytes, count: int, levels: int) -> Block:
        return cls(np.frombuffer(nodes.hex().encode(), "S64"), count, levels)

    def run(self, level: int, i: int) -> bytes:
        """The digests of run ``i`` of a level, counted from the leaves."""
        places = np.arange(i * FANOUT, min((i + 1) * FANOUT, self.counts[level]))
        return self.nodes[address(self.levels - 1 - level, places, self.levels)].tobytes()

    def beside(self, place: int, from_level: int = 0) -> Iterator[tuple[bytes, bytes]]:
        """The digests to the left and right of the way up from node ``place``."""
        for level in range(from_level, self.levels - 1):
            run, nth = self.run(level, place // FANOUT), place % FANOUT * 64
            yield run[:nth], run[nth + 64:]
            place //= FANOUT


# --- trees of blocks ---------------------------------------------------------

def _numbered(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` with ``tree`` (the number of their group), ``place`` in it and its
    ``total`` of rows; groups and keys ascend, nulls first, ties by digest.

    Rows are sorted over all tasks. Only one row per task and group takes part in
    the running totals that turn places within tasks into places within groups.
    """
    order = ["group", "key", "leaf", "present"]
    row = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("*", F.spark_partition_id().alias("part"), row.alias("row")).write.parquet(folder))
    placed = rows.sparkSession.read.parquet(folder)
    group = Window.partitionBy("group")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
             .select(F.col("group").alias("of_group"), F.col("part").alias("of_part"),
                     (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("n").over(group).alias("total"),
                     (F.dense_rank().over(Window.orderBy("group")) - 1).cast("long").alias("tree")))
    same = F.col("group").eqNullSafe(F.col("of_group")) & (F.col("part") == F.col("of_part"))
    return placed.join(parts, same).select("tree", (F.col("row") + F.col("shift")).alias("place"),
                                           "total", "key", "leaf", "present")


def _block_of(place: str, span: int) -> Column:
    return F.floor(F.col(place) / span).alias("block")


def _grown(leaves: DataFrame, folder: str, height: int) -> list[DataFrame]:
    """The blocks over ``leaves`` (``tree, place, total, digest``), tier upon tier."""
    span = FANOUT**height

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        total = rows["total"][0].as_py()
        leaves = np.array([digest.encode() for digest in rows["digest"].to_pylist()], "S64")
        nodes = Block.of(leaves, levels_of(total, height)).nodes
        return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "total": [total],
                         "leaves": [len(leaves)], "root": [nodes[0].decode()],
                         "nodes": pa.array([bytes.fromhex(nodes.tobytes().decode())], pa.binary())})

    spark, tiers = leaves.sparkSession, []
    most = leaves.agg(F.max("total")).first()[0] or 0
    while not tiers or most > 1:
        path = f"{folder}/{len(tiers)}"
        (leaves.withColumn("block", _block_of("place", span)).groupBy("tree", "block")
         .applyInArrow(build, "tree long, block long, total long, leaves long, root string, "
                              "nodes binary").write.parquet(path))
        tiers.append(spark.read.parquet(path))
        most = -(-most // span)
        leaves = tiers[-1].where(F.col("total") > span).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / span).alias("total"),
            F.col("root").alias("digest"))
    return tiers


def _roots(tiers: list[DataFrame], height: int) -> DataFrame:
    whole = [blocks.where(F.col("total") <= FANOUT**height).select("tree", "root")
             for blocks in tiers]
    roots = whole[0]
    for more in whole[1:]:
        roots = roots.union(more)
    return roots


def _leaf_paths(blocks: DataFrame, height: int) -> DataFrame:
    """``tree, place, left, right``: the digests beside each leaf's way to the root,
    from ``blocks`` that have those beside their own way."""
    span = FANOUT**height

    def paths(rows: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        block = Block.stored(row["nodes"], row["leaves"], levels_of(row["total"], height))
        beside = [list(block.beside(place)) for place in range(row["leaves"])]
        left, right = ([[pair[side].decode() for pair in path] + row[name] for path in beside]
                       for side, name in enumerate(("left", "right")))
        texts = pa.list_(pa.string())
        return pa.table({"tree": pa.array([row["tree"]] * len(beside), pa.int64()),
                         "place": pa.array(range(row["block"] * span,
                                                 row["block"] * span + len(beside)), pa.int64()),
                         "left": pa.array(left, texts), "right": pa.array(right, texts)})

    return blocks.groupBy("tree", "block").applyInArrow(paths, f"tree long, place long, {_PATH}")


def _with_paths(tiers: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """The lowest blocks with the digests beside the way from their root upwards.

    ``tops`` (``tree, left, right``) has those beside the way from a tree's root.
    """
    above = None
    for blocks in reversed(tiers):
        known = (blocks.where(F.col("total") <= FANOUT**height).select("tree", "block")
                 .join(tops, "tree").select("tree", "block", "left", "right"))
        if above is not None:
            known = known.union(above)
        found = blocks.join(known, ["tree", "block"])
        above = _leaf_paths(found, height)
    return found


def audited(docs: DataFrame, folder: str, present: Mapping[str, Column] | None = None,
            columns: Sequence[str] = COLUMNS, group: str = "source", key: str = "doc_id",
            height: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``docs`` under ``folder`` and check every row against it.

    ``present`` gives columns as they are found now, where they may differ from what
    the manifest is built on. Returns, per row, its ``key``, ``leaf``, the group's
    ``subroot``, the ``root``, ``proof_sha256`` (digest of the digests beside its way
    up, from the leaf to the root and left to right), ``folded_root`` (the root that
    the present row leads to) and ``verified`` (whether that is the root).

    Null groups and keys come first; rows with the same key are in order of their
    digests, and equal rows are separate leaves. Columns may be null and texts empty
    or of any length. Without rows the result is empty.
    """
    rows = docs.select(
        F.col(group).alias("group"), F.col(key).alias("key"),
        row_digest([F.col(c) for c in columns]).alias("leaf"),
        row_digest([(present or {}).get(c, F.col(c)) for c in columns]).alias("present"))
    spark, span = docs.sparkSession, FANOUT**height
    # The texts are read once, for their digests; sorting reads its input twice.
    rows.write.parquet(f"{folder}/digests")
    leaves = _numbered(spark.read.parquet(f"{folder}/digests"), f"{folder}/leaves")
    tiers = _grown(leaves.select("tree", "place", "total", F.col("leaf").alias("digest")),
                   f"{folder}/blocks", height)
    roots = _roots(tiers, height)
    groups = roots.count()
    top = _grown(roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                              F.lit(groups).cast("long").alias("total"),
                              F.col("root").alias("digest")), f"{folder}/top", height)
    root = (_roots(top, height).first() or {"root": ""})["root"]
    no_path = spark.range(1).select(F.col("id").alias("tree"), *(
        F.array().cast("array<string>").alias(side) for side in ("left", "right")))
    tops = _leaf_paths(_with_paths(top, no_path, height), height).select(
        F.col("place").alias("tree"), "left", "right")
    blocks = _with_paths(tiers, tops, height).join(roots.withColumnRenamed("root", "subroot"), "tree")

    def check(docs: pa.Table, blocks: pa.Table) -> pa.Table:
        docs, row = docs.sort_by("place"), blocks.to_pylist()[0]
        block = Block.stored(row["nodes"], row["leaves"], levels_of(row["total"], height))
        above = [(a.encode(), b.encode()) for a, b in zip(row["left"], row["right"])]
        proofs, folded, last = [], [], None
        for place, now in zip(docs["place"].to_pylist(), docs["present"].to_pylist()):
            place -= row["block"] * span
            path = []
            if block.levels > 1:
                if place // FANOUT != last:  # what lies above a run is the same for all of it
                    last, run = place // FANOUT, block.run(0, place // FANOUT)
                    higher = [*block.beside(last, 1), *above]
                    text = b"".join(a + b for a, b in higher)
                nth = place % FANOUT * 64
                path = [(run[:nth], run[nth + 64:])]
            elif last is None:
                last, higher, text = 0, above, b"".join(a + b for a, b in above)
            proofs.append(hashlib.sha256(b"".join(a + b for a, b in path) + text).hexdigest())
            node = now.encode()
            for left, right in path + higher:
                node = _hash(left + node + right)
            folded.append(node.decode())
        count = len(docs)
        return pa.table({
            "key": docs["key"], "leaf": docs["leaf"],
            "subroot": pa.array([row["subroot"]] * count), "root": pa.array([root] * count),
            "proof_sha256": pa.array(proofs), "folded_root": pa.array(folded),
            "verified": pa.array([node == root for node in folded])})

    kind = docs.schema[key].dataType.simpleString()
    found = (leaves.withColumn("block", _block_of("place", span)).groupBy("tree", "block")
             .cogroup(blocks.groupBy("tree", "block"))
             .applyInArrow(check, f"key {kind}, leaf string, subroot string, root string, "
                                  "proof_sha256 string, folded_root string, verified boolean"))
    return found.withColumnRenamed("key", key)
