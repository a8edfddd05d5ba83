"""Connected components of a link table, without collecting it anywhere.

Alternating large-star and small-star steps (Kiveris et al., "Connected
components in MapReduce and beyond") turn every component into a star around
its smallest node. Each step is two aggregates and a join whose output is no
larger than the links, and each round is cut off with a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.session import shared_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return (both.where("low > node").join(least, "node")
            .select(F.col("low").alias("node"), F.least("node", "least").alias("low")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = (links.join(least, "node").where("low > least")
             .select(F.col("low").alias("node"), F.col("least").alias("low")))
    return moved.union(least.select("node", F.col("least").alias("low"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node that is not itself the root.

    ``links`` has two columns of the same ordered type, one row per link in
    either direction; self-links and repeats are allowed, rows with a null are
    ignored. ``root`` is the smallest node reachable from ``node``.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(f"`{name}`") for name in links.columns)
    current = (links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
               .distinct().checkpoint())
    state = None
    while True:
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == state or not now[0]:
            return current.withColumnRenamed("low", "root")
        state = now
        current = _small_star(_large_star(current)).checkpoint()
