"""The dataset manifest against a plain tree over lists."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import merkle
from shoptrail.session import run_dir

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _up(nodes, path):
    """Root of ``nodes``; ``path`` maps each leaf index to the runs it passes."""
    places = {i: i for i in range(len(nodes))}
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for leaf, at in places.items():
            run, nth = runs[at // 16], at % 16
            path.setdefault(leaf, []).append((run[:nth], run[nth + 1:]))
            places[leaf] = at // 16
        nodes = [_h(*run) for run in runs]
    return nodes[0]


def _plain(rows, changed):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    first = lambda row: (row[0] is not None, row[0] or 0, _leaf(row))
    paths, subroots = {}, []
    for name in names:
        paths[name] = {}
        groups[name].sort(key=first)
        subroots.append(_up([_leaf(row) for row in groups[name]], paths[name]))
    top = {}
    root = _up(subroots, top)
    found = []
    for g, name in enumerate(names):
        for i, row in enumerate(groups[name]):
            path = paths[name].get(i, []) + top.get(g, [])
            node = _leaf(changed(row))
            for left, right in path:
                node = _h(*left, node, *right)
            found.append((row[0], _leaf(row), subroots[g], root,
                          _h(*(d for left, right in path for d in left + right)), node,
                          node == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("height,sizes", [
    (1, [700, 1, 16, 17, 300]), (2, [700, 256, 257]), (3, [4100, 3]), (3, [1]), (3, [40]),
    (1, [1] * 40)])
def test_manifest_equals_a_plain_tree(spark, height, sizes):
    rnd = random.Random(1)
    names = [None, "é", "Z", "a", "😀", *(f"s{i}" for i in range(99))]
    rows = [(i * 1000 + d, name, rnd.choice([None, "en"]), d, rnd.choice(["", None, "Ab C", "ü" * d]))
            for i, (name, n) in enumerate(zip(names, sizes)) for d in range(n)]
    if len(rows) > 30:   # odd rows: no key, and equal rows
        rows += [(None, *rows[0][1:]), rows[20], rows[20]]
    rnd.shuffle(rows)
    text = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))

    def changed(row):
        hit = row[0] is not None and row[0] % 3 == 0 and row[4] is not None
        return (*row[:4], row[4].lower()) if hit else row

    docs = spark.createDataFrame(rows, SCHEMA).withColumn("tree", F.lit("clashing name"))
    found = merkle.audited(docs, run_dir(spark, "manifest-test"), {"text": text}, height=height)
    assert sorted(map(tuple, found.collect()), key=str) == _plain(rows, changed)


def test_no_rows_no_proofs(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.audited(docs, run_dir(spark, "manifest-test")).collect() == []


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_every_node_has_its_own_address(levels):
    found = np.concatenate([merkle.address(d, np.arange(merkle.FANOUT**d), levels)
                            for d in range(levels)])
    assert sorted(found) == list(range(merkle.block_size(levels)))
    if levels == 4:   # the upper half comes first, then each lower subtree in one piece
        assert sorted(found[:17]) == list(range(17))
        assert merkle.address(2, 1, 4) == 17 + 17 and merkle.address(3, 16, 4) == 17 + 17 + 1
