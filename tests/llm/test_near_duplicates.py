"""Near-duplicate groups and components against brute force on invented texts."""

import random

import numpy as np
import pytest
import xxhash

from shoptrail.llm import links, queries, simhash

SCHEMA = "doc_id long, text string"


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_component_roots(spark):
    rng = random.Random(1)
    linked = ([(i, i + 1) for i in range(100, 140)] + [(500, n) for n in range(501, 560)]
              + [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
              + [(7, 7), (9, 8), (8, 9)])
    df = spark.createDataFrame(linked + [(None, 3)], "a long, b long")
    found = {r.node: r.root for r in links.component_roots(df).collect()}
    expected = components({n for pair in linked for n in pair}, linked)
    assert found == {n: root for n, root in expected.items() if n != root}
    assert links.component_roots(df.where("a < 0")).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    rng = random.Random(2)
    texts = [None, "", " \t", "One", "a b c", "a b c d", "A\x0bB C D é É e f"] + [
        " ".join(rng.choices("abcdefgh", k=n)) for n in (5, 50, 70_000)]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("max_bits", [4, 3, 1])
def test_similar_fingerprints_connect_all_linked(spark, max_bits):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(200)}
    for centre in list(prints)[:5]:  # dense groups, larger than a small bucket
        for _ in range(60):
            changed = centre
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                changed ^= 1 << bit
            prints.add(changed)
    values = np.array(sorted(prints), np.uint64)
    near, signed = np.bitwise_count(values[:, None] ^ values) <= max_bits, values.view(np.int64)
    linked = [(int(signed[a]), int(signed[b])) for a, b in np.argwhere(near)]
    df = spark.createDataFrame([(int(p),) for p in signed], "simhash long")
    found = [tuple(r) for r in simhash.similar_fingerprints(df, max_bits).collect()]
    assert set(found) <= set(linked)
    nodes = [int(p) for p in signed]
    assert components(nodes, found) == components(nodes, linked)


def test_groups_of_odd_rows(spark):
    long_text = " ".join(f"word{i}" for i in range(30_000))
    rows = [(5, "same text here now"), (3, "same text here now"), (3, "same text here now"),
            (9, None), (8, ""), (None, "quite another text of words"), (None, "same text here now"),
            (1, long_text), (2, long_text + " end")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], SCHEMA + ", `group` string")
    found = simhash.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [
        (0, 0), (0, 3), (1, 1), (2, 1), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.group) for r in kept.collect()) == [
        (0, "kept"), (1, "kept"), (3, "kept"), (8, "kept")]
    assert simhash.one_per_group(docs.where("doc_id < 0")).count() == 0


def test_query(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    linked = [(a, b) for a in prints for b in prints
              if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = components(prints, linked)
    rows = queries.near_duplicates(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in prints}
