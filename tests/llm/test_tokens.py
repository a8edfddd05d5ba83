"""Token ids, token files and packing: exact round trips on invented and stored texts."""

import os
import random
import zlib

import numpy as np
import pytest

from shoptrail.llm import packing, queries, token_files, tokens
from shoptrail.session import run_dir

ODD = ["", None, "a<|endoftext|>, b", "<|ENDOFTEXT|>", "J̌ x it's. dogs'll, a\x01b c\x01",
       "É́t ﬁ Straße ΑΣ ΑΣ. 12,345.67% \x1c   x　y", "don't!!! 'S THEY'RE, (a)... “hi”, hi”. '.",
       "ä. Ä, é. 5. !.", "|a| A| a|.", "İ* İ$. İ,", "\x00 a\x00. ", "\x01", "x" * 5000, "word " * 30_000]


def ids_of(tokenizer, texts, end):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    return [[*whole.encode(t or "", add_special_tokens=False).ids, end] for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_words_give_the_ids_of_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_WORDS", 40)  # the store overflows again and again
    found = list(tokens.WordEncoder(tokenizer).encode(ODD))
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [
        ids[:-1] for ids in ids_of(tokenizer, ODD, 0)]


def test_other_tokenizers_encode_whole_texts(tokenizer):
    cased = os.path.join(os.path.dirname(tokenizer), "byte_bpe_50k.json")
    found = list(tokens.WordEncoder(cased).encode(ODD))
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [
        ids[:-1] for ids in ids_of(cased, ODD, 0)]


def test_files_round_trip(spark, tokenizer):
    rows = [(len(ODD) - i, text) for i, text in enumerate(ODD)] + [(3, "twice"), (None, "first")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = token_files.write_token_files(docs, tokenizer, run_dir(spark, "files"), length=16)
    found = token_files.read_token_files(index).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: i or -1)
    expected = sorted(map(tuple, ids_of(tokenizer, [t for _, t in rows], 2)))
    assert sorted(tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    file = token_files.TokenFile(found[0].file)
    ids, mask = file.sequence(0)
    assert len(ids) == len(mask) == 16
    assert token_files.read_token_files(token_files.write_token_files(
        docs.limit(0), tokenizer, run_dir(spark, "files"))).count() == 0


def test_files_query(spark, folder, tokenizer):
    docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    expected, start = [], 0
    for doc, ids in zip(docs, ids_of(tokenizer, [d.text for d in docs], 2)):
        expected.append((doc.doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    found = queries.token_id_files(spark, folder)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(map(tuple, found.collect())) == expected


def fewest_sequences(lengths, capacity):
    """The best packing there is, from trying every place for every piece."""
    best = len(lengths)

    def place(rest, used):
        nonlocal best
        if len(used) >= best:
            return
        if not rest:
            best = len(used)
            return
        for i in {u: i for i, u in enumerate(used) if u + rest[0] <= capacity}.values():
            place(rest[1:], [*used[:i], used[i] + rest[0], *used[i + 1:]])
        place(rest[1:], [*used, rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_few_pieces_are_packed_as_well_as_can_be():
    rng, extra, cases = random.Random(5), 0, 300
    for _ in range(cases):
        capacity = rng.choice([6, 10, 24])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        counts = {n: lengths.count(n) for n in lengths}
        more = (len(fill(packing.packing_steps(counts, capacity))[0])
                - fewest_sequences(lengths, capacity))
        assert 0 <= more <= 1
        extra += more
        if all(3 * n > capacity for n in lengths):
            assert more == 0   # pairs are matched as well as possible
    assert extra <= cases * 0.03


def fill(steps):
    """Sequences as lists of (offset, length), and how often each rank is placed."""
    sequences, placed = {}, {}
    for length, low, high, first, each, at in steps:
        for rank in range(low, high):
            placed[length, rank] = placed.get((length, rank), 0) + 1
            k = rank - low
            sequences.setdefault(first + k // each, []).append((at + k % each * length, length))
    return sequences, placed


@pytest.mark.parametrize("capacity", [1, 2, 3, 7, 30, 2048])
def test_packing_steps_place_every_piece_once(capacity):
    for seed in range(40):
        rng = random.Random(seed)
        counts = {}
        for _ in range(rng.randint(0, 300)):
            length = rng.randint(1, capacity if rng.random() < 0.6 else max(1, capacity // 4))
            counts[length] = counts.get(length, 0) + rng.choice([1, 1, 6])
        sequences, placed = fill(packing.packing_steps(counts, capacity))
        assert placed == {(n, r): 1 for n, count in counts.items() for r in range(count)}
        for parts in sequences.values():
            end = 0
            for at, length in sorted(parts):
                assert at == end
                end += length
            assert end <= capacity


def test_packed_query(spark, folder, tokenizer):
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    ids = dict(zip((d.doc_id for d in docs), ids_of(tokenizer, [d.text for d in docs], 0)))
    rows = queries.packed_sequences(spark, folder).collect()
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    assert all(r.ids_crc32 == crc(ids[r.doc_id][r.start:r.start + r.length]) for r in rows)
    used = {}
    for r in rows:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    assert max(used.values()) <= 2048
    assert len(used) <= 1.02 * sum(used.values()) / 2048 + 1


def test_packing_odd_rows(spark, tokenizer):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "word " * 5000)],
                                 "doc_id long, text string")
    rows = packing.packed(docs, tokenizer, capacity=2048).collect()
    assert sorted((r.doc_id or 0, r.piece, r.length) for r in rows) == [
        (0, 0, 1), (1, 0, 1), (1, 0, 1), (2, 0, 2048), (2, 1, 2048), (2, 2, 905)]
    assert len({(r.sequence_id, r.offset) for r in rows}) == 6
    assert packing.packed(docs.limit(0), tokenizer).count() == 0
