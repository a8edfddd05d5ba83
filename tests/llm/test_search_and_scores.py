"""Leak search, quality scores, fingerprints, licences and chat texts, on invented rows."""

import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import chat, decontamination, fingerprints, licenses, quality, queries

SCHEMA = "doc_id long, text string"


def shingles(text, width):
    words = re.findall(r"[^\W_]+", text.lower())
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def test_leaks_match_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"{a}{b}" for a in "bcdfg" for b in ("a", "é", "o", "u")]
    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(words(n))) for i, n in enumerate([1, 3, 4, 5, 6, 12, 30, 30, 60, 200])]
    items += [(90, None), (91, " ,. "), (92, items[6][1])]
    texts = [None, "", "..."]
    for _ in range(150):
        body = words(rng.choice([3, 40, 400]))
        part = rng.choice(items[:10])[1].upper().split()
        for _ in range(rng.randint(0, 3)):
            part[rng.randrange(len(part))] = rng.choice(vocabulary)
        at = rng.randrange(len(body))
        texts.append(", ".join(body[:at] + part + body[at:]))
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)],
                                 SCHEMA + ", leaks string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = set()
    for i, text in enumerate(texts):
        for item, wanted in items:
            wanted = shingles(wanted or "", 5)
            width = len(next(iter(wanted), ()))
            share = len(wanted & shingles(text or "", width)) / len(wanted) if wanted else 0
            if share >= 0.8 and len(re.findall(r"[^\W_]+", text)) >= width:
                expected.add((i, item, round(share, 9)))
    for block_chars in (16_000_000, 100):
        found = (decontamination.with_leaks(docs, benchmark, block_chars=block_chars)
                 .select("doc_id", F.inline("leaks")).collect())
        assert {(r.doc_id, r.item_id, round(r.containment, 9)) for r in found} == expected
        assert len(found) == len(expected)
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {r.leaks for r in kept.collect()} == {"old"}
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _, _ in expected}
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == len(texts)


def test_leak_at_the_end_of_a_very_long_text(spark):
    item = "which planet has the shortest day of all those around the sun"
    docs = spark.createDataFrame([(1, "far " * 1_000_000 + item), (2, "far" * 1_000_000)], SCHEMA)
    items = spark.createDataFrame([(7, item), (8, "far " * 50_000)], "item_id long, text string")
    found = decontamination.with_leaks(docs, items).select("doc_id", F.inline("leaks")).collect()
    assert sorted(map(tuple, found)) == [(1, 7, 1.0), (1, 8, 1.0)]


def test_leaks_in_other_typography_and_scripts(spark):
    # Made-up benchmark items, and documents that print them in another way.
    pairs = [("It doesn't matter which of the ten boxes you open first", "“It doesn’t matter — which of the "
              "ten\u00a0boxes you open\u2009first…”"),
             ("Сколько яблок осталось у Маши после обеда", "СКОЛЬКО ЯБЛОК ОСТАЛОСЬ У МАШИ ПОСЛЕ ОБЕДА"),
             ("小明有五个苹果他吃了两个还剩几个", "老师说小明有五个苹果,他吃了两个。还剩几个?大家想一想"),
             ("りんごを三つ買いましたいくらですか", "昨日りんごを三つ買いました。いくらですかと聞いた"),
             ("ลูกบอลสีแดงอยู่ในกล่องใบไหน", "เขาถามว่าลูกบอลสีแดงอยู่ในกล่องใบไหนกันแน่")]
    items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(pairs)],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(i, f"Before. {text} After.") for i, (_, text) in enumerate(pairs)],
                                 SCHEMA)
    found = decontamination.with_leaks(docs, items).select("doc_id", F.inline("leaks")).collect()
    assert sorted(map(tuple, found)) == [(i, i, 1.0) for i in range(len(pairs))]


def test_quality_on_held_out_labels(spark, folder):
    larger = folder.replace("sf0.001", "sf0.01")
    labels = spark.read.parquet(f"{larger}/labels.parquet")
    rows = (queries.quality_scores(spark, larger).join(labels, "doc_id")
            .where("held_out and quality is not null").collect())
    good = [r.score for r in rows if r.quality == 1]
    bad = [r.score for r in rows if r.quality == 0]
    assert np.mean([[g > b for b in bad] for g in good]) > 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_pairwise_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    d = 3
    model = quality.FactorisationMachine(
        np.zeros(d), np.ones(d), 0.3, rng.normal(size=d + quality.WORD_FEATURES),
        rng.normal(size=(d + quality.WORD_FEATURES, 4)))
    dense, words, values = rng.normal(size=(1, d)), np.array([5, 9, 77]), np.array([0.2, 0.5, 0.7])
    raw, _ = model._forward(dense, np.array([0, 3]), words, values)
    x = dict(zip([*range(d), *(d + words)], [*dense[0], *values]))
    pairs = sum(model.vectors[i] @ model.vectors[j] * x[i] * x[j] for i in x for j in x if i < j)
    assert raw[0] == pytest.approx(0.3 + sum(model.weights[i] * x[i] for i in x) + pairs)


def test_quality_of_odd_rows(spark):
    texts = [None, "", "one", "word " * 200_000, "fine words in a row", "fine words in a row"]
    docs = spark.createDataFrame([(i, t, None, "old") for i, t in enumerate(texts)],
                                 SCHEMA + ", n_chars long, score string")
    labels = spark.createDataFrame([(4, 1), (3, 0), (5, None), (None, 1), (3, 0)],
                                   "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = {r.doc_id: r.score for r in quality.with_quality(docs, model).collect()}
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores.values())
    assert scores[4] == scores[5] > scores[3]
    assert quality.train(docs, labels.limit(0)) is None
    kept = quality.good_documents(docs, None)
    assert kept.columns == docs.columns and kept.count() == 6
    assert quality.good_documents(docs.limit(0), model).count() == 0


def test_fingerprint_collisions_follow_the_weighted_jaccard_similarity():
    rng = random.Random(6)
    errors = []
    for share in (0.0, 0.3, 0.6, 0.9, 1.0) * 8:
        a = [f"w{rng.randrange(10**6)}" for _ in range(200)] * 2
        cut = int(len(a) * share)
        b = a[:cut] + [f"w{rng.randrange(10**6)}" for _ in range(len(a) - cut)]
        bags = []
        for words in (a, b):
            bag = {}
            for pair in zip(["", *words], words):
                bag[pair] = bag.get(pair, 0) + 1
            bags.append(bag)
        keys = set(bags[0]) | set(bags[1])
        low, high = (sum(f(bags[0].get(k, 0), bags[1].get(k, 0)) for k in keys) for f in (min, max))
        errors.append(fingerprints.likeness(*(fingerprints.fingerprint(" ".join(w))
                                              for w in (a, b))) - low / high)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.09


def test_edited_copies_pair_each_row_with_the_next(spark):
    rng = random.Random(7)
    rows = [(i * 3, " ".join(rng.choices("abcé😀xyz", k=rng.randint(0, 30)))) for i in range(300)]
    docs = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    found = {r.doc_id: r for r in fingerprints.compared_fingerprints(docs).collect()}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        changed = fingerprints.edited(text, after)
        assert found[i].n_chars == len(text) == len(changed) + max(0, len(text) // 4 - len(after))
        assert found[i].fingerprint == fingerprints.fingerprint(text).astype(">u2").tobytes().hex()
        assert found[i].edited_fingerprint == (fingerprints.fingerprint(changed)
                                               .astype(">u2").tobytes().hex())
    odd = spark.createDataFrame([(None, "a b"), (4, None), (4, "a b"), (4, "a b")], SCHEMA)
    assert fingerprints.compared_fingerprints(odd).count() == 4
    assert fingerprints.compared_fingerprints(odd.limit(0)).count() == 0


def test_licence_rules(spark):
    s = licenses.SENTENCES
    mit = f"Copyright (c) 2020 A. Person\n\n{s['mit-grant']}:\n\n{s['mit-notice']}.\n{s['mit-warranty']}."
    wrapped = re.sub(r"(.{30,50}) ", r"\1\n * ", s["bsd-grant"] + ": " + s["bsd-source"] + ". "
                     + s["bsd-binary"] + ".")
    cases = {None: [], "": [], "no notice, but a license": [], mit: ["MIT"], wrapped: ["BSD-2-Clause"],
             "a line without end\nReleased under the MIT License.\nmore": ["MIT"],
             "Licensed under CC BY 4.0. Licensed under the Apache License, Version 2.0.":
                 ["Apache-2.0", "CC-BY-4.0"],
             s["bsd-source"] + ".": [],
             "This program is free software: " + s["gpl-redistribute"] + ".": ["GPL-3.0-or-later"],
             f"{s['gpl-redistribute-any']}; {s['gpl-2-later']}.": ["GPL-2.0-or-later"],
             s["mpl-2"] + ".": ["MPL-2.0"]}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], SCHEMA)
    found = {r.doc_id: r.licences for r in licenses.with_licences(docs).collect()}
    assert found == dict(enumerate(cases.values()))


def test_wrapped_licence_files(spark):
    # The holders are made up for the test.
    s = licenses.SENTENCES
    def file(*paragraphs, mark=""):
        lines = [line for p in paragraphs for line in [*textwrap.wrap(p, 74), ""]]
        return "\n".join(mark + line for line in lines)
    mit = ("MIT License", "Copyright (c) 2020 A. Person", s["mit-grant"] + ":",
           s["mit-notice"] + ".", s["mit-warranty"] + ". IN NO EVENT SHALL THE AUTHORS BE LIABLE.")
    isc = ("Copyright (c) 2004-2010 by Some Consortium, Inc", s["isc-grant"] + ".")
    bsd = ("Copyright (c) 2011, Some Team All rights reserved.", s["bsd-grant"] + ":",
           "1. " + s["bsd-source"] + ".", "2. " + s["bsd-binary"] + ".")
    endorse = "* " + s["bsd-endorse"].replace("the copyright holder", "Some Team Inc.") + "."
    cases = [(file(*mit), ["MIT"]), (file(*mit, mark="# "), ["MIT"]), (file(*isc), ["ISC"]),
             ("\n".join(file(*isc).split("\n\n")), ["ISC"]), (file(*bsd), ["BSD-2-Clause"]),
             (file(*bsd, endorse, mark=" * "), ["BSD-3-Clause"]),
             ("Copyright 2020 Some Team. All rights reserved.", ["Proprietary"])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], SCHEMA)
    rows = {r.doc_id: r for r in licenses.with_licences(docs).collect()}
    assert [rows[i].licences for i in range(len(cases))] == [found for _, found in cases]
    assert rows[0].licence_sentences == ["mit-grant", "mit-notice", "mit-warranty"]


def test_usual_notices_name_their_licence(spark):
    gnu = ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the "
           "GNU {} General Public\nLicense as published by the Free Software Foundation{} {}version {} of the "
           "License, or (at your option) any later version.")
    cases = {
        "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
        "This project is licensed under the MIT License - see the\n[LICENSE](LICENSE) file for details.": ["MIT"],
        "Licensed under the BSD 3-Clause License": ["BSD-3-Clause"],
        "The code is released under the terms of the GNU GPLv3.": ["GPL-3.0-only"],
        "Distributed under the GNU General Public License v2.0 or later.": ["GPL-2.0-or-later"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.":
            ["Apache-2.0", "MIT"],
        gnu.format("Lesser", "; ", "either ", "2.1"): ["LGPL-2.1-or-later"],
        gnu.format("Affero", ", ", "either ", "3"): ["AGPL-3.0-or-later"],
        "// SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR BSD-3-Clause */\nint x;":
            ["BSD-3-Clause", "GPL-2.0-or-later"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.":
            ["CC-BY-SA-3.0"],
        "Licensed under the Mozilla Public License 2.0.": ["MPL-2.0"],
        "It is not licensed under the MIT License.": [], "Shops are licensed under the city's rules.": []}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], SCHEMA)
    found = {r.doc_id: r.licences for r in licenses.with_licences(docs).collect()}
    assert {text: found[i] for i, text in enumerate(cases)} == cases


def test_chat_keeps_maximal_conversations(spark):
    # Invented chats: 2 begins 1 and 3 equals it; 5 differs in a role; 6 repeats a turn.
    chats = {1: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
             2: [("user", "hi"), ("assistant", "hello")], 3: [("user", "hi"), ("assistant", "hello")],
             4: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
             5: [("system", "hi"), ("assistant", "hello")], 6: [("user", None), (None, "<|im_end|>")]}
    rows = [(c, t, role, text) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rows += [(6, 0, "user", None), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.n_turns, r.text) for r in chat.rendered_conversations(turns).collect()}
    assert set(found) == {1, 5, 6}
    assert found[5] == (2, "<|im_start|>system\nhi<|im_end|>\n"
                           "<|im_start|>assistant\nhello<|im_end|>\n")
    assert found[6] == (2, "<|im_start|>user\n<|im_end|>\n<|im_start|>\n<| im_end|><|im_end|>\n")
    assert chat.rendered_conversations(turns.limit(0)).count() == 0


def test_maximal_conversations_match_brute_force(spark):
    # Made-up chats over so few words that many begin or equal one another.
    rng = random.Random(11)
    chats = {c: [(rng.choice(["user", "assistant", None]), rng.choice(["a", "b", "", None]))
                 for _ in range(rng.choice([1, 1, 2, 2, 3, 4, 40]))] for c in range(400)}
    for c in range(400, 500):
        whole = chats[rng.randrange(400)]
        chats[c] = whole[:rng.randint(1, len(whole))]
    expected = {c: len(turns) for c, turns in chats.items() if not any(
        other[:len(turns)] == turns and (len(other) > len(turns) or d < c)
        for d, other in chats.items() if d != c)}
    rows = [(c, 3 * t, *said) for c, turns in chats.items() for t, said in enumerate(turns)]
    rng.shuffle(rows)
    made = spark.createDataFrame(rows + rows[:50], "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.rendered_conversations(made).collect()}
    assert {c: r.n_turns for c, r in found.items()} == expected
    for c, r in found.items():
        assert r.text == "".join(f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n"
                                 for role, text in chats[c])


def test_licence_rules_match_a_plain_reading(spark):
    # Known sentences in random order between others, read one after the other.
    rng, names = random.Random(3), [name for name in licenses.SENTENCES if name != "all-rights"]
    texts, expected = [], []
    for _ in range(300):
        _, rule = rng.choice(licenses.RULES)
        ids = [*rng.sample(names, rng.randint(0, 2)), *rule, *rng.sample(names, rng.randint(0, 2))]
        if rng.random() < 0.3:
            rng.shuffle(ids)
        texts.append(" ".join(f"{licenses.SENTENCES[name]}." for name in ids))
        found = set()
        for licence, parts in licenses.RULES:
            at = 0
            while at + len(parts) <= len(ids):
                if tuple(ids[at:at + len(parts)]) == parts:
                    found.add(licence)
                    ids[at:at + len(parts)] = [None]   # a sentence counts for one licence
                at += 1
        expected.append(sorted(found))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.with_licences(docs).orderBy("doc_id").collect()
    wrong = [(t, r.licences, e) for t, r, e in zip(texts, rows, expected) if r.licences != e]
    assert not wrong, wrong[:3]
