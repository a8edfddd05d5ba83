"""Scans of very long and monotonous texts end, in time and with the right spans."""

import time

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import licenses, personal_data, secret_scan

N = 1_000_000
LONG = {"syllables": "so " + "ha" * (N // 2) + " end", "words": "licensed under " + "the " * (N // 4),
        "digits": "7" * N, "letters": "a" * N, "capitals": "A" * N, "marks": "." * N + "licence x",
        "plain words": "word " * (N // 5) + "licensed under the MIT License."}


@pytest.mark.parametrize("name", LONG)
def test_one_text_never_stops_the_scans(spark, name):
    docs = spark.createDataFrame([(1, LONG[name]), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.with_personal_data(
        licenses.with_licences(secret_scan.with_secrets(docs))).drop("text").collect()}
    assert [s.kind for s in found[1].secrets] == (["hex"] if name in ("digits", "letters") else [])
    assert found[1].licences == (["MIT"] if name == "plain words" else [])
    assert found[1].personal_data == found[2].secrets == found[3].licences == []
    cleaned = {r.doc_id: r.text for r in secret_scan.without_secrets(docs).collect()}
    assert cleaned[1] == ("[SECRET]" if name in ("digits", "letters") else LONG[name])
    assert (cleaned[2], cleaned[3]) == (None, "")


def test_many_matches_take_proportional_time(spark):
    def scanned(count):
        # Invented addresses and passwords.
        text = "".join(f"é mail to x{i:06d}@example.org password=abcd{i:06d} " for i in range(count))
        docs = spark.createDataFrame([(text,)], "text string").repartition(1).cache()
        docs.count()
        began = time.perf_counter()
        found = personal_data.with_personal_data(docs).select(
            F.size("personal_data"), F.expr("personal_data[size(personal_data) - 1]")).first()
        clean = secret_scan.without_secrets(docs).first()["text"]
        took = time.perf_counter() - began
        assert found[0] == count and found[1].score == 1.0
        assert text[found[1].start:found[1].end] == f"x{count - 1:06d}@example.org"
        assert clean == "".join(f"é mail to x{i:06d}@example.org [SECRET] " for i in range(count))
        return took

    scanned(1000)
    assert scanned(100_000) < 4 * scanned(50_000) + 2
