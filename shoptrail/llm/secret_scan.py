"""Find credentials in texts, and cut them out, with built-in functions only.

Known forms are matched by pattern: values assigned to names such as
``password`` or ``api_key``, access-key ids and long hexadecimal strings. Other
long strings are secrets if a window of them looks random: the Shannon entropy
of the window's characters, kept up to date from their counts as the window
slides, reaches a share of the most that its length allows, by the string's
character class, and the string does not consist of pronounceable words. Paths
and assignments are cut into their parts first, and well-known harmless parts are
let off. Texts may be of any length, also if they hold one endless word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.columns import set_aside
from shoptrail.llm.spans import characters, match_spans, without_spans

ASSIGNED = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
            r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
# A name in words, such as a folder's.
_NAME = (r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{3,}+)"
         r"(?:[_-]?(?:[A-Z]?[a-z]{2,}+|[A-Z]{3,}+|[0-9]{1,4}+))*+(?![A-Za-z0-9+_-])")
# A checksum with its algorithm; a string with slashes but without names between
# them, as in base64; or else a part between slashes or behind an equals sign.
CANDIDATE = (r"(?:(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?:sha(?:1|256|384|512)-[A-Za-z0-9+/]++"
             rf"|(?=[A-Za-z0-9+_-]*+/)(?![A-Za-z0-9+/_-]*?(?<![A-Za-z0-9+_-]){_NAME})"
             r"[A-Za-z0-9+/_-]++)"
             r"|(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{20,}+)(?:={1,2}(?![A-Za-z0-9+/_=-]))?+")
BASE_KINDS = ("assign", "access", "hex")

WINDOW = 24
_ZERO = 32  # the character code that stands for a count of 0
HEX_ENTROPY = 3.0  # bits a character
# Least share of the largest entropy of a window, which about one random string in
# a hundred falls short of; the first class that fits holds.
ENTROPY_SHARES = [
    ("^[A-Z2-7]*[2-7][A-Z2-7]*$", 0.77),          # base32
    ("^([a-z]+|[A-Z]+)$", 0.745),
    ("^([a-z0-9]+|[A-Z0-9]+)$", 0.785),
    ("^[A-Za-z]+$", 0.83),
    ("", 0.84),                                   # base62 and base64
]
# Syllables and abbreviations. Names and long words leave little beside them.
_WORDS = (r"[A-Z]?[b-df-hj-np-tv-xz]{0,2}(?:[aeiouy]{1,2}[b-df-hj-np-tv-xz]{1,3})++[aeiouy]?"
          r"|[A-Z]{3,}(?![a-z])")

# Placeholders, alphabets, UUIDs and checksums that name their algorithm.
ALLOWED = (r"(?i)example|sample|placeholder|dummy|changeme|x{4}|0123456789|abcdefgh"
           r"|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^sha(1|256|384|512)-")


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits a character, of any ``window``
    characters in a row (of all of them if there are fewer); ASCII only.

    With ``c`` the count of each character among ``m``, the entropy is
    ``log2(m) - sum(c * log2(c)) / m``. A step changes two counts at most, and only
    these and their terms of the sum are replaced. The counts are the characters of
    a string, in which one is replaced without touching the others.
    """
    codes = F.transform(characters(value), F.ascii)
    pairs = F.arrays_zip(codes.alias("enters"),
                         F.concat(F.array_repeat(F.lit(-1), window), codes).alias("leaves"))
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 2)]
    growth = F.array(*(F.lit(more - less) for less, more in zip(terms, terms[1:])))

    def count_of(counts: Column, code: Column) -> Column:
        return F.ascii(F.substring(counts, code + 1, F.lit(1))) - _ZERO

    def changed(counts: Column, code: Column, by: int) -> Column:
        return F.overlay(counts, F.char(count_of(counts, code) + _ZERO + by), code + 1, F.lit(1))

    def step(state: Column, pair: Column) -> Column:
        enters, leaves = pair["enters"], pair["leaves"]
        same, full = enters == leaves, leaves >= 0
        left = F.when(full & ~same, changed(state["counts"], leaves, -1)).otherwise(state["counts"])
        total = (state["total"] + F.get(growth, count_of(state["counts"], enters))
                 - F.when(full, F.get(growth, count_of(state["counts"], leaves) - 1)).otherwise(0.0))
        size = F.least(state["size"] + 1, F.lit(window))
        return F.when(enters.isNull(), state).when(same, state).otherwise(F.struct(
            size.alias("size"), changed(left, enters, 1).alias("counts"), total.alias("total"),
            # Before the first whole window there is nothing to compare with.
            F.when(full, F.least(state["least"], total)).otherwise(total).alias("least")))

    start = F.struct(F.lit(0).alias("size"), F.lit(chr(_ZERO) * 128).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(0.0).alias("least"))
    return F.aggregate(pairs, start, step, lambda state: F.when(
        state["size"] > 0, F.log2(state["size"]) - state["least"] / state["size"]).otherwise(0.0))


def _looks_random(value: Column) -> Column:
    plain = F.regexp_replace(value, "=+$", "")
    share = F.coalesce(*(F.when(plain.rlike(form), least) for form, least in ENTROPY_SHARES))
    hexadecimal = plain.rlike("^[0-9a-fA-F]+$") & plain.rlike("[0-9]")
    bound = F.when(hexadecimal, HEX_ENTROPY).otherwise(
        share * F.log2(F.least(F.length(plain), F.lit(WINDOW))))
    one_case = ~(plain.rlike("[a-z]") & plain.rlike("[A-Z]"))
    rest = F.length(F.regexp_replace(F.when(one_case, F.lower(plain)).otherwise(plain), _WORDS, ""))
    wordless = hexadecimal | (rest >= F.length(plain) * F.when(one_case, 0.2).otherwise(0.3))
    return (plain.rlike("[A-Za-z]") & ~value.rlike(ALLOWED) & wordless
            & (window_entropy(plain) >= bound))


def base_secrets(text: Column) -> Column:
    """Spans of the known forms, sorted by start, then form."""
    return F.array_sort(F.concat(
        match_spans(text, "assign", 0, ASSIGNED,
                    lambda value: F.length(F.regexp_extract(value, ASSIGNED, 2)) >= 8),
        match_spans(text, "access", 1, ACCESS_KEY),
        match_spans(text, "hex", 2, HEX)))


def with_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``known_secrets`` (spans of the known forms) and ``secrets``
    (those and the random-looking strings, kind ``entropy``).

    The allow-list lets off random-looking strings only. Null and empty texts
    have no spans; existing columns of these names are replaced.
    """
    return (docs.withColumn("known_secrets", base_secrets(F.col("text")))
            .withColumn("secrets", F.array_sort(F.concat(
                "known_secrets", match_spans(F.col("text"), "entropy", 3, CANDIDATE,
                                             _looks_random)))))


def without_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``.

    Overlapping spans become one mark, and ``n_chars``, if there is one, is
    set to the new length of a changed text. All rows and columns stay.
    """
    text = F.col("text")
    plain, restore = set_aside(docs, "text", "n_chars")
    found = with_secrets(plain).withColumn("changed", F.size("secrets") > 0)
    cleaned = without_spans(text, F.col("secrets"), mark)
    result = found.withColumn("text", F.when(F.col("changed"), cleaned).otherwise(text))
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.when(F.col("changed"), F.length("text"))
                                   .otherwise(F.col("n_chars"))
                                   .cast(docs.schema["n_chars"].dataType))
    return restore(result)
