"""Find benchmark items inside training documents.

An item leaks into a document if at least ``threshold`` of its distinct word
shingles occur there, however long the document is. The search keeps MinHash
sketches of the items, partitioned by size: of an item in a size class whose
largest member has ``n`` shingles, the ``floor((1 - threshold) * n) + 1``
shingles with the smallest hashes are kept. A document that contains enough of
the item can miss at most that many less one, so it always hits the sketch; no
leak is overlooked. Hits are then verified by exact shingle containment.

Words are compared without regard to case, punctuation and typographic forms.
In scripts written without spaces, each character is a word.
"""

from __future__ import annotations

import math
import pickle
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.llm.columns import set_aside
from shoptrail.llm.files import located
from shoptrail.llm.text_arrays import (
    fold, shingle_hashes, text_slices, word_bounds, word_hashes)
from shoptrail.session import run_dir

LEAK_TYPE = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("containment", T.DoubleType())]))
_FILTER_BITS = 20
# Soft hyphens and joiners stand inside words; a lone "ー" belongs to no script.
_INVISIBLE = r"[\x{00AD}\x{200C}\x{200D}\x{2060}\x{FEFF}]+"
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\x{30FC}]\p{M}*)"
_BETWEEN_WORDS = r"[^\p{L}\p{N}\p{M}]+"


@dataclass
class Item:
    item_id: int | None
    shingles: dict[int, bytes]  # hash -> folded words, joined by a blank


@dataclass
class SizeClass:
    """Sketches of items of one shingle width and similar size."""

    width: int
    least_shingles: int     # a document needs as many to contain enough of an item
    keys: np.ndarray        # sketch hashes, ascending
    owners: np.ndarray      # item number of each
    filter: np.ndarray      # one flag per leading bits of a hash


def plain_words(column: pa.Array) -> pa.Array:
    """Texts in lower case with their words, in any script, between blanks."""
    column = pc.utf8_lower(pc.utf8_normalize(column.cast(pa.large_string()), "NFKC"))
    for pattern, replacement in ((_INVISIBLE, ""), ("ς", "σ"), (_UNSPACED, r" \1 "),
                                 (_BETWEEN_WORDS, " ")):
        column = pc.replace_substring_regex(column, pattern, replacement)
    return column


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    folded = fold(np.frombuffer(text, np.uint8))
    starts, ends = word_bounds(folded, np.array([0, len(folded)]))
    return folded, starts, ends, word_hashes(folded, starts, ends)


def _shingle_text(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  first: int, width: int) -> bytes:
    return b" ".join(folded[starts[i]:ends[i]].tobytes() for i in range(first, first + width))


def build_index(rows: list[tuple[int | None, str | None]], width: int, threshold: float
                ) -> tuple[list[Item], list[SizeClass]]:
    """Items with their shingles, and their sketches by size class.

    An item of fewer than ``width`` words is one shingle of all its words, in
    a class of its own width. Items without words match nothing.
    """
    items, classes = [], defaultdict(list)
    texts = plain_words(pa.array([text for _, text in rows], pa.large_string()))
    for (item_id, _), text in zip(rows, texts.to_pylist()):
        folded, starts, ends, words = _words((text or "").encode())
        own = min(width, len(words))
        if own:
            hashes = shingle_hashes(words, own)
            shingles = {int(h): _shingle_text(folded, starts, ends, i, own)
                        for i, h in enumerate(hashes)}
            classes[own, len(shingles).bit_length()].append(len(items))
            items.append(Item(item_id, shingles))
    index = []
    for (own, _), members in sorted(classes.items()):
        sizes = [len(items[i].shingles) for i in members]
        sketch = math.floor((1 - threshold) * max(sizes) + 1e-9) + 1
        pairs = sorted((h, i) for i in members for h in sorted(items[i].shingles)[:sketch])
        keys = np.array([h for h, _ in pairs], np.uint64)
        flags = np.zeros(1 << _FILTER_BITS, bool)
        flags[keys >> np.uint64(64 - _FILTER_BITS)] = True
        index.append(SizeClass(own, math.ceil(threshold * min(sizes) - 1e-9), keys,
                               np.array([i for _, i in pairs]), flags))
    return items, index


def _candidates(words: np.ndarray, first: np.ndarray, part: SizeClass) -> set[tuple[int, int]]:
    """(text, item) pairs where the text has a shingle of the item's sketch."""
    hashes = shingle_hashes(words, part.width)
    hits = np.flatnonzero(part.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
    low = np.searchsorted(part.keys, hashes[hits], "left")
    high = np.searchsorted(part.keys, hashes[hits], "right")
    hits, low, high = (x[high > low] for x in (hits, low, high))
    texts = np.searchsorted(first, hits, "right") - 1
    fits = ((hits + part.width <= first[texts + 1])
            & (first[texts + 1] - first[texts] - part.width + 1 >= part.least_shingles))
    return {(int(text), int(owner)) for text, a, b in zip(texts[fits], low[fits], high[fits])
            for owner in part.owners[a:b]}


def _leaks(column: pa.Array, items: list[Item], index: list[SizeClass], threshold: float
           ) -> list[list[dict]]:
    found: list[list[dict]] = [[] for _ in range(len(column))]
    for row, _, data, offsets in text_slices(column):
        folded = fold(data)
        starts, ends = word_bounds(folded, offsets)
        words, first = word_hashes(folded, starts, ends), np.searchsorted(starts, offsets)
        for part in index:
            pairs = sorted(_candidates(words, first, part))
            known = None
            for text, owner in pairs:
                if text != known:
                    known, base = text, first[text]
                    hashes = shingle_hashes(words[base:first[text + 1]], part.width)
                    order = np.argsort(hashes)
                    ranked = hashes[order]
                shingles = items[owner].shingles
                wanted = np.fromiter(shingles, np.uint64, len(shingles))
                at = np.minimum(np.searchsorted(ranked, wanted), len(ranked) - 1)
                at = order[at[ranked[at] == wanted]]
                if len(at) < threshold * len(shingles) - 1e-9:
                    continue
                same = sum(shingles[int(hashes[i])]
                           == _shingle_text(folded, starts, ends, base + i, part.width)
                           for i in at)
                if same >= threshold * len(shingles) - 1e-9:
                    found[row + text].append({"item_id": items[owner].item_id,
                                              "containment": same / len(shingles)})
    return found


def _write_indexes(items: DataFrame, width: int, threshold: float, block_chars: int) -> list[str]:
    """Index ``items`` in blocks, one task and one file each; returns the files."""
    folder = run_dir(items.sparkSession, "benchmark-index")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
        if rows:
            files, plain = located(f"{folder}/{uuid.uuid4().hex}")
            files.create_dir(posixpath.dirname(plain), recursive=True)
            with files.open_output_stream(plain) as sink:
                pickle.dump(build_index(rows, width, threshold), sink, pickle.HIGHEST_PROTOCOL)
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{posixpath.basename(plain)}"]})

    blocks = items.select("item_id", "text").repartition(math.ceil(chars / block_chars) or 1)
    return [row.file for row in blocks.mapInArrow(write, "file string").collect()]


@lru_cache(maxsize=1)
def _read_index(file: str) -> tuple[list[Item], list[SizeClass]]:
    files, plain = located(file)
    with files.open_input_file(plain) as source:
        return pickle.load(source)


def with_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5,
               block_chars: int = 16_000_000) -> DataFrame:
    """``docs`` plus ``leaks``: the items each text contains, with their containment.

    ``items`` has ``item_id`` and ``text``. Tasks index them in blocks of about
    ``block_chars`` characters, kept in the session's shared folder. Every
    document is compared with all blocks, of which a worker holds one at a
    time, so memory is bounded whatever the number of items. Null and empty
    texts contain nothing; a text of any length is searched whole. An existing
    ``leaks`` column is replaced.
    """
    docs = docs.drop("leaks")
    schema = T.StructType([*docs.schema.fields, T.StructField("leaks", LEAK_TYPE)])
    leak_type = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
    blocks = _write_indexes(items, width, threshold, block_chars)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            texts = plain_words(batch["text"])
            for block in blocks:
                for own, new in zip(found, _leaks(texts, *_read_index(block), threshold)):
                    own.extend(new)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, leak_type)],
                                             names=[*batch.schema.names, "leaks"])

    return docs.mapInArrow(search, schema)


def without_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that contain no item, with the same columns."""
    plain, restore = set_aside(docs, "text")
    return restore(with_leaks(plain, items, **options).where("size(leaks) = 0"))
