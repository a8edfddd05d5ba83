"""Token ids of whole texts, encoded with a tokenizer file.

With a tokenizer that drops white space and ignores case, the ids of a text are
those of its words, one after another. Each distinct word is then encoded once
per worker, which is many times faster than encoding every text when words
repeat. Words of Latin letters alone go straight to the tokenizer's model where
that gives the same ids. With any other tokenizer every text is encoded as a whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CACHE_WORDS = 1 << 20       # words kept per worker; the store is emptied when full
WORDS_PER_CALL = 50
_MARK = "\x01"              # parts the words of one call
# Letters of ASCII and Latin-1 in UTF-8, and a run of marks that is always split off.
_LETTERS = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([.,!?;:*%&#$|]*)")
# Byte-level models write printable bytes as themselves and the others, in order,
# as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(
    byte for byte in range(256) if byte not in _PRINTABLE)}
_PROBES = ["a", "ab", "xqzvwk", "unbelievable", "überstraße", "ñandú", "àâçéèêëîïôûùüÿ"]


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit token ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        both, one, other = map(self._ids, ("Ab, \n cD", "ab,", "cd"))
        self.by_word = both == one + other
        self.model = self.tokenizer.model
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.by_letters = (not any(token.content.isalpha() for token in added) and all(
            self._letter_ids(word.encode()) == self._ids(word) for word in _PROBES))
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {b"": b""}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids,
                        "<u4").tobytes()

    def _letter_ids(self, word: bytes) -> bytes:
        """The ids of lower-case Latin letters, from the model itself."""
        text = word.decode("latin-1")
        if not word.isascii():
            text = text.translate(_BYTE_CHARACTERS)
        return b"".join([self.packed[token.id] for token in self.model.tokenize(text)])

    def _encode(self, words: list[bytes]) -> None:
        """Add the ids of ``words`` to the known ones."""
        plain = [w for w in words if _MARK.encode() not in w]
        for low in range(0, len(plain), WORDS_PER_CALL):
            some = plain[low:low + WORDS_PER_CALL]
            text = f" {_MARK} ".encode().join(some).decode()
            (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            cuts, data = np.flatnonzero(ids == self.mark[0]) * 4, ids.tobytes()
            starts, ends = [0, *(cuts + 4).tolist()], [*cuts.tolist(), len(data)]
            for word, a, b in zip(some, starts, ends, strict=True):
                self.known[word] = data[a:b]
        for word in set(words).difference(plain):
            self.known[word] = self._ids(word.decode())

    def _learn(self, words: set[bytes]) -> None:
        known, parts, others = self.known, self.parts, []
        for word in words:
            match = _LETTERS.fullmatch(word) if self.by_letters else None
            if match is None:
                others.append(word)
                continue
            stem, ending = match.groups()
            stem = stem.lower() if stem.isascii() else stem.decode().lower().encode()
            if stem not in parts:
                parts[stem] = self._letter_ids(stem)
            if ending not in parts:
                parts[ending] = self._ids(ending.decode())
            known[word] = parts[stem] + parts[ending]
        self._encode(others)

    def _encode_words(self, words: list[bytes]) -> bytes:
        found = list(map(self.known.get, words))
        try:
            return b"".join(found)
        except TypeError:  # some are not known
            if len(self.known) > CACHE_WORDS:
                self.known, self.parts, found = {}, {b"": b""}, [None] * len(words)
            self._learn({word for word, ids in zip(words, found) if ids is None})
            return b"".join([self.known[word] for word in words])

    def encode(self, texts: Iterable[str | bytes | None]) -> Iterator[bytes]:
        """The ids of each text (or its UTF-8 bytes); a null text is empty."""
        for text in texts:
            data = text.encode() if isinstance(text, str) else text or b""
            yield self._encode_words(data.split()) if self.by_word else self._ids(data.decode())

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of an Arrow column."""
        return self.encode(text.as_py() for text in texts.cast(pa.binary()))


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this process for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``(doc_id, ids)``: the ids of each whole text and ``end_id``, as
    little-endian unsigned 32-bit integers in one binary value."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            rows, size = [], 0
            start = 0
            for ids in words.encode_column(batch["text"]):
                rows.append(ids + end)
                size += len(ids)
                if size > 1 << 24:
                    yield _id_batch(batch, start, rows)
                    start, rows, size = start + len(rows), [], 0
            if rows:
                yield _id_batch(batch, start, rows)

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def _id_batch(batch: pa.RecordBatch, start: int, rows: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"].slice(start, len(rows)), pa.array(rows, pa.binary())],
        names=["doc_id", "ids"])
