"""Text quality scores from a factorisation machine.

A text's features are its hashed words, statistics of its structure and
numeric metadata columns. Besides a weight, every feature has a short vector;
two features interact by the product of theirs. The sum over all pairs equals
half of (square of the sum less sum of the squares), so a text is scored in
time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.llm.columns import set_aside
from shoptrail.llm.text_arrays import hashed_words, text_slices

WORD_FEATURES = 1 << 15
TRAINING_ROWS = 10_000  # labelled texts that a model is fitted on, at most

# Classes of bytes outside words, counted per text.
_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "line": b"\n",
            "space": b" \t\r", "stop": b".,;:?'\"()-", "other": b"!#$%&*+/<=>@[\\]^_`{|}~"}
_CLASS_OF = np.zeros(256, np.uint8)
for _number, _members in enumerate(_CLASSES.values(), 1):
    _CLASS_OF[list(_members)] = _number


@dataclass
class Features:
    """Features of consecutive texts: dense ones, and hashed words by text."""

    dense: np.ndarray    # texts x statistics and metadata
    first: np.ndarray    # words of text i: first[i] up to first[i + 1]
    words: np.ndarray
    values: np.ndarray


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets]
    return np.diff(sums)


def text_features(data: np.ndarray, offsets: np.ndarray, metadata: np.ndarray) -> Features:
    """Features of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    hashes, first = hashed_words(data, offsets)
    size, count = np.diff(offsets), np.diff(first)
    texts = np.repeat(np.arange(len(count)), count)
    keys, times = np.unique(texts * WORD_FEATURES
                            + (hashes >> np.uint64(20)).astype(np.int64) % WORD_FEATURES,
                            return_counts=True)
    owner = keys // WORD_FEATURES
    distinct = np.bincount(owner, minlength=len(count))
    most = np.zeros(len(count))
    np.maximum.at(most, owner, times)
    repeats = np.zeros(len(hashes), bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1])
    chars, words = np.maximum(size, 1), np.maximum(count, 1)
    kinds = _CLASS_OF[data]
    shares = [_per_text(kinds == number, offsets) / chars for number in range(1, len(_CLASSES) + 1)]
    dense = np.column_stack([np.log1p(size), np.log1p(count), size / words, distinct / words,
                             most / words, _per_text(repeats, first) / words, *shares, metadata])
    return Features(dense, np.concatenate(([0], np.cumsum(distinct))), keys % WORD_FEATURES,
                    np.sqrt(times / words[owner]))


@dataclass
class FactorisationMachine:
    """Weights and interaction vectors; dense features are standardised first."""

    middle: np.ndarray
    spread: np.ndarray
    bias: float
    weights: np.ndarray   # dense features, then words
    vectors: np.ndarray

    def _standardised(self, dense: np.ndarray) -> np.ndarray:
        return np.clip((dense - self.middle) / self.spread, -4, 4) / np.sqrt(dense.shape[1])

    def _forward(self, dense, first, words, values):
        """Raw score, and sums of the interaction vectors, of each text."""
        d = dense.shape[1]
        v = self.vectors[d + words] * values[:, None]
        columns = np.column_stack([v, np.square(v).sum(axis=1), self.weights[d + words] * values])
        sums = np.zeros((len(first), columns.shape[1]))
        np.cumsum(columns, axis=0, out=(total := np.zeros((len(columns) + 1, columns.shape[1])))[1:])
        sums = total[first[1:]] - total[first[:-1]]
        k = self.vectors.shape[1]
        vector_sum = sums[:, :k] + dense @ self.vectors[:d]
        squares = sums[:, k] + np.square(dense) @ np.square(self.vectors[:d]).sum(axis=1)
        raw = (self.bias + dense @ self.weights[:d] + sums[:, k + 1]
               + (np.square(vector_sum).sum(axis=1) - squares) / 2)
        return raw, vector_sum

    def score(self, features: Features) -> np.ndarray:
        """Probability of the label 1, per text."""
        raw, _ = self._forward(self._standardised(features.dense), features.first,
                               features.words, features.values)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(features: Features, labels: np.ndarray, rank: int = 8, epochs: int = 12,
        batch: int = 128, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
    """Minimise the logistic loss with Adam over small batches, in a fixed order."""
    rng = np.random.default_rng(3)
    d = features.dense.shape[1]
    spread = features.dense.std(axis=0)
    model = FactorisationMachine(
        features.dense.mean(axis=0), np.where(spread > 1e-9, spread, np.inf),
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        np.zeros(d + WORD_FEATURES), rng.normal(0, 0.05, (d + WORD_FEATURES, rank)))
    dense = model._standardised(features.dense)
    moments = [np.zeros((d + WORD_FEATURES, rank + 1)) for _ in range(2)]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for low in range(0, len(order), batch):
            rows = order[low:low + batch]
            counts = features.first[rows + 1] - features.first[rows]
            first = np.concatenate(([0], np.cumsum(counts)))
            take = np.repeat(features.first[rows] - first[:-1], counts) + np.arange(first[-1])
            words, values = features.words[take], features.values[take]
            raw, sums = model._forward(dense[rows], first, words, values)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) / len(rows)
            own = np.repeat(error, counts) * values
            gradient = np.empty((d + WORD_FEATURES, rank + 1))
            gradient[:d, rank] = error @ dense[rows]
            gradient[d:, rank] = np.bincount(words, own, WORD_FEATURES)
            gradient[:d, :rank] = (dense[rows].T @ (error[:, None] * sums)
                                   - (error @ np.square(dense[rows]))[:, None] * model.vectors[:d])
            squared = np.bincount(words, own * values, WORD_FEATURES)
            spreaded = np.repeat(sums, counts, axis=0) * own[:, None]
            for f in range(rank):
                gradient[d:, f] = np.bincount(words, spreaded[:, f], WORD_FEATURES)
            gradient[d:, :rank] -= squared[:, None] * model.vectors[d:]
            gradient[:, rank] += decay * model.weights
            gradient[:, :rank] += decay * model.vectors
            step += 1
            moments[0] += 0.1 * (gradient - moments[0])
            moments[1] += 0.001 * (np.square(gradient) - moments[1])
            change = (rate * moments[0] / (1 - 0.9 ** step)
                      / (np.sqrt(moments[1] / (1 - 0.999 ** step)) + 1e-8))
            model.vectors -= change[:, :rank]
            model.weights -= change[:, rank]
            model.bias -= rate * float(error.sum())
    return model


def _metadata(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    columns = [np.nan_to_num(np.asarray(batch[name].cast(pa.float64()).fill_null(0)))
               for name in names]
    return np.log1p(np.maximum(np.array(columns).reshape(len(names), -1).T, 0))


def _featured(batch: pa.RecordBatch, names: Sequence[str]) -> Iterator[Features]:
    metadata = _metadata(batch, names)
    for row, end, data, offsets in text_slices(batch["text"]):
        yield text_features(data, offsets, metadata[row:end])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality",
          metadata: Sequence[str] = ("n_chars",), rows: int = TRAINING_ROWS
          ) -> FactorisationMachine | None:
    """Fit a model on at most ``rows`` labelled texts, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); nulls are ignored, and a
    repeated id takes its largest label. None if no labelled text is found.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label_"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = (docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen), "doc_id")
             .drop("doc_id"))
    schema = "label double, dense array<double>, words array<int>, word_values array<float>"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for f in _featured(batch, metadata):
                n = len(f.dense)
                yield pa.RecordBatch.from_arrays(
                    [batch["label_"].slice(row, n).cast(pa.float64()),
                     pa.array(list(f.dense)),
                     pa.ListArray.from_arrays(f.first.astype(np.int32), f.words.astype(np.int32)),
                     pa.ListArray.from_arrays(f.first.astype(np.int32),
                                              f.values.astype(np.float32))],
                    names=["label", "dense", "words", "word_values"])
                row += n

    table = texts.mapInArrow(extract, schema).toArrow().combine_chunks()
    if not table.num_rows:
        return None
    dense = np.stack(table["dense"].to_pylist())
    order = np.lexsort([*dense.T, table["label"].to_numpy()])  # the same order on every run
    sizes = np.asarray(table["words"].combine_chunks().value_lengths())
    first = np.concatenate(([0], np.cumsum(sizes)))
    words, values = (np.asarray(table[name].combine_chunks().flatten())
                     for name in ("words", "word_values"))
    take = np.concatenate([np.arange(first[i], first[i + 1]) for i in order])
    ordered = Features(dense[order], np.concatenate(([0], np.cumsum(sizes[order]))),
                       words[take].astype(np.int64), values[take].astype(np.float64))
    return fit(ordered, table["label"].to_numpy()[order])


def with_quality(docs: DataFrame, model: FactorisationMachine | None,
                 metadata: Sequence[str] = ("n_chars",)) -> DataFrame:
    """``docs`` plus ``score``: the probability that a text is of good quality.

    Null and empty texts are scored by their (absent) features like any other.
    Without a model nothing speaks against a text, and every score is 1. An
    existing ``score`` column is replaced.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(1.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(f) for f in _featured(batch, metadata)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate([np.empty(0), *scores]))],
                names=[*batch.schema.names, "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(score, schema)


def good_documents(docs: DataFrame, model: FactorisationMachine | None, least: float = 0.7,
                   metadata: Sequence[str] = ("n_chars",)) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with the same columns."""
    plain, restore = set_aside(docs, "text", *metadata)
    return restore(with_quality(plain, model, metadata).where(F.col("score") >= least))
