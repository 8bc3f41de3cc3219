"""Quality classifier: a factorisation machine over hashed words, structure statistics and the length of a text.

Besides a weight, every feature has a short vector; the product of two features' vectors weighs their interaction. The sum
over all pairs equals half of the squared sum minus the sum of squares, so a text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import bound_batches, hash_sample
from .words import hashed_words, slices, text_bytes

#: Labelled texts that the model is fitted on; more are left aside.
TRAINING_TEXTS = 6000
WORD_FEATURES = 1 << 16
RANK = 4
EPOCHS = 12

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CLASSES = (_LETTER, np.isin(np.arange(256), list(b"#*$%&|<>{}\\^~=_")), np.isin(np.arange(256), list(b"0123456789")),
            np.isin(np.arange(256), list(b".,;:!?")), np.isin(np.arange(256), list(b"\n")),
            np.isin(np.arange(256), range(65, 91)))
STATISTICS = len(_CLASSES) + 4
FEATURES = WORD_FEATURES + STATISTICS


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts in a row, and where each text's begin."""
    data, offsets = text_bytes(texts)
    words, begins = hashed_words(texts, fold_case=True)
    n = len(offsets) - 1
    size, count = np.diff(offsets), np.diff(begins)
    stats = np.zeros((n, STATISTICS), np.float32)
    for k, kind in enumerate(_CLASSES):
        at = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        stats[:, k] = (at[offsets[1:]] - at[offsets[:-1]]) / np.maximum(size, 1)
    owner = np.repeat(np.arange(n), count)
    key, times = np.unique(owner * WORD_FEATURES + (words % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
    text, word = key // WORD_FEATURES, key % WORD_FEATURES
    distinct = np.bincount(text, minlength=n)
    stats[:, -4] = distinct / np.maximum(count, 1)
    stats[:, -3] = np.log1p(count) / 10
    stats[:, -2] = np.log1p(size) / 10
    stats[:, -1] = size / np.maximum(count, 1) / 20
    norm = np.sqrt(np.bincount(text, times.astype(float) ** 2, minlength=n))
    ends = np.concatenate([[0], np.cumsum(distinct + STATISTICS)])
    number, value = np.empty(ends[-1], np.int32), np.empty(ends[-1], np.float32)
    for k in range(STATISTICS):
        number[ends[:-1] + k], value[ends[:-1] + k] = WORD_FEATURES + k, stats[:, k]
    at = np.arange(len(text)) + (text + 1) * STATISTICS
    number[at], value[at] = word, times / norm[text]
    return number, value, ends


class FactorizationMachine:
    def __init__(self, seed: int = 3):
        self.bias, self.weights = 0.0, np.zeros(FEATURES, np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.01, (FEATURES, RANK)).astype(np.float32)

    def _sums(self, number: np.ndarray, value: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The margin of each text and the sum of its weighted vectors. Every text has at least its statistics."""
        parts = self.vectors[number] * value[:, None]
        sums = np.add.reduceat(parts, begins[:-1], axis=0)
        pairs = (sums ** 2).sum(axis=1) - np.add.reduceat((parts ** 2).sum(axis=1), begins[:-1])
        return self.bias + np.add.reduceat(self.weights[number] * value, begins[:-1]) + pairs / 2, sums

    def score(self, number: np.ndarray, value: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each text."""
        if len(begins) < 2:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self._sums(number, value, begins)[0].astype(float), -30, 30)))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, batch: int = 64, rate: float = 0.05) -> None:
        """Minimise the log loss with AdaGrad steps over shuffled batches."""
        rng, lengths = np.random.default_rng(5), np.array([len(r[0]) for r in rows])
        past = [1e-6, np.full(FEATURES, 1e-6, np.float32), np.full((FEATURES, RANK), 1e-6, np.float32)]
        for _ in range(EPOCHS):
            for some in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
                number, value = (np.concatenate([rows[i][k] for i in some]) for k in (0, 1))
                begins = np.concatenate([[0], np.cumsum(lengths[some])])
                margin, sums = self._sums(number, value, begins)
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[some]) / len(some)
                each = np.repeat(error, lengths[some]) * value
                used, at = np.unique(number, return_inverse=True)
                slope = np.bincount(at, each, len(used)) + 1e-5 * self.weights[used]
                bend = each[:, None] * (np.repeat(sums, lengths[some], axis=0) - self.vectors[number] * value[:, None])
                bend = np.stack([np.bincount(at, bend[:, k], len(used)) for k in range(RANK)], 1) + 1e-5 * self.vectors[used]
                past[0] += error.sum() ** 2
                past[1][used] += slope ** 2
                past[2][used] += bend ** 2
                self.bias -= rate * error.sum() / past[0] ** 0.5
                self.weights[used] -= rate * slope / np.sqrt(past[1][used])
                self.vectors[used] -= rate * bend / np.sqrt(past[2][used])


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            number, value, begins = features(part.column("text"))
            at = pa.array(begins.astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.ListArray.from_arrays(at, pa.array(number)),
                                              pa.ListArray.from_arrays(at, pa.array(value))], ["label", "number", "value"])


def fitted(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           label_column: str = "quality") -> FactorizationMachine:
    """Fit on at most about ``TRAINING_TEXTS`` labelled texts, the same ones on every run. Null labels are left out.

    Without any labelled text the model scores everything about 0.5.
    """
    bound_batches(docs.sparkSession)
    some = hash_sample(labels.where(F.col(label_column).isNotNull()), id_column, TRAINING_TEXTS)
    rows = (docs.select(id_column, F.col(text_column).alias("text"))
            .join(F.broadcast(some.select(id_column, F.col(label_column).cast("int").alias("label"))), id_column)
            .select("label", "text").mapInArrow(_featured, "label int, number array<int>, value array<float>").toArrow())
    model = FactorizationMachine()
    if len(rows):
        model.fit([(n.values.to_numpy(), v.values.to_numpy()) for n, v in zip(rows["number"], rows["value"])],
                  rows["label"].to_numpy())
    return model


def scored(docs: DataFrame, model: FactorizationMachine, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id and ``score``, from 0 to 1; higher: label 1 is likelier. A null text is scored as an empty one."""
    bound_batches(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                scores = model.score(*features(part.column("text"))).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores)], ["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)
