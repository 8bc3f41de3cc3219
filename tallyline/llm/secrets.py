"""Find secrets in texts: three fixed patterns, and random-looking strings judged by character Markov models."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import bound_batches, hash_sample
from .words import slices

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
KEYWORDS = ("password", "passwd", "secret", "token", "api")
SHORTEST_VALUE = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SHORTEST_RUN = 20

#: Documents that labelled strings are taken from to fit the two models.
SAMPLE_DOCUMENTS = 5000
#: Mean log-likelihood ratio per character from which a string counts as random.
LEAST_RATIO = 0.5

Span = tuple[str, int, int, int]


def _long_runs(text: str) -> Iterator[tuple[int, str]]:
    """Where each run of 20 or more characters without white space begins, and the run."""
    at = 0
    for word in text.split():
        if len(word) >= SHORTEST_RUN:
            at = text.index(word, at)
            yield at, word
            at += len(word)


def pattern_spans(text: str) -> list[Span]:
    """Kind, start, end and start of the secret value of each match; matches of one kind don't overlap."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGNMENT.finditer(text)
                  if len(m[2]) >= SHORTEST_VALUE]
    for at, run in _long_runs(text):
        for kind, pattern in (("access", ACCESS_KEY), ("hex", HEX_RUN)):
            found += [(kind, at + m.start(), at + m.end(), at + m.start()) for m in pattern.finditer(run)]
    return found


class RandomStrings:
    """Two first-order Markov models over ASCII characters, one of random strings, one of ordinary identifiers.

    Each is given by how often a character follows another, as a table of 128 by 128 counts.
    """

    def __init__(self, random: np.ndarray, ordinary: np.ndarray):
        self.ratio = self._log_chances(random) - self._log_chances(ordinary)

    @staticmethod
    def _log_chances(counts: np.ndarray) -> np.ndarray:
        return np.log((counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True))

    def score(self, string: str) -> float:
        """Mean log-likelihood ratio of the string's steps; above 0: likelier random."""
        codes = np.frombuffer(string.encode("ascii", "replace"), np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0

    def spans(self, text: str, known: list[Span]) -> list[Span]:
        """Random-looking strings of letters and digits outside the known spans."""
        found = []
        for at, run in _long_runs(text):
            for m in IDENTIFIER.finditer(run):
                start, end = at + m.start(), at + m.end()
                if (re.search(r"\d", m[0]) and re.search("[A-Za-z]", m[0]) and self.score(m[0]) >= LEAST_RATIO
                        and all(end <= s or start >= e for _, s, e, _ in known)):
                    found.append(("random", start, end, start))
        return found


def steps(strings: Iterable[str]) -> np.ndarray:
    """How often each character follows each other one in the strings; characters outside ASCII count as a question mark."""
    counts = np.zeros((128, 128), np.int64)
    for string in strings:
        codes = np.frombuffer(string.encode("ascii", "replace"), np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return counts


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings labelled by the fixed patterns: values that they match are secrets, other long words may be ordinary."""
    for batch in batches:
        for text in batch.column("text").to_pylist():
            text = text or ""
            secrets = {text[value:end] for _, _, end, value in pattern_spans(text)}
            ordinary = {w for w in text.split() if len(w) >= 8 and w.isascii()}
            if secrets:
                known = re.compile("|".join(map(re.escape, sorted(secrets))))
                ordinary = {w for w in ordinary if not known.search(w)}
            rows = [(s, True) for s in sorted(secrets)] + [(w, False) for w in sorted(ordinary)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.bool_())], ["string", "random"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The steps of all strings of a task, those of random ones apart."""
    totals = np.zeros((2, 128, 128), np.int64)
    for batch in batches:
        random = batch.column("random").to_numpy(zero_copy_only=False)
        for label in (0, 1):
            totals[label] += steps(batch.column("string").filter(pa.array(random == label)).to_pylist())
    places = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.reshape(-1)[places])], ["place", "times"])


def fitted(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> RandomStrings:
    """Fit the models on all strings of ``SAMPLE_DOCUMENTS`` documents, the same ones on every run.

    A long word counts as ordinary if it is found in several documents, since unknown secrets rarely are. Strings from a
    seeded generator over letters and digits join the secrets, so that a corpus without any works too. Only the counts of
    steps between characters, at most 32,768 numbers, reach the driver.
    """
    strings = (hash_sample(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "id", SAMPLE_DOCUMENTS)
               .select("text").mapInArrow(_labelled, "string string, random boolean")
               .groupBy("string", "random").count().where("random OR count > 1").select("string", "random"))
    found = strings.mapInArrow(_counted, "place long, times long").groupBy("place").agg(F.sum("times").alias("times")).toPandas()
    counts = np.zeros(2 * 128 * 128, np.int64)
    counts[found["place"].to_numpy(np.int64)] = found["times"].to_numpy(np.int64)
    ordinary, random = counts.reshape(2, 128, 128)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
    generated = ["".join(s) for s in np.random.default_rng(11).choice(letters, (2000, 32))]
    return RandomStrings(random + steps(generated), ordinary)


def secret_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's id, text and ``spans`` of secrets, by start and then kind: ``kind``, ``start``, ``end`` (exclusive) and
    ``value_start``, counted in characters. A null or empty text has none."""
    bound_batches(docs.sparkSession)
    model = fitted(docs, id_column, text_column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32())]))
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text in part.column("text").to_pylist():
                    spans = pattern_spans(text or "")
                    spans += model.spans(text or "", spans)
                    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                    rows.append([dict(zip(("kind", "start", "end", "value_start"), s)) for s in spans])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, kind)], [*part.schema.names, "spans"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.col(text_column).alias("text"))
    span = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("value_start", "integer")
    return rows.mapInArrow(scan, T.StructType(rows.schema.fields + [T.StructField("spans", T.ArrayType(span))]))


def redacted(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret value replaced by ``mask``; the name before an assigned value stays.

    Spans that overlap are masked as one. Texts without secrets stay as they are.
    """
    found = secret_spans(docs, id_column, text_column)
    masked = F.expr(f"""
        aggregate(spans, struct('' AS done, 0 AS at),
                  (a, s) -> struct(CASE WHEN s.value_start >= a.at
                                        THEN concat(a.done, substring(text, a.at + 1, s.value_start - a.at), '{mask}')
                                        ELSE a.done END AS done, greatest(a.at, s.end) AS at),
                  a -> concat(a.done, substring(text, a.at + 1)))""")
    clean = F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))
    return found.select(*[clean.alias(c) if c == text_column else F.col("document")[c].alias(c) for c in docs.columns])
