"""Align the tokens that two tokenizers make of the same texts, and count which tokens end together.

Two passes: the first aligns every text and counts linked pairs over the whole corpus, the second looks the counts up. Of two
tokens that end at one place, the shorter is the end of the longer. So there are never more kinds of pairs than the entries of
both vocabularies have bytes, and their counts are small enough for every task to hold, whatever the corpus.
"""

from __future__ import annotations

import gc
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ..session import fresh_workspace
from .tables import bound_batches, written
from .text_parts import Lists, PartTable
from .words import slices, text_bytes

#: Bytes of text aligned at once, and new parts encoded at once.
SLICE = 1 << 21
ENCODED_PARTS = 4_000
#: Links counted or weighed at once.
LINKS = 1 << 18


def byte_level_letters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it can be printed, else one from U+0100 on."""
    printed = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in printed]
    letters = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
    if set(letters) != set(ByteLevel.alphabet()):
        raise ValueError("the tokenizers library writes bytes in another way")
    return letters


class Vocabulary:
    """The bytes of every token, one after the other."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.bytes = Lists(np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.bytes.append(np.frombuffer(b"".join(tokens), np.uint8), self.lengths)


def byte_ends(starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where tokens end, in bytes, from the spans that a tokenizer reports and the lengths of the decoded tokens.

    Spans count whole characters. A token that is as long as its span ends where the span does. Tokens that share a character
    are shorter than their spans; their ends follow from the last certain one and the bytes decoded since.
    """
    certain = ends - starts == lengths
    upto = np.cumsum(lengths)
    last = np.maximum.accumulate(np.where(certain, np.arange(len(ends)), -1))
    return np.where(last >= 0, ends[last] - upto[last], 0) + upto


class Aligner:
    """Aligns a byte-level BPE (A) with a SentencePiece model (B). Distinct parts of texts are encoded and aligned once.

    For each part: how many tokens of A and B it has, its groups (the tokens between two places where both end), the groups as
    text, and the kinds of pairs that end together. A part whose tokens don't give back its bytes is marked as unusable.
    """

    def __init__(self, byte_level_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.a, self.b = Tokenizer.from_file(byte_level_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True  # their strings are ordinary text
        letters, special = byte_level_letters(), self.a.get_added_tokens_decoder()
        spelled = sorted((i, t) for t, i in self.a.get_vocab().items())
        self.a_words = Vocabulary([t.encode() if i in special else bytes(letters[c] for c in t) for i, t in spelled])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_words = Vocabulary([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                   for i, p in enumerate(pieces)])
        self.pairs = self._possible_pairs()
        self.written = [f"{i}{end}" for i in range(len(spelled)) for end in ",|"] + [f"{i}{end}" for i in range(len(pieces)) for end in ",;"]
        self.parts = PartTable(self._learn, self._forget)
        self._forget()

    def _possible_pairs(self) -> np.ndarray:
        """All pairs of a token of A and one of B of which one is the end of the other, as sorted numbers."""
        by_bytes: tuple[dict, dict] = (defaultdict(list), defaultdict(list))
        for known, words in zip(by_bytes, (self.a_words, self.b_words)):
            for i, token in enumerate(words.tokens):
                known[token].append(i)
        found = {self._pair(a, b) for token, some in by_bytes[0].items() for k in range(len(token))
                 for b in by_bytes[1].get(token[k:], ()) for a in some}
        found |= {self._pair(a, b) for token, some in by_bytes[1].items() for k in range(1, len(token))
                  for a in by_bytes[0].get(token[k:], ()) for b in some}
        return np.array(sorted(found), np.int64)

    def _pair(self, a: int, b: int) -> int:
        return a * len(self.b_words.tokens) + b

    def _forget(self) -> None:
        self.counts = np.zeros((0, 3), np.int64)  # tokens of A and B, groups
        self.usable, self.text, self.links = np.zeros(0, bool), [], Lists()

    def _learn(self, parts: pa.Array) -> None:
        for first in range(0, len(parts), ENCODED_PARTS):
            self._learn_some(parts[first:first + ENCODED_PARTS].to_pylist())

    def _learn_some(self, parts: list[str]) -> None:
        data, begins = text_bytes(pa.array(parts))
        of_a = self.a.encode_batch(parts, add_special_tokens=False)
        a_counts = np.fromiter(map(len, of_a), np.int64, len(parts))
        a_ids = np.fromiter(chain.from_iterable(e.ids for e in of_a), np.int64, a_counts.sum())
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(e.offsets for e in of_a)), np.int64, 2 * len(a_ids))
        # From characters of a part to bytes of all parts.
        letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        spans = letters[spans.reshape(-1, 2) + np.repeat(np.searchsorted(letters, begins[:-1]), a_counts)[:, None]]
        a_ends = byte_ends(spans[:, 0], spans[:, 1], self.a_words.lengths[a_ids])

        # The model puts a space before what it encodes. Behind a letter, the part keeps its own.
        of_b = [e.pieces for e in self.b.encode(["a" + part for part in parts], return_type="proto", num_threads=1)]
        b_counts = np.fromiter(map(len, of_b), np.int64, len(parts))
        found = np.fromiter((x for e in of_b for p in e for x in (p.id, p.begin, p.end)), np.int64, 3 * b_counts.sum()).reshape(-1, 3)
        found = np.delete(found, np.cumsum(b_counts) - b_counts, axis=0)
        b_counts -= 1
        b_ids, spans = found[:, 0], found[:, 1:] - 1 + np.repeat(begins[:-1], b_counts)[:, None]
        b_ends = byte_ends(spans[:, 0], spans[:, 1], self.b_words.lengths[b_ids])

        usable = self._gives_back(self.a_words, a_ids, a_counts, data, begins) & self._gives_back(self.b_words, b_ids, b_counts, data, begins)
        a_part, b_part = np.repeat(np.arange(len(parts)), a_counts), np.repeat(np.arange(len(parts)), b_counts)
        a_ids, a_ends, a_part = (x[usable[a_part]] for x in (a_ids, a_ends, a_part))
        b_ids, b_ends, b_part = (x[usable[b_part]] for x in (b_ids, b_ends, b_part))
        both, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)

        groups = np.bincount(a_part[a_last], minlength=len(parts))
        self.links.append(np.searchsorted(self.pairs, self._pair(a_ids[a_last], b_ids[b_last])), groups)
        self.usable = np.append(self.usable, usable)
        self.counts = np.concatenate([self.counts, np.stack(
            [np.bincount(a_part, minlength=len(parts)), np.bincount(b_part, minlength=len(parts)), groups], axis=1)])

        # The tokens of a group in order: those of A, then those of B. What follows a token depends on where it stands.
        a_written, b_written = 2 * a_ids, 2 * (b_ids + len(self.a_words.tokens))
        a_written[a_last] += 1
        b_written[b_last] += 1
        order = np.argsort(np.concatenate([2 * np.searchsorted(both, a_ends), 2 * np.searchsorted(both, b_ends) + 1]), kind="stable")
        texts = list(map(self.written.__getitem__, np.concatenate([a_written, b_written])[order].tolist()))
        ends = np.cumsum(np.bincount(a_part, minlength=len(parts)) + np.bincount(b_part, minlength=len(parts))).tolist()
        self.text += ["".join(texts[low:high]) for low, high in zip([0, *ends], ends)]

    @staticmethod
    def _gives_back(words: Vocabulary, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """For each part whether its tokens together are its bytes."""
        letters, ends = words.bytes.take(ids)
        at = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        good = np.diff(at) == np.diff(begins)
        rows = np.flatnonzero(good)
        sizes = np.diff(begins)[rows]
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        differ = letters[np.repeat(at[rows], sizes) + inside] != data[np.repeat(begins[rows], sizes) + inside]
        good[rows] = np.bincount(np.repeat(np.arange(len(rows)), sizes), differ, len(rows)) == 0
        return good

    def align(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list[str | None], np.ndarray, np.ndarray]]:
        """Rows, their numbers of tokens of A, of B and of groups, the groups as text (None: unusable), the kinds of their links
        and where each row's links begin, with one more entry. Texts may not be null or empty."""
        for rows, numbers, begins in self.parts.of_texts(texts, after_space=True):
            usable = np.logical_and.reduceat(self.usable[numbers], begins[:-1])
            groups = ["".join(map(self.text.__getitem__, numbers[low:high].tolist()))[:-1] if good else None
                      for low, high, good in zip(begins[:-1].tolist(), begins[1:].tolist(), usable.tolist())]
            counts = np.add.reduceat(self.counts[numbers], begins[:-1]) * usable[:, None]
            links, _ = self.links.take(numbers[np.repeat(usable, np.diff(begins))])
            yield rows, counts, groups, links, np.concatenate([[0], np.cumsum(counts[:, 2])])


@cache
def aligner(byte_level_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_level_file, piece_file)


def release_aligners() -> None:
    """Free what a worker process keeps of the texts that it aligned, before it does other work."""
    if aligner.cache_info().currsize:
        aligner.cache_clear()
        gc.collect()  # an aligner and its table of parts refer to each other
        pa.default_memory_pool().release_unused()


def aligned(docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of every whole text, read with a space before it.

    Returns its id, ``n_a``, ``n_b`` and ``n_groups``, ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``: between two places where tokens
    of both end, those of A, then those of B) and ``links``, for each group the kind of pair that ends it (a place in
    ``Aligner.pairs``). Null and empty texts have no tokens, nor have those that one of the tokenizers doesn't give back
    byte by byte; their ``groups`` is null. Rows that share an id are aligned one by one. The files must be readable under
    their paths on every executor.
    """
    bound_batches(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(byte_level_file, piece_file)
        names = ["id", "n_a", "n_b", "n_groups", "groups", "links"]
        for batch in batches:
            filled = pc.greater(pc.fill_null(pc.binary_length(batch.column("text")), 0), 0)
            empty = batch.filter(pc.invert(filled)).column("id")
            none = pa.array(np.zeros(len(empty), np.int64))
            yield pa.RecordBatch.from_arrays([empty, none, none, none, pa.nulls(len(empty), pa.string()),
                                              pa.array([[]] * len(empty), pa.list_(pa.int32()))], names)
            for part in slices(batch.filter(filled), "text", SLICE):
                for rows, counts, groups, links, begins in tokens.align(part.column("text")):
                    lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(links))
                    yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(rows)), *map(pa.array, counts.T),
                                                      pa.array(groups, pa.string()), lists], names)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(align, f"id {kind}, n_a long, n_b long, n_groups long, groups string, links array<int>"
                           ).withColumnRenamed("id", id_column)


def link_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``LINKS`` links, or one row with more. What is worked out for each link takes many
    times the room of the link itself."""
    ends = np.cumsum(batch.column("links").value_lengths().to_numpy(), dtype=np.int64)
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + LINKS, side="right")))
        yield batch.slice(first, last - first)
        first = last


def link_counts(texts: DataFrame, kinds: int) -> np.ndarray:
    """How often each kind of pair is linked in all texts; ``texts`` is from ``aligned``. Tasks send one row per kind at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_aligners()
        total = np.zeros(kinds, np.int64)
        for batch in batches:
            for part in link_slices(batch):
                total += np.bincount(part.column("links").flatten().to_numpy(), minlength=kinds)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["kind", "links"])

    found = texts.select("links").mapInArrow(count, "kind long, links long").groupBy("kind").agg(F.sum("links").alias("links")).toPandas()
    total = np.zeros(kinds, np.int64)
    total[found["kind"].to_numpy(np.int64)] = found["links"].to_numpy(np.int64)
    return total


def linked_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align all texts and weigh their links by how common they are in the corpus.

    Returns the id, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` (of ``groups``, see ``aligned``; '' without tokens), ``n_links``,
    ``n_best`` (links of the kind that is the commonest for their token of B, ties included) and ``count_sum`` (over the links, how
    often their kind is linked). ``groups`` themselves are several times the size of the texts; ``aligned`` returns them.
    """
    spark = docs.sparkSession
    texts = aligned(docs, byte_level_file, piece_file, id_column, text_column).select(
        F.col(id_column).alias("id"), "n_a", "n_b", "n_groups", F.coalesce(F.sha2("groups", 256), F.lit("")).alias("groups_sha256"), "links")
    texts = written(texts, fresh_workspace(spark, "token-alignment"), "texts")
    tokens = aligner(byte_level_file, piece_file)
    counts, of_b = link_counts(texts, len(tokens.pairs)), tokens.pairs % len(tokens.b_words.tokens)
    most = np.zeros(len(tokens.b_words.tokens), np.int64)
    np.maximum.at(most, of_b, counts)
    known = spark.sparkContext.broadcast((counts, counts == most[of_b]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_aligners()
        counts, best = known.value
        for batch in batches:
            for part in link_slices(batch):
                links = part.column("links")
                kinds, sizes = links.flatten().to_numpy(), links.value_lengths().to_numpy()
                ends = np.cumsum(sizes)
                sums = [np.concatenate([[0], np.cumsum(x[kinds], dtype=np.int64)]) for x in (best, counts)]
                yield pa.RecordBatch.from_arrays([*part.columns[:5], pa.array(sizes.astype(np.int64)),
                                                  *[pa.array(s[ends] - s[ends - sizes]) for s in sums]],
                                                 [*part.schema.names[:5], "n_links", "n_best", "count_sum"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(weigh, f"id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, "
                                   "count_sum long").withColumnRenamed("id", id_column)
