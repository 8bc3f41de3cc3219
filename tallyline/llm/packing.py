"""Pack documents into token sequences of one length that all hold the same mix of sources.

Every source is a queue of tokens. In each window a queue gets a credit of its share of the window, and sends the blocks of
tokens that its credit covers; what is left counts in the next window (deficit round-robin). A queue's credit after any number
of windows is known without simulating them, and so is what all queues have sent by then. Each task therefore works out the
places of its own documents, given only how many tokens the partitions before it hold.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import fresh_workspace
from .tables import bound_batches, written
from .text_parts import Lists, PartTable
from .words import slices, text_bytes

SEQUENCE = 1024
#: Tokens that a queue sends at once. A smaller share of a window is saved up, so documents aren't cut into crumbs.
BLOCK = 64
#: Bytes of text encoded at once.
SLICE = 1 << 22
#: A part that can be encoded behind others, and so many are.
PLAIN_PART = r"^ [^\s\v\x1c-\x1f\x{85}\p{Z}][^ ]*$"
JOINED_PARTS = 1000
#: How byte-level vocabularies write a space.
SPACE = "\u0120"


class TextEncoder:
    """Token ids of texts, each followed by an id that ends the document. Distinct parts of texts are encoded once."""

    def __init__(self, tokenizer_file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer, self.end_id = Tokenizer.from_file(tokenizer_file), end_id
        words = self.tokenizer.get_vocab()
        size = max(end_id, *words.values()) + 1
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.begins_part = np.zeros(size, bool)
        self.begins_part[[i for word, i in words.items() if word.startswith(SPACE)]] = True
        self.parts = PartTable(self._learn, self._forget)
        self._forget()

    def _forget(self) -> None:
        self.ids = Lists(self.kind)
        self.ids.append(np.array([self.end_id]), np.array([1]))

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        found = [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, self.kind), *found]), np.array([len(ids) for ids in found], np.int64)

    def _learn(self, parts: pa.Array) -> None:
        """Parts with one space, before a letter, are encoded many in a row: only their first tokens begin with a space."""
        plain = pc.match_substring_regex(parts, PLAIN_PART).to_numpy(zero_copy_only=False)
        data, begins = text_bytes(parts.filter(pa.array(plain)))
        cuts = np.append(begins[:-1:JOINED_PARTS], begins[-1])
        ids, _ = self._encoded([data[low:high].tobytes().decode() for low, high in zip(cuts[:-1], cuts[1:])])
        starts = np.flatnonzero(self.begins_part[ids])
        if len(starts) != plain.sum():  # not the vocabulary of a byte-level BPE
            plain[:], ids, starts = False, ids[:0], starts[:0]
        others, lengths = self._encoded(parts.filter(pa.array(~plain)).to_pylist())
        found = Lists(self.kind)
        found.append(np.concatenate([ids, others]), np.concatenate([np.diff(starts, append=len(ids)), lengths]))
        # Back to the order of the parts.
        place = np.empty(len(parts), np.int64)
        place[np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])] = np.arange(len(parts))
        values, ends = found.take(place)
        self.ids.append(values, np.diff(ends, prepend=0))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows, the ids of their texts one after the other, and where each row's ids begin, with one more entry."""
        for rows, numbers, begins in self.parts.of_texts(texts, after_space=False):
            # Number 0 is the end of a document, the parts follow.
            ids, ends = self.ids.take(np.insert(numbers.astype(np.int64) + 1, begins[1:], 0))
            yield rows, ids, np.concatenate([[0], ends[begins[1:] + np.arange(len(rows))]])


@cache
def encoder(tokenizer_file: str, end_id: int) -> TextEncoder:
    return TextEncoder(tokenizer_file, end_id)


class Queues:
    """When each token of each source is sent. ``tokens`` and ``weights``: one entry per source."""

    def __init__(self, tokens: np.ndarray, weights: np.ndarray, sequence: int = SEQUENCE, block: int = BLOCK):
        self.tokens, self.sequence, self.block = tokens, sequence, block
        self.credit = sequence * (weights / weights.sum())

    def _window(self, source: np.ndarray | int, blocks: np.ndarray) -> np.ndarray:
        """The window in which a source's credit first covers this many blocks."""
        return np.ceil(np.minimum(blocks * self.block, self.tokens[source]) / self.credit[source]).astype(np.int64)

    def _sent(self, source: int, windows: np.ndarray) -> np.ndarray:
        """Tokens that a source has sent when so many windows are over."""
        most = -(-int(self.tokens[source]) // self.block)
        blocks = np.minimum((windows * (self.credit[source] / self.block)).astype(np.int64), most)
        # Rounding can put the quotient next to the right number.
        blocks += (blocks < most) & (self._window(source, blocks + 1) <= windows)
        blocks -= (blocks > 0) & (self._window(source, blocks) > windows)
        return np.minimum(blocks * self.block, self.tokens[source])

    def pieces(self, source: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut documents, given by source, place in its queue and length, into pieces: the document, the piece's start in it,
        its length, its sequence and its offset there. Pieces come in the order of documents and starts."""
        first, last = start // self.block, (start + length - 1) // self.block
        count = last - first + 1
        doc = np.repeat(np.arange(len(source)), count)
        block = first[doc] + np.arange(len(doc)) - (np.cumsum(count) - count)[doc]
        window = self._window(source[doc], block + 1)
        # Blocks of a document that are sent in one window stay together.
        head = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(window, prepend=-1) != 0))
        doc, window = doc[head], window[head]
        begin = np.maximum(block[head] * self.block, start[doc])
        place = begin.copy()  # in the stream of all sources, window after window
        distinct, which = np.unique(window, return_inverse=True)
        for other in range(len(self.tokens)):
            before = self._sent(other, distinct - 1)[which]
            after = self._sent(other, distinct)[which]
            place += np.where(source[doc] > other, after, np.where(source[doc] < other, before, 0))
        # Sequences are cut from that stream.
        end = np.append(begin[1:], 0)
        final = np.append(doc[1:] != doc[:-1], True) if len(doc) else np.zeros(0, bool)
        end[final] = (start + length)[doc[final]]
        parts = (place + end - begin - 1) // self.sequence - place // self.sequence + 1
        piece = np.repeat(np.arange(len(doc)), parts)
        number = np.arange(len(piece)) - (np.cumsum(parts) - parts)[piece]
        sequence = place[piece] // self.sequence + number
        at = np.maximum(place[piece], sequence * self.sequence)
        upto = np.minimum((place + end - begin)[piece], (sequence + 1) * self.sequence)
        return doc[piece], (begin - start[doc] - place)[piece] + at, upto - at, sequence, at - sequence * self.sequence


def binary(ids: np.ndarray, begins: np.ndarray) -> pa.Array:
    """Runs of ids as binary values; ``begins`` has one more entry, for the end."""
    ends = (begins * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(ids)])


def packed(docs: DataFrame, tokenizer_file: str, end_id: int = 0, id_column: str = "doc_id", source_column: str = "source",
           text_column: str = "text", weights: dict[str | None, float] | None = None) -> DataFrame:
    """Pack the tokens of all texts into sequences of ``SEQUENCE`` tokens; only the last sequence may be shorter.

    Returns one row per piece of a document: its id, ``source``, ``start`` (the document's tokens before the piece), ``ids``
    (unsigned 32-bit little-endian integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. ``end_id`` follows
    each document; a null or empty text has only that. Rows that share an id are packed one by one; null is a source too.

    ``weights`` are the sources' shares of a sequence, by default their shares of all tokens, with which all queues end
    together. If a queue ends sooner, the others fill its place. Queues stand in the order in which the table is read. The
    driver and every task hold one number per source.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder = fresh_workspace(spark, "packing")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, used = encoder(tokenizer_file, end_id), defaultdict(int)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                for rows, ids, begins in texts.encode(part.column("text")):
                    some = part.select(["id", "source", "part"]).take(pa.array(rows))
                    counts, starts = np.diff(begins), []
                    for source, count in zip(some.column("source").to_pylist(), counts.tolist()):
                        starts.append(used[source])
                        used[source] += count
                    data = binary(ids, begins)
                    yield pa.RecordBatch.from_arrays([*some.columns, pa.array(starts, pa.int64()), pa.array(counts), data],
                                                     ["id", "source", "part", "start", "n_tokens", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
                       F.spark_partition_id().alias("part"), F.coalesce(text_column, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    tokens = written(rows.mapInArrow(encode, f"id {kind}, source string, part int, start long, n_tokens long, ids binary"),
                     folder, "tokens")

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = tokens.groupBy("source", "part").agg(F.sum("n_tokens").alias("held"))
    # Written, so that Spark knows its size when it chooses how to join it.
    held = written(held.select(F.col("source").alias("of"), F.col("part").alias("of_part"), "held",
                               F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before")), folder, "held")
    totals = {row["of"]: row["total"] for row in held.groupBy("of").agg(F.sum("held").alias("total")).collect()}
    names = sorted(totals, key=lambda name: (name is None, name))
    if weights and not all(weights.get(name, 0) > 0 for name in names):
        raise ValueError("every source needs a weight above 0")
    n_tokens = np.array([totals[name] for name in names], np.int64)
    queues = Queues(n_tokens, np.array([weights[name] for name in names], float) if weights else n_tokens.astype(float))
    number = {name: i for i, name in enumerate(names)}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            source = np.array([number[name] for name in batch.column("source").to_pylist()])
            counts = batch.column("n_tokens").to_numpy()
            doc, start, length, sequence, offset = queues.pieces(source, batch.column("start").to_numpy(), counts)
            stored = b"".join(batch.column("ids").to_pylist())
            ids = np.frombuffer(stored, f"<u{len(stored) // counts.sum()}").astype("<u4")
            data = binary(ids, np.concatenate([[0], np.cumsum(length)]))
            some = batch.select(["id", "source", "n_tokens"]).take(pa.array(doc))
            yield pa.RecordBatch.from_arrays([some.column("id"), some.column("source"), pa.array(start), data,
                                              some.column("n_tokens"), pa.array(sequence), pa.array(offset)],
                                             ["id", "source", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    here = (F.col("part") == F.col("of_part")) & F.col("source").eqNullSafe(F.col("of"))
    placed = tokens.join(held, here).select("id", "source", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
    return placed.mapInArrow(place, f"id {kind}, source string, start long, ids binary, doc_tokens long, sequence_id long, "
                                    "offset long").withColumnRenamed("id", id_column)
