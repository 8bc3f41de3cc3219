"""Encode texts into randomly sampled SentencePiece segmentations that the text's key reproduces, and decode them.

All ways to cut a word into pieces form a lattice. A forward pass adds up the weights of all paths to each place in the
word; going backward from its end, each piece is then drawn in proportion to the paths that lead through it. The lattice of
each distinct word in a slice of texts is built once, for all words together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import bound_batches
from .words import mixed, slices, text_bytes

#: Longer words are cut into parts of this many bytes, so that one word can't make a lattice without bound.
LONGEST_WORD = 240
#: Log weight of a single byte, far below any piece: used where no piece fits.
BYTE_WEIGHT = -40.0
#: Bytes of text encoded at once. The work arrays take about a hundred times as much.
SLICE = 1 << 20
_SLOTS = 1 << 20


_STEPS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _hash_steps(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base and of its inverse, made once for the longest text so far."""
    if len(_STEPS[0]) < n:
        base = 0xD1342543DE82EF95
        for k, factor in enumerate((base, pow(base, -1, 1 << 64))):
            powers = np.full(max(n, SLICE + (SLICE >> 3)), factor, np.uint64)
            powers[0] = 1
            _STEPS[k] = np.cumprod(powers, dtype=np.uint64)
    return _STEPS[0][:n], _STEPS[1][:n]


class PieceSampler:
    """Samples segmentations with the pieces of a model.

    A piece's weight is that of Zipf's law for its rank in the vocabulary, to the power ``sharpness``: at high values the
    likeliest segmentation is nearly always drawn. Spaces in texts stand for the model's ``▁``; a ``▁`` in a text is
    spelled in bytes, so decoding gives back every text exactly.
    """

    def __init__(self, model_file: str, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        spelled = {i: model.id_to_piece(i).replace("▁", " ").encode() for i in plain}
        texts = [spelled.get(i, b"") for i in ids]
        for b, i in enumerate(self.byte_ids):
            texts[i] = bytes([b])
        self.lengths = np.array([len(t) for t in texts])
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.letters = np.frombuffer(b"".join(texts), np.uint8)
        rank = np.arange(1, len(plain) + 1)
        self.weights = np.full(len(texts), BYTE_WEIGHT)
        self.weights[plain] = -sharpness * (np.log(rank + 10) + np.log(np.log(len(plain))))
        self.spans_newline = any(b"\n" in t and len(t) > 1 for t in texts)
        self.longest = max(map(len, spelled.values()))
        # All beginnings of pieces by hash, with the piece or -1, in tables of slots; one whose slot is taken goes to the next.
        known = {text[:n]: -1 for text in spelled.values() for n in range(1, len(text))} | {t: i for i, t in spelled.items()}
        self.pieces = np.array(list(known.values()), np.int32)
        self.hashes = np.array([self._hash(np.frombuffer(t, np.uint8)) for t in known], np.uint64)
        self.tables, left = [], np.arange(len(known))
        while len(left):
            table, shift = np.full(_SLOTS, -1, np.int32), np.uint64(40 - 7 * len(self.tables))
            slot = (mixed(self.hashes[left], 1) >> shift).astype(np.int64) % _SLOTS
            _, first = np.unique(slot, return_index=True)
            table[slot[first]] = left[first]
            self.tables.append((table, shift))
            left = np.delete(left, first)

    @staticmethod
    def _hash(data: np.ndarray) -> np.uint64:
        return np.sum((data.astype(np.uint64) + np.uint64(1)) * _hash_steps(max(1, len(data)))[0][:len(data)], dtype=np.uint64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The beginning of a piece with each hash, or -1."""
        slots = mixed(hashes, 1)
        found, look = np.full(len(hashes), -1, np.int32), np.arange(len(hashes))
        for table, shift in self.tables:
            entry = table[(slots[look] >> shift).astype(np.int64) % _SLOTS]
            hit = self.hashes[entry] == hashes[look]
            found[look[hit]] = entry[hit]
            look = look[~hit & (entry >= 0)]
        return found

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where words begin: at a space after something else, at and after a line feed, and where texts begin."""
        space, line = data == 0x20, data == 0x0A
        begins = np.zeros(len(data), bool)
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        begins[1:] |= space[1:] & ~space[:-1]
        if not self.spans_newline:
            begins[1:] |= line[1:] | line[:-1]
        starts = np.flatnonzero(begins)
        lengths = np.diff(starts, append=len(data))
        if len(lengths) and lengths.max() > LONGEST_WORD:
            long = np.flatnonzero(lengths > LONGEST_WORD)
            cuts = np.concatenate([np.arange(s + LONGEST_WORD, s + n, LONGEST_WORD) for s, n in zip(starts[long], lengths[long])])
            while (inner := (data[cuts] & 0xC0) == 0x80).any():  # not inside a character
                cuts[inner] -= 1
            starts = np.union1d(starts, cuts)
        return starts

    def _lattice(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
        """Edges of the lattices of all words, which are copied one after the other; places are counted with one more
        at the beginning of each word. ``upto``: chance of this edge or one before it, among those ending at its place."""
        begins = np.concatenate([[0], np.cumsum(lengths)])
        word = np.repeat(np.arange(len(starts)), lengths)
        inside = np.arange(begins[-1]) - begins[word]
        letters = data[starts[word] + inside]
        up, down = _hash_steps(len(letters) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * up[:-1], dtype=np.uint64)])
        ends, sizes, pieces = [], [], []
        at, room = np.arange(len(letters)), begins[1:][word]
        for size in range(1, self.longest + 1):
            start = self._find((sums[at + size] - sums[at]) * down[at])
            piece = np.where(start >= 0, self.pieces[start], -1)
            if size == 1:  # a byte stands for itself where it is no piece
                piece = np.where(piece < 0, self.byte_ids[letters], piece)
            hit = piece >= 0
            ends.append(at[hit] + size - 1)
            sizes.append(np.full(len(ends[-1]), size))
            pieces.append(piece[hit])
            at = at[(start >= 0) & (at + size < room[at])]
            if not len(at):
                break
        end, size, piece = map(np.concatenate, (ends, sizes, pieces))
        order = np.argsort((inside[end] * len(letters) + end) * (self.longest + 1) + size)
        end, size, piece = end[order], size[order], piece[order]
        place, before = end + word[end] + 1, end + word[end] + 1 - size
        total, share = np.zeros(len(letters) + len(starts)), np.empty(len(end))
        steps = np.searchsorted(inside[end], np.arange(lengths.max() + 1))
        for low, high in zip(steps[:-1], steps[1:]):
            weight = total[before[low:high]] + self.weights[piece[low:high]]
            first = np.flatnonzero(np.diff(place[low:high], prepend=-1))
            most = np.maximum.reduceat(weight, first)
            group = np.repeat(np.arange(len(first)), np.diff(first, append=high - low))
            share[low:high] = np.exp(weight - most[group])
            mass = np.add.reduceat(share[low:high], first)
            share[low:high] /= mass[group]
            total[place[low + first]] = most + np.log(mass)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        running = np.cumsum(share)
        group = np.repeat(np.arange(len(first)), np.diff(first, append=len(place)))
        edge_of = np.zeros(len(total), np.int64)
        edge_of[place[first]] = first
        upto = running - (running[first] - share[first])[group]
        upto[np.append(first[1:], len(place)) - 1] = 2.0  # the last edge takes what rounding leaves
        return {"edge": edge_of, "upto": upto, "before": before, "piece": piece, "end": begins[1:] + np.arange(len(starts)),
                "begin": begins[:-1] + np.arange(len(starts))}

    def encode(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's begin. ``keys``: a 64-bit number for each text."""
        data, offsets = text_bytes(texts)
        filled = np.diff(offsets) > 0
        # As the model does, put a space before each text that isn't empty.
        data = np.insert(data, offsets[:-1][filled], 0x20)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        starts = self._words(data, offsets)
        lengths = np.diff(starts, append=len(data))
        up, down = _hash_steps(len(data) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], dtype=np.uint64)])
        hashes = mixed((sums[starts + lengths] - sums[starts]) * down[starts], 2)
        _, some, kind = np.unique(hashes, return_index=True, return_inverse=True)
        del sums, hashes
        lattice = self._lattice(data, starts[some], lengths[some])

        text_of = np.searchsorted(offsets, starts, side="right") - 1
        seeds = mixed(keys[text_of] + (starts - offsets[text_of]).astype(np.uint64), 3)
        place, stop, active = lattice["end"][kind], lattice["begin"][kind], np.arange(len(starts))
        drawn, counts = [], np.zeros(len(starts), np.int64)
        while len(active):
            chance = (mixed(seeds[active], 4 + len(drawn)) >> np.uint64(11)) * 2.0 ** -53
            edge = lattice["edge"][place]
            while (on := np.flatnonzero(lattice["upto"][edge] <= chance)).size:
                edge[on] += 1
            drawn.append((active, lattice["piece"][edge].astype(np.int32)))
            counts[active] += 1
            place = lattice["before"][edge]
            more = place > stop
            active, place, stop = active[more], place[more], stop[more]
        ends = np.cumsum(counts)
        pieces = np.empty(ends[-1], np.int32)
        for k, (word, piece) in enumerate(drawn):
            pieces[ends[word] - 1 - k] = piece
        return pieces, np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]

    def decode(self, pieces: np.ndarray, begins: np.ndarray) -> pa.Array:
        """The texts that lists of piece ids stand for."""
        lengths = self.lengths[pieces]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        letters = self.letters[np.repeat(self.starts[pieces] - ends[:-1], lengths) + np.arange(ends[-1])]
        offsets = ends[begins]
        first = offsets[:-1][np.diff(offsets) > 0]
        letters = np.delete(letters, first)  # the space put before the text
        offsets = offsets - np.searchsorted(first, offsets)
        return pa.Array.from_buffers(pa.large_string(), len(begins) - 1,
                                     [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters.tobytes())])


@cache
def sampler(model_file: str, sharpness: float) -> PieceSampler:
    return PieceSampler(model_file, sharpness)


def sampled_pieces(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text", seed: int = 0,
                   sharpness: float = 1.0) -> DataFrame:
    """Each row's id and ``pieces``, the ids of one sampled segmentation of its whole text.

    The sample depends on the id, the seed and the text alone; another seed gives another one, as for a next epoch. A null or
    empty text has no pieces. The model file must be readable under this path on every executor.
    """
    bound_batches(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = sampler(model_file, sharpness)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                pieces, begins = pieces_of.encode(part.column("text"), part.column("key").to_numpy().view(np.uint64))
                lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(pieces))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists], ["id", "pieces"])

    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(F.col(id_column), F.lit(seed)).alias("key"),
                       F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, pieces array<int>").withColumnRenamed("id", id_column)


def decoded_texts(encoded: DataFrame, model_file: str, id_column: str = "doc_id") -> DataFrame:
    """Each row's id and ``text``, put together again from its ``pieces``. Null: empty."""
    bound_batches(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = sampler(model_file, 1.0)
        for batch in batches:
            lists = batch.column("pieces")
            begins = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            texts = pieces_of.decode(lists.flatten().to_numpy(), begins).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), texts], ["id", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), "pieces")
    return rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_column)
