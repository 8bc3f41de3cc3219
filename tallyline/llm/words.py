"""Words of whole texts as 64-bit hashes, computed for a column of texts at once.

A word is a maximal run of characters other than space and ``\\t \\n \\v \\f \\r``. These are single bytes in UTF-8,
so words can be found and hashed on the encoded bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

#: Bytes hashed at once; bounds the memory of the 64-bit work arrays, not the length of a text.
PIECE_BYTES = 1 << 21
#: Bytes of text worked on at once; longer texts form a slice of their own.
SLICE_BYTES = 1 << 23

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ np.uint64((salt * _BASE + 0x632BE59BD9B4E019) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS["up"]) < n:
        _POWERS.update(up=_powers(_BASE, max(n, PIECE_BYTES)), down=_powers(_BASE_INVERSE, max(n, PIECE_BYTES)))
    return _POWERS["up"], _POWERS["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more entry for the end). Null: empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def hashed_words(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words begin (one more entry for the end).

    ``fold_case`` treats A-Z as a-z. Equal words have equal hashes; different words collide with a chance of about
    2**-64 per pair.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + PIECE_BYTES, side="right")))
        high = ends[last - 1]
        up, down = _power_tables(int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[:high - low], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = mixed((sums[end] - sums[begin]) * down[begin])
        first = last
    return hashes, np.searchsorted(starts, offsets)


def slices(batch: pa.RecordBatch, column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``slice_bytes`` together; a longer text is a run by itself."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + slice_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last


def shingles(words: np.ndarray, begins: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's begin. A text with fewer words, but at least one,
    has its whole sequence as its only shingle."""
    counts = np.diff(begins)
    per_text = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    out_begins = np.concatenate([[0], np.cumsum(per_text)])
    if not out_begins[-1]:
        return np.zeros(0, np.uint64), out_begins
    text = np.repeat(np.arange(len(counts)), per_text)
    at = begins[:-1][text] + np.arange(out_begins[-1]) - out_begins[:-1][text]
    have = np.minimum(counts, width)[text]
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total = np.where(k < have, mixed(total + words[np.minimum(at + k, len(words) - 1)], k + 1), total)
    return total, out_begins
