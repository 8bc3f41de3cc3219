"""Cut texts where no token can cross, so that a tokenizer has to encode each distinct part only once.

Byte-level BPE and SentencePiece both begin a new token where white space follows something else. Texts repeat their words
so often that looking parts up costs a fraction of encoding them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Parts known to a table before it starts afresh, and bytes of a part, on average, that this allows for.
KEPT_PARTS = 500_000
KEPT_BYTES = 12 * KEPT_PARTS
#: A space before other white space: such texts need the exact rule, in others every space begins a part.
SPACED_OUT = r" [\s\v\x1c-\x1f\x{85}\p{Z}]"
#: White space and what follows it, up to a space after something else. White space at the end belongs to the last part.
PART = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?|\s+\Z")


class PartTable:
    """Numbers parts of text. ``learn`` gets the parts that are new, in the order of their numbers, and ``forget`` is called
    when numbering starts again from 0."""

    def __init__(self, learn: Callable[[pa.Array], None], forget: Callable[[], None]):
        self.learn, self.forget = learn, forget
        self.known = pa.array([], pa.string())

    def numbers(self, parts: pa.Array) -> np.ndarray:
        """The numbers of different parts."""
        found = pc.index_in(parts, value_set=self.known)
        if found.null_count:
            new = parts.filter(found.is_null())
            found = pc.replace_with_mask(found, found.is_null(), pa.array(np.arange(len(new), dtype=np.int32) + len(self.known)))
            self.known = pa.concat_arrays([self.known, new])
            self.learn(new)
        return found.to_numpy()

    def of_texts(self, texts: pa.Array, after_space: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows, the numbers of all their parts one after the other, and where each row's parts begin, with one more entry
        for the end. ``after_space``: read each text as if a space came before it. Texts may not be null."""
        if len(self.known) > KEPT_PARTS or (pc.sum(pc.binary_length(self.known)).as_py() or 0) > KEPT_BYTES:
            self.known = pa.array([], pa.string())
            self.forget()
        # Split texts take many times their room, which Arrow would keep for itself.
        pa.default_memory_pool().release_unused()
        odd = pc.match_substring_regex(texts, SPACED_OUT).to_numpy(zero_copy_only=False)
        if after_space:
            odd |= pc.match_substring_regex(texts, r"^[\s\v\x1c-\x1f\x{85}\p{Z}]").to_numpy(zero_copy_only=False)
        if len(rows := np.flatnonzero(~odd)):
            split = pc.split_pattern(texts.take(pa.array(rows)), " ")
            begins, words = np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())]), split.flatten()
            coded = words.dictionary_encode()
            parts, indices = pc.binary_join_element_wise("", coded.dictionary, " "), coded.indices.to_numpy()
            if not after_space:
                first = words.take(pa.array(begins[:-1])).dictionary_encode()
                indices = indices.copy()
                indices[begins[:-1]] = first.indices.to_numpy() + len(parts)
                parts = pa.concat_arrays([parts, first.dictionary])
            yield rows, self.numbers(parts)[indices], begins
        if len(rows := np.flatnonzero(odd)):
            found = [PART.findall(" " + text if after_space else text) for text in texts.take(pa.array(rows)).to_pylist()]
            coded = pa.array([part for some in found for part in some], pa.string()).dictionary_encode()
            yield rows, self.numbers(coded.dictionary)[coded.indices.to_numpy()], np.concatenate([[0], np.cumsum([len(some) for some in found])])


class Lists:
    """Lists of integers, held in one array."""

    def __init__(self, dtype: type = np.int32):
        self.values, self.begins = np.zeros(0, dtype), np.zeros(1, np.int64)

    def append(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(lengths)])
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of these lists one after the other, and where each list ends among them."""
        lengths = self.begins[numbers + 1] - self.begins[numbers]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.values[np.repeat(self.begins[numbers] - ends + lengths, lengths) + np.arange(total)], ends
