"""Count the tokens of texts with a SentencePiece model, without returning the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import bound_batches
from .words import slices

#: Bytes of distinct segments encoded in one call, and counts kept per worker before starting afresh.
ENCODE_BYTES = 1 << 20
KEPT_COUNTS = 500_000

#: A run of spaces and what follows it up to the next run.
SEGMENT = re.compile(" +[^ ]*")


@cache
def processor(model_file: str) -> sentencepiece.SentencePieceProcessor:
    """The model, once checked for the two traits that make a place before a run of spaces safe to split at."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(re.search("[^▁]▁", piece) for piece in pieces if piece.strip("▁")):
        raise ValueError("the model has pieces that go on across a space")
    if model.encode("a  b ") != model.encode("a") + model.encode(" b") + model.encode("")  + [model.piece_to_id("▁")]:
        raise ValueError("the model doesn't keep spaces, or puts none before a text")
    return model


class TokenCounter:
    """Counts per text. Texts are split before runs of spaces, and each distinct segment is encoded once.

    The model puts one space before whatever it encodes, so a segment is encoded without its first space.
    """

    def __init__(self, model_file: str):
        self.model, self.counts = processor(model_file), {}
        self.last_space = len(self.model.encode(" a")) - len(self.model.encode("a"))

    def _learn(self, segments: set[str]) -> None:
        new = sorted(segments - self.counts.keys(), key=len)
        if len(self.counts) + len(new) > KEPT_COUNTS:
            self.counts = {s: self.counts[s] for s in segments if s in self.counts}
        ends = np.cumsum([len(s.encode()) + 1 for s in new])
        first = 0
        while first < len(new):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + ENCODE_BYTES, side="right")))
            part = new[first:last]
            self.counts.update(zip(part, map(len, self.model.encode([s[1:] for s in part], num_threads=1))))
            first = last

    def count(self, texts: list[str]) -> list[int]:
        # The model can't tell U+2581 from a space.
        split = []
        for text in texts:
            text = " " + text.replace("▁", " ") if text else ""
            split.append(SEGMENT.findall(text) if "  " in text else [" " + s for s in text.split(" ")[1:]])
        self._learn(set().union(*split))
        self.counts[" "] = self.last_space  # only at the end of a text; encoded alone it would count as an empty text
        return [sum(map(self.counts.__getitem__, segments)) for segments in split]


def token_counts(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, with its id. A null text counts as empty: 0 tokens.

    The model file must be readable under this path on every executor. No begin, end or other special tokens are added.
    """
    bound_batches(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model_file)
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                counts = counter.count([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("n_bytes"), pa.array(counts, pa.int64())],
                                                 ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column))
