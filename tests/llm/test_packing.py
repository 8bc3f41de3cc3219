"""Packed sequences against each text's own token ids."""

from __future__ import annotations

import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyline.llm import jobs
from tallyline.llm.packing import BLOCK, SEQUENCE, TextEncoder, packed

SHAPE = "doc_id long, text string, source string, ids string, part int"


@cache
def tokenizer():
    return Tokenizer.from_file(jobs.byte_level_model())


def token_ids(text):
    ids = tokenizer().encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 0], "<u4").tobytes()


def check_sequences(pieces):
    """Pieces follow one another without a gap, and only the last sequence is shorter."""
    by_sequence = {}
    for sequence, offset, length in sorted(pieces):
        assert offset == by_sequence.get(sequence, 0)
        by_sequence[sequence] = offset + length
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert all(size == SEQUENCE for sequence, size in by_sequence.items() if sequence < len(by_sequence) - 1)


def test_registered_job_packs_every_id_once(spark, sf0001):
    rows = jobs.packed_documents(spark, sf0001).collect()
    check_sequences([(r["sequence_id"], r["offset"], r["length"]) for r in rows])
    pieces = {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    assert len(pieces) == len(docs)
    for doc in docs:
        ids, at = token_ids(doc["text"]), 0
        for r in sorted(pieces[doc["doc_id"]], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids) // 4
            assert r["ids_crc32"] == zlib.crc32(ids[4 * at:4 * (at + r["length"])])
            at += r["length"]
        assert at == len(ids) // 4


def test_odd_texts_are_packed_whole(spark):
    texts = ["", None, " ", "a  b", "x \n\n  y \t z ", "end<|endoftext|>start", "very long " * 30_000, "é" * 10_000, "a　 b", "twice", "twice"]
    docs = spark.createDataFrame([(min(k, 9), t, [None, "s", "t"][k % 3], "", 0) for k, t in enumerate(texts)], SHAPE)
    rows = packed(docs, jobs.byte_level_model()).collect()
    check_sequences([(r["sequence_id"], r["offset"], len(r["ids"]) // 4) for r in rows])
    found = Counter()
    for k in range(9):
        found[k, b"".join(r["ids"] for r in sorted(rows, key=lambda r: r["start"]) if r["doc_id"] == k)] += 1
    assert found == Counter((k, token_ids(t)) for k, t in enumerate(texts[:9]))
    assert sum(len(r["ids"]) for r in rows if r["doc_id"] == 9) == 2 * len(token_ids("twice"))


@pytest.mark.parametrize("weights", [None, {"large": 1.0, "small": 3.0, "tiny": 0.0001}])
def test_every_sequence_holds_the_mix(spark, weights):
    rows = [(k, "some words of a text " * 40, "large", "", 0) for k in range(300)]
    rows += [(k, "other words " * 15, "small", "", 0) for k in range(300)] + [(0, "few words", "tiny", "", 0)]
    pieces = packed(spark.createDataFrame(rows, SHAPE).repartition(5), jobs.byte_level_model(), weights=weights).toPandas()
    pieces["length"] = pieces["ids"].map(len) // 4
    held = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    total = held.sum()
    share = total / total.sum() if weights is None else held.columns.map(weights).to_series(index=held.columns) / sum(weights.values())
    # Until the first queue ends, deficits carried on keep each source within a few blocks of its share.
    upto = int(min(total / share / SEQUENCE)) - 1
    sent = held.iloc[:upto].cumsum()
    want = np.outer(np.arange(1, upto + 1) * SEQUENCE, share)
    assert upto > 10 and np.abs(sent.to_numpy() - want).max() <= 4 * BLOCK


def test_no_documents_no_sequences(spark):
    assert packed(spark.createDataFrame([], SHAPE), jobs.byte_level_model()).count() == 0


def test_a_source_without_weight_is_refused(spark):
    with pytest.raises(ValueError):
        packed(spark.createDataFrame([(1, "a", "s", "", 0)], SHAPE), jobs.byte_level_model(), weights={"t": 1.0})


def test_new_words_are_encoded_many_in_a_row():
    class Counted:
        """A tokenizer that counts the texts it is given."""
        given = 0

        def encode_batch_fast(self, texts, **options):
            self.given += len(texts)
            return tokenizer().encode_batch_fast(texts, **options)

    encoder = TextEncoder(jobs.byte_level_model(), 0)
    encoder.tokenizer = Counted()
    texts = [" ".join(f"w{k}é\nx{k * k}<|endoftext|>" for k in range(n, n + 3000)) + end for n, end in ((0, ""), (2000, " "), (9000, "  a \n b"))]
    found = {}
    for rows, ids, begins in encoder.encode(pa.array(texts)):
        found |= {row: ids[low:high].astype("<u4").tobytes() for row, low, high in zip(rows.tolist(), begins[:-1], begins[1:])}
    assert found == {row: token_ids(text) for row, text in enumerate(texts)}
    assert encoder.tokenizer.given < 50
