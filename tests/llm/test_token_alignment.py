"""Aligned tokens against an alignment of each whole text by itself."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from tallyline.llm import jobs, token_alignment
from tallyline.llm.token_alignment import byte_level_letters, link_slices, linked_tokens

TEXTS = ["a  b", "  lead", "trail ", "trail  ", " ", " \n x", "x\n  y\n\n z", "é世𠮷 𠮷𠮷a", "a　 b 　c", "▁x y", "<|endoftext|> hi <s>", "\t\ta",
         "", None, "a" * 3000, "x\x00y", "\r\n", "it's  we'll 12 345", "a b", "ﬁ ½ ①", "👨‍👩‍👧 family", " \x1c b", "a\x1c  b", "﻿abc", "é",
         "long text, " * 20_000, "twice", "twice"]


def brute_force(texts):
    a_model, b_model = Tokenizer.from_file(jobs.byte_level_model()), sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model())
    a_model.encode_special_tokens = True
    letters = byte_level_letters()
    b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in enumerate(map(b_model.id_to_piece, range(b_model.get_piece_size())))]
    found, counts = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False) if text else None
        b, data = b_model.encode(text or ""), (" " + (text or "")).encode()
        if not text or b"".join(b_bytes[i] for i in b) != data:
            found.append(None)
            continue
        ends = []
        for ids, sizes in ((a.ids, [len([letters[c] for c in t]) for t in a.tokens]), (b, [len(b_bytes[i]) for i in b])):
            at, places = 0, {}
            for place, size in enumerate(sizes):
                at += size
                places[at] = place
            ends.append((ids, places))
        (a_ids, _), groups, links, a_from, b_from = ends[0], [], [], 0, 0
        for at in sorted(ends[0][1].keys() & ends[1][1].keys()):
            a_to, b_to = ends[0][1][at] + 1, ends[1][1][at] + 1
            groups.append(",".join(map(str, a_ids[a_from:a_to])) + "|" + ",".join(map(str, b[b_from:b_to])))
            links.append((a_ids[a_to - 1], b[b_to - 1]))
            a_from, b_from = a_to, b_to
        counts.update(links)
        found.append((len(a_ids), len(b), groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(0, 0, 0, "", 0, 0, 0) if f is None else
            (f[0], f[1], len(f[2]), hashlib.sha256(";".join(f[2]).encode()).hexdigest(), len(f[3]),
             sum(counts[pair] == best[pair[1]] for pair in f[3]), sum(counts[pair] for pair in f[3])) for f in found]


def rows_of(df):
    return sorted(tuple(r) for r in df.select("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum").collect())


def test_registered_job_agrees_with_whole_texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    want = brute_force([d["text"] for d in docs])
    assert rows_of(jobs.aligned_documents(spark, sf0001)) == sorted((d["doc_id"], *w) for d, w in zip(docs, want))


def test_odd_texts(spark):
    rows = [(min(k, len(TEXTS) - 2), text, "", 0) for k, text in enumerate(TEXTS)]  # the last id comes twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, id int")
    found = rows_of(linked_tokens(docs, jobs.byte_level_model(), jobs.piece_model()))
    assert found == sorted((row[0], *w) for row, w in zip(rows, brute_force(TEXTS)))
    assert found[TEXTS.index("▁x y")][1:] == (0, 0, 0, "", 0, 0, 0)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert linked_tokens(docs, jobs.byte_level_model(), jobs.piece_model()).count() == 0


def test_links_are_weighed_a_bounded_number_at_once(monkeypatch):
    monkeypatch.setattr(token_alignment, "LINKS", 10)
    rows = pa.RecordBatch.from_pydict({"links": [[1] * n for n in (0, 4, 6, 0, 25, 3, 8, 1)]})
    parts = list(link_slices(rows))
    assert [part.column("links").value_lengths().to_pylist() for part in parts] == [[0, 4, 6, 0], [25], [3], [8, 1]]


def test_room_for_split_texts_is_handed_back(monkeypatch):
    handed_back = []

    class Pool:
        def release_unused(self):
            handed_back.append(1)

    tokens = token_alignment.aligner(jobs.byte_level_model(), jobs.piece_model())
    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    for _ in range(3):
        assert len(list(tokens.align(pa.array(["some text", "other  text"])))) == 2
    assert len(handed_back) == 3
    token_alignment.release_aligners()
    assert len(handed_back) == 4
