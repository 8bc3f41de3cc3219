"""Repeated words of very long texts."""

from __future__ import annotations

from tallyline.llm.quality_rules import measured


def test_distinct_words_never_count_as_repeated(spark):
    n = 300_000
    texts = [" ".join(f"w{k}" for k in range(n)), " ".join(f"w{k}" for k in range(n)) + " w5 w6 w7"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = measured(docs).select("document.doc_id", "n_words", "n_repeat_words").collect()
    assert sorted(tuple(r) for r in found) == [(0, n, 0), (1, n + 3, 6)]
