"""Corpus jobs over whole small tables against plain Python that states what each returns."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import tempfile
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tallyline.llm import jobs, quality_rules, vector_join, warc
from tallyline.session import fresh_workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tables(spark):
    """Documents and pages made up for these tests, with repeated, empty, null and long texts and made-up credentials."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["#", "$%", "é▁漢", "don't", "-"]
    texts = [None, "", " \n\t", "one", "a b c " * 40, "x y \r\n z", " ".join(f"long{i}" for i in range(40_000))]
    for size in (5, 49, 50, 80, 200, 900):
        for _ in range(6):
            lines = [" ".join(rng.choices(words, k=7)) for _ in range(size // 7 + 1)]
            texts.append("\n".join(lines + lines[:rng.randrange(3)] + [""] * rng.randrange(3)))
    secrets = ["API_KEY = 'abc123def'", "password:ab", "Token: x=1234567", "AKIA" + "Z9" * 10, "AKIA" + "Q" * 15, "0af3" * 7, "ab" * 11,
               "secret=" + "0af3" * 7, "passwd = \"AKIA" + "B7" * 9 + "\""]
    texts += [f"é {a} middle {b}, {a}" for a in secrets for b in secrets]
    docs = [(i, t, rng.choice([None, "a", "b", "c", "é"]) if i % 2 else "hot") for i, t in enumerate(texts)]
    payloads = [None, "", "x", "é<p>", "x" * 5000]
    pages = [(i, f"http://e{i}/", rng.choice(payloads)) for i in range(200)] + [(1000, None, "only here")]
    folder = tempfile.mkdtemp(prefix="corpus-tables-")
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder, docs, pages


def test_archived_pages(spark, tables):
    folder, _, pages = tables
    last = {}
    for page, _, html in pages:
        last[html or ""] = max(page, last.get(html or "", page))
    want = {}
    for page, _, html in pages:
        data, first = (html or "").encode(), last[html or ""]
        want[page] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                      "response" if first == page else "revisit", None if first == page else first)
    got = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
           for r in jobs.archived_pages(spark, folder).collect()}
    assert got == want


def test_rule_measures(spark, tables):
    folder, docs, _ = tables
    want = {}
    for doc, text, _ in docs:
        text = text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        want[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                     len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    rows = jobs.quality_rule_verdicts(spark, folder).collect()
    assert {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
            for r in rows} == want
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_order_of_rules_never_changes_a_verdict(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    one, other = ({r["document"]["doc_id"]: r["kept"] for r in quality_rules.judged(docs, rules=rules).collect()}
                  for rules in (quality_rules.RULES, quality_rules.RULES[::-1]))
    assert one == other


def test_base_secrets(spark, tables):
    folder, docs, _ = tables
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    want = {}
    for doc, text, _ in docs:
        text, spans = text or "", []
        spans += [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = Counter(s[2] for s in spans)
        line = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        want[doc] = (kinds["assign"], kinds["access"], kinds["hex"], hashlib.sha256(line.encode()).hexdigest())
    got = {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) for r in jobs.document_secrets(spark, folder).collect()}
    assert got == want


def test_source_targets(spark, tables):
    """Targets are found by sharing the excess again and again until no source is above its limit."""
    folder, docs, _ = tables
    sizes = defaultdict(int)
    for _, text, source in docs:
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    targets, left, free = {}, Fraction(sum(sizes.values())), set(order)
    while True:
        share = left / sum(weights[s] for s in free)
        full = {s for s in free if share * weights[s] > 3 * sizes[s]}
        if not full:
            break
        targets |= {s: Fraction(3 * sizes[s]) for s in full}
        left, free = left - sum(3 * sizes[s] for s in full), free - full
    targets |= {s: share * weights[s] for s in free}
    source_of, taken = {d: s for d, _, s in docs}, defaultdict(int)
    largest = max(len(WORD.findall(t or "")) for _, t, _ in docs)
    for r in jobs.source_mix(spark, folder).collect():
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(float(targets[source]))
        assert r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= largest for s in order)


def test_pages_that_share_an_id_keep_their_payloads(spark):
    pages = spark.createDataFrame([(1, "u", "x"), (1, "u", "other"), (9, "u", "x"), (9, "u", "x")], "page_id long, url string, html string")
    folder = fresh_workspace(spark, "warc-repeated-ids")
    rows = warc.read_archives(spark, warc.write_archives(pages, folder), folder).collect()
    assert sorted((r["page"], r["record_type"], r["refers_to"] or "", r["payload"] or "") for r in rows) == [
        ("1", "response", "", "other"), ("1", "revisit", "9", ""), ("9", "response", "", "x"), ("9", "response", "", "x")]


def test_many_equal_vectors(spark):
    """Half of 20,000 vectors are equal: compared pair by pair they would have 50 million links in every shared bucket."""
    rng = np.random.default_rng(6)
    hot = rng.normal(size=16)
    near = hot + rng.normal(0, 0.01, 16)
    vectors = [hot] * 10_000 + [near] * 3 + list(rng.normal(size=(9_997, 16)))
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(i, v.tolist(), 1) for i, v in zip(ids, vectors)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_join.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    others = np.flatnonzero(unit[10_003:] @ unit[0] >= 0.98)
    assert len(others) == 0 and len(got) == len(vectors)
    first = min(ids[:10_003])
    assert {got[i] for i in ids[:10_003]} == {(10_002, first)}
