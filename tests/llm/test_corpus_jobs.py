"""Corpus operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tallyline.llm import (curriculum, jobs, piece_sampling, quality_model, quality_rules, secrets, set_join, token_counts,
                           url_filter, vector_join, warc)
from tallyline.llm.components import connected_components
from tallyline.llm.url_filter import UrlRule
from tallyline.session import fresh_workspace

DOCS = "doc_id long, text string, source string"
ODD_TEXTS = [None, "", " \n\t ", "one", "  two  words ", "é▁漢字 \r\n x", "a" * 2000, "\x00 b", "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Texts made up for these tests; a column has a name that the operators use themselves."""
    rows = [(i, text, None if i % 3 else f"s{i % 2}") for i, text in enumerate(ODD_TEXTS)] + [(3, "one", "s1")]
    return spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("mine"))


def test_components_match_union_find(spark):
    random.seed(1)
    edges = [(random.randrange(200), random.randrange(200)) for _ in range(120)] + [(500, 500 + i) for i in range(1, 90)]
    parent = {x: x for e in edges for x in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), fresh_workspace(spark, "cc"))
    linked = {x for a, b in edges if a != b for x in (a, b)}
    assert {r["node"]: r["component_id"] for r in got.collect()} == {x: root(x) for x in linked}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_texts_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = [None, "", "A b", "a B"]
    for size in (4, 9, 12, 30, 60, 200):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        for _ in range(30):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(size)] = f"x{rng.randrange(50)}"
            texts.append(" ".join(copy))

    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets, first = [grams(t) for t in texts], list(range(len(texts)))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and
             100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while True:
        before = list(first)
        for i, j in links:
            first[i] = first[j] = min(first[i], first[j])
        if before == first:
            break
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in set_join.similar_texts(docs, width=width, percent=percent).collect()}
    assert got == {i: (len(sets[i]), first[i]) for i in range(len(sets))}


def test_pairs_of_linked_sets_pass_the_digests(spark):
    rng = np.random.default_rng(3)
    rows, linked, far = [], [], []
    for pair, (size, extra) in enumerate([(60, 6), (64, 7), (64, 0), (500, 50), (512, 56), (513, 9), (1000, 111), (5, 0)]):
        small = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        large = np.concatenate([small, rng.integers(0, 1 << 63, extra, dtype=np.uint64)])
        other = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for k, members in enumerate((small, large, other)):
            rows.append((3 * pair + k, len(members), set_join.parities(members).view(np.int64).tolist()))
        linked.append((3 * pair, 3 * pair + 1))
        far.append((3 * pair, 3 * pair + 2))
    profiles = spark.createDataFrame(rows, "id long, size long, parities array<long>")
    kept = set_join.likely_linked(spark.createDataFrame(linked + far, "a long, b long"), profiles, 90)
    assert sorted(map(tuple, kept.collect())) == linked


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, np.repeat(base[:5], 30, 0) + rng.normal(0, 0.02, (150, 16))])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None] + rows[0][1][1:], 0),
           (905, [], 0), (906, [1.0, 2.0], 0), (907, [2.0, 4.0], 0)]
    got = {r["vec_id"]: r for r in vector_join.similar_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(190)[:, None] % 2 == np.arange(190) % 2) & ~np.eye(190, dtype=bool)
    assert {i: got[i]["n_links"] for i in range(190)} == dict(enumerate(linked.sum(1)))
    assert [got[i]["n_links"] for i in range(900, 908)] == [0, 0, 0, 0, 0, 0, 1, 1]
    assert got[907]["component_id"] == 906 and not got[907]["kept"] and got[900]["kept"]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(1, "http://a/", "x"), (2, None, "x"), (3, "http://b/\r\n", None), (4, "u", ""), (5, "é", "é<p>\r\n\r\n")],
                                  "page_id long, url string, html string").withColumn("id", F.lit(0))
    written = []
    for run in range(2):
        folder = fresh_workspace(spark, "warc-test")
        manifest = warc.write_archives(pages, folder, file_bytes=300)
        written.append({r["name"]: r["bytes"] for r in manifest.collect()})
        records = {r["page"]: r for r in warc.read_archives(spark, manifest, folder).collect()}
    assert written[0] == written[1] and len(written[0]) > 1
    assert [records[p]["record_type"] for p in "12345"] == ["revisit", "response", "revisit", "response", "response"]
    assert records["1"]["refers_to"] == "2" and records["1"]["payload_digest"] == records["2"]["payload_digest"]
    assert records["5"]["payload"] == "é<p>\r\n\r\n" and records["1"]["payload_bytes"] == 1


def test_rules_measure_repeats_and_judge_odd_texts(spark, odd_docs):
    good = " ".join(f"word{i}" for i in range(60))
    docs = odd_docs.union(spark.createDataFrame([(50, good, "s", "m"), (51, "a b c " * 30, "s", "m"), (52, good + " word0 word1 word2", "s", "m")],
                                                odd_docs.schema))
    got = {r["document"]["doc_id"]: r for r in quality_rules.judged(docs).collect()}
    assert (got[50]["n_repeat_words"], got[51]["n_repeat_words"], got[52]["n_repeat_words"]) == (0, 90, 6)
    assert [i for i, r in got.items() if r["kept"]] == [50, 52]
    assert quality_rules.good_texts(docs).columns == docs.columns


def test_token_counts_equal_the_library(spark, odd_docs):
    model = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model())
    got = token_counts.token_counts(odd_docs, jobs.piece_model()).collect()
    want = {i: len(model.encode(text or "")) for i, text in enumerate(ODD_TEXTS)}
    assert {r["doc_id"]: r["n_tokens"] for r in got} == want and len(got) == len(ODD_TEXTS) + 1


def test_sampled_pieces_decode_to_the_text_and_repeat(spark, odd_docs):
    first, again, other = (piece_sampling.sampled_pieces(odd_docs, jobs.piece_model(), seed=s, sharpness=0.3) for s in (0, 0, 1))
    texts = {r["doc_id"]: r["text"] for r in piece_sampling.decoded_texts(first, jobs.piece_model()).collect()}
    assert texts == {i: text or "" for i, text in enumerate(ODD_TEXTS)}
    assert sorted(first.collect()) == sorted(again.collect()) != sorted(other.collect())


def test_sampled_pieces_follow_the_lattice():
    """The share of each segmentation of a short word equals its weight among all of them."""
    sampler = piece_sampling.PieceSampler(jobs.piece_model(), 0.5)
    pieces, begins = sampler.encode(pa.array(["the"] * 20000), np.arange(20000).astype(np.uint64))
    drawn = [tuple(pieces[a:b].tolist()) for a, b in zip(begins[:-1], begins[1:])]
    kinds = sorted(set(drawn))
    weights = np.exp([sampler.weights[list(k)].sum() for k in kinds])
    assert len(kinds) > 3
    assert np.abs(np.array([drawn.count(k) for k in kinds]) / 20000 - weights / weights.sum()).max() < 0.02


def test_secrets_are_found_and_masked(spark):
    """The credentials are made up for this test."""
    key = "AKIA" + "Q7" * 8
    texts = [None, "", 'set API_KEY = "abc123def" now', f"{key} and {'0a' * 12}", "password: ab", "x Zk3vQ9xW2LmP7rT4bN8yJ6 y", "plain words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit(1))
    kinds = {r["document"]["doc_id"]: [s["kind"] for s in r["spans"]] for r in secrets.secret_spans(docs).collect()}
    assert kinds == {0: [], 1: [], 2: ["assign"], 3: ["access", "hex"], 4: [], 5: ["random"], 6: []}
    masked = {r["doc_id"]: r["text"] for r in secrets.redacted(docs).collect()}
    assert masked[2] == 'set API_KEY = "[SECRET]" now' and masked[3] == "[SECRET] and [SECRET]"
    assert masked[0] is None and masked[6] == texts[6]


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    rules = (UrlRule("bad.com", "/", "block"), UrlRule("good.com", "/", "allow"))
    link, jump = '<link rel="canonical" href="{}">', '<meta http-equiv=refresh content="0; url={}">'
    pages = [(1, "http://A.bad.com/x", ""), (2, "http://b.net/1", link.format("http://bad.com/z")), (3, "http://c.net/2", jump.format("http://b.net/1#top")),
             (4, "http://d.net/", link.format("http://bad.com/q")), (5, "http://good.com/5", link.format("http://d.net/")), (6, None, None), (7, "no url", "")]
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filter.judged_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got == {1: ("a.bad.com", "bad.com/", "block"), 2: ("b.net", None, "block"), 3: ("c.net", None, "block"), 4: ("d.net", None, "allow"),
                   5: ("good.com", "good.com/", "allow"), 6: ("", None, "allow"), 7: ("", None, "allow")}


def test_mix_meets_its_targets(spark, odd_docs):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 40), [None, "a", "b", "c"][min(3, i % 9)]) for i in range(3000)]
    plan = curriculum.curriculum(spark.createDataFrame(rows, DOCS), ["doc_id", "source"]).collect()
    for source in (None, "a", "b", "c"):
        mine = [r for r in plan if r["document"]["source"] == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 20
        assert all(r["taken"] == len(r["positions"]) * r["size"] <= 3 * r["size"] for r in mine)
    assert sum(r["size"] for r in plan) == round(sum({r["document"]["source"]: r["target"] for r in plan}.values()))
    assert curriculum.curriculum(odd_docs, odd_docs.columns).count() == odd_docs.count()


def test_held_out_quality_is_predicted(spark, sf001):
    got = jobs.quality_scores(spark, sf001).where("held_out").join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id")
    assert got.where("predicted = quality").count() >= 0.95 * got.count()


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert set_join.similar_texts(none).count() == 0
    assert quality_rules.judged(none).count() == 0
    assert curriculum.curriculum(none, ["doc_id"]).count() == 0
    assert secrets.secret_spans(none).count() == 0
    assert vector_join.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    model = quality_model.fitted(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_model.scored(odd_docs, model).count() == odd_docs.count()
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = fresh_workspace(spark, "warc-empty")
    assert warc.read_archives(spark, warc.write_archives(pages, folder), folder).count() == 0
    assert url_filter.judged_urls(pages).count() == 0
