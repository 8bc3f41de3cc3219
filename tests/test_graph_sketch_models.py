"""Transfer-network algorithms against brute force, sketches against exact answers, models on held-out data."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from tallyline.operators import graph as G
from tallyline.operators import sketches as K

SCHEMA = ("event_id string, source_system string, source_event_id string, customer_id string, "
          "counterparty_id string, counterparty_name string, amount decimal(18,4), currency string, "
          "event_timestamp timestamp, status string, payment_type string, payment_method string")


def _transfers(spark, pairs, status="completed"):
    rows = [(f"e{i}", "transfers", f"T{i}", a, b, None, Decimal("1.0000"), "SAR", dt.datetime(2025, 1, 1),
             status, "transfer", "internal") for i, (a, b) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMA)


def _components_brute(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if not a or not b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    out = {}
    for group in members.values():
        root = min(group)
        for x in group:
            out[x] = (root, len(group))
    return out


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    ids = [f"C{n:03d}" for n in range(60)] + ["c001", "C001 ", ""]
    pairs = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(70)] + [("C999", "C999"), ("X1", None)]
    events = _transfers(spark, pairs).unionByName(_transfers(spark, [("Z1", "Z2")], status="failed"))
    got = {r["customer_id"]: (r["component_id"], r["component_size"])
           for r in G.transfer_network_components(spark, events).collect()}
    assert got == _components_brute(pairs)
    assert "Z1" not in got


def test_components_on_warehouse_transfers(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/payment_events.parquet")
    pairs = [(r["src"], r["dst"]) for r in G.completed_transfer_pairs(events).collect()]
    got = {r["customer_id"]: (r["component_id"], r["component_size"])
           for r in G.transfer_network_components(spark, events).collect()}
    assert got == _components_brute(pairs)


def _pagerank_brute(pairs, damping=0.85, tol=1e-12):
    nodes = sorted({x for p in pairs for x in p})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    edges = sorted(set(pairs))
    out = defaultdict(list)
    for a, b in edges:
        out[index[a]].append(index[b])
    rank = np.full(n, 1.0 / n)
    while True:
        new = np.zeros(n)
        dangling = 0.0
        for i in range(n):
            if out[i]:
                share = rank[i] / len(out[i])
                for j in out[i]:
                    new[j] += share
            else:
                dangling += rank[i]
        new = (1 - damping) / n + damping * (new + dangling / n)
        delta = np.max(np.abs(new - rank))
        rank = new
        if delta <= tol:
            return {nodes[i]: rank[i] for i in range(n)}


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(11)
    ids = [f"C{n:02d}" for n in range(25)]
    pairs = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(60)] + [("C00", "C00"), ("C01", "SINK")]
    got = {r["customer_id"]: r["rank"] for r in G.transfer_pagerank(spark, _transfers(spark, pairs)).collect()}
    want = _pagerank_brute(pairs)
    assert set(got) == set(want)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for k in want:
        assert math.isclose(got[k], want[k], abs_tol=1e-10), k


def test_pagerank_follows_money_only_as_far_as_it_goes(spark):
    pairs = [("A", "B"), ("A", "C"), ("B", "D"), ("C", "D"), ("D", "E"), ("F", "E"), ("F", "B")]
    got = {r["customer_id"]: r["rank"] for r in G.transfer_pagerank(spark, _transfers(spark, pairs), max_iter=5).collect()}
    want = _pagerank_brute(pairs)
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], abs_tol=1e-10) for k in want)


def test_pagerank_spreads_the_edges_of_a_hub(spark, monkeypatch):
    monkeypatch.setattr(G, "HUB", 3)
    pairs = [("HUB", f"C{n}") for n in range(12)] + [(f"C{n}", "HUB") for n in range(0, 12, 3)] + [("C1", "C2"), ("HUB", "HUB")]
    got = {r["customer_id"]: r["rank"] for r in G.transfer_pagerank(spark, _transfers(spark, pairs)).collect()}
    want = _pagerank_brute(pairs)
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], abs_tol=1e-10) for k in want)


def test_distinct_customers_within_five_percent(spark, sf001):
    events = spark.read.parquet(f"{sf001}/payment_events.parquet")
    exact = {(r[0], r[1]): r[2] for r in events.groupBy(F.to_date("event_timestamp"), "payment_type")
             .agg(F.count_distinct("customer_id")).collect()}
    got = {(r["event_date"], r["payment_type"]): r["approx_customers"]
           for r in K.approx_distinct_customers(events).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_one_percent_rank(spark, sf001):
    events = spark.read.parquet(f"{sf001}/payment_events.parquet")
    amounts = defaultdict(list)
    for r in events.select("currency", F.col("amount").cast("double").alias("a")).collect():
        amounts[r["currency"]].append(r["a"])
    rows = K.approx_amount_quantiles(events).collect()
    assert {r["currency"] for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r["currency"]])
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (r["currency"], q)


def test_heavy_hitters_are_complete(spark, sf001):
    events = spark.read.parquet(f"{sf001}/payment_events.parquet")
    rows = events.where(F.col("counterparty_name").isNotNull() | F.col("counterparty_id").isNotNull())
    n = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy(F.coalesce("counterparty_name", "counterparty_id")).count().collect()}
    got = {r["counterparty"]: r["approx_count"] for r in K.approx_top_counterparties(events).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def _synthetic_events(spark, n=4000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        method = rnd.choice(["debit", "credit", "prepaid"])
        amount = rnd.uniform(1, 1000)
        # Made-up signal for the test: prepaid cards fail far more often than the others.
        fail_p = 0.7 if method == "prepaid" else 0.05
        status = "failed" if rnd.random() < fail_p else "completed"
        rows.append((f"e{i}", "cards", f"T{i}", f"C{i % 300}", None, "M", Decimal(f"{amount:.2f}"), "SAR",
                     dt.datetime(2025, 1, 1) + dt.timedelta(minutes=37 * i), status, "card_transaction", method))
    return spark.createDataFrame(rows, SCHEMA)
