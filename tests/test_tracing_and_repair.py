"""Traced funds and statements against plain Python; held deliveries and repaired days against the rows they came from."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.operators.dedupe import dedupe_reloads
from tallyline.operators.normalize import normalize_all, split_valid
from tallyline.operators.tracing import trace_funds
from tallyline.plans import jobs, repair
from tallyline.plans.ingest import IngestPaths
from tallyline.session import fresh_workspace

DAY = dt.datetime(2025, 1, 1)
TRANSFER = ("event_id string, source_system string, source_event_id string, customer_id string, counterparty_id string, "
            "event_timestamp timestamp, status string, payment_type string, loaded_at timestamp")


def _chains(transfers, suspects, within):
    """Every transfer that ends a chain, with the fewest transfers of such a chain."""
    ends = {t: 1 for t in transfers if t[0] in suspects}
    new = set(ends)
    while new:
        new = {t for t in transfers if t not in ends and any(f[1] == t[0] and f[2] < t[2] <= f[2] + within for f in new)}
        ends |= {t: max(ends.values()) + 1 for t in new}
    found = defaultdict(list)
    for (_, receiver, at), hops in ends.items():
        if receiver not in suspects:
            found[receiver].append((at, hops))
    return {c: (min(at for at, _ in rows), min(hops for _, hops in rows)) for c, rows in found.items()}


def test_traced_funds_match_brute_force(spark):
    """One account deals in a third of all transfers, and many transfers are exactly as far apart as the limit."""
    rng = random.Random(5)
    people = [f"c{i}" for i in range(60)]
    transfers = [(rng.choice(people) if rng.random() > 0.2 else "hub", rng.choice(people) if rng.random() > 0.2 else "hub",
                  DAY + dt.timedelta(hours=12 * rng.randrange(120))) for _ in range(700)]
    rows = [(f"e{i}", "transfers", f"s{i}", a, b, at, "completed", "transfer", DAY) for i, (a, b, at) in enumerate(transfers)]
    rows += [("x1", "transfers", "x1", "c0", "never", DAY, "failed", "transfer", DAY), ("x2", "cards", "x2", "c0", "never", DAY, "completed", "card", DAY),
             ("x3", "transfers", "x3", "c0", "", DAY, "completed", "transfer", DAY), ("x4", "transfers", "x4", None, "c1", DAY, "completed", "transfer", DAY)]
    events = spark.createDataFrame(rows, TRANSFER)
    for suspects, days in ((["c0"], 1), (["c0", "c7", "unknown"], 2)):
        within = dt.timedelta(days=days)
        got = trace_funds(events, suspects, fresh_workspace(spark, "trace-test"), within).collect()
        want = _chains(set(transfers), suspects, within)
        assert len(want) > 5 and {r["customer_id"]: (r["reached_at"], r["hops"]) for r in got} == want
    assert trace_funds(events, ["unknown"], fresh_workspace(spark, "trace-test"), within).count() == 0


def test_statements_carry_balances(spark, odd):
    months = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    for r in dedupe_reloads(jobs.events(spark, odd)).where("status = 'completed'").collect():
        month = r["event_timestamp"].date().replace(day=1)
        sides = [(r["customer_id"], 0)] + ([(r["counterparty_id"], 2)] if r["payment_type"] == "transfer" else [])
        for customer, at in sides:
            if customer:
                months[customer, r["currency"], month][at] += 1
                months[customer, r["currency"], month][at + 1] += r["amount"] or 0
    want, balance = {}, defaultdict(Decimal)
    for key in sorted(months, key=lambda k: (k[2], k[0], str(k[1]))):
        outs, paid, ins, got = months[key]
        before = balance[key[:2]]
        balance[key[:2]] += got - paid
        want[key] = (before, outs, paid, ins, got, balance[key[:2]])
    rows = jobs.customer_statements(spark, odd).collect()
    assert len(rows) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in rows} == want


def test_held_deliveries_are_kept_whole(spark, odd):
    judged = normalize_all(jobs.feeds(spark, odd), keep_record=True)
    counts, bad = Counter(), Counter()
    for r in judged.select("source_system", "file_name", F.size("error_codes").alias("codes")).collect():
        counts[r[0], r[1]] += 1
        bad[r[0], r[1]] += r["codes"] > 0
    path = fresh_workspace(spark, "gate-test")
    paths = IngestPaths.under(path, "gate_test")
    for _ in range(2):
        got = repair.gated_ingest(spark, judged, paths, f"{path}/quarantine", "0.2").collect()
        want = {key: (n, bad[key], 5 * bad[key] <= n, n - bad[key] if 5 * bad[key] <= n else 0) for key, n in counts.items()}
        assert {(r["source_system"], r["file_name"]): tuple(r)[2:] for r in got} == want
        held = spark.read.parquet(f"{path}/quarantine")
        assert spark.table("gate_test").count() == sum(r["loaded_rows"] for r in got)
        assert held.count() == sum(r["total_rows"] for r in got if not r["accepted"])
        assert spark.read.json(paths.dead_letters).count() == sum(r["rejected_rows"] for r in got if r["accepted"])
        assert all(json.loads(r["record"])["file_name"] == r["file_name"] for r in held.collect())
    repair.gated_ingest(spark, judged, paths, f"{path}/quarantine", "1")
    assert spark.table("gate_test").count() == split_valid(judged).count()


def test_backfill_replaces_only_days_with_fresh_rows(spark, sf0001):
    first, last = dt.date(2025, 2, 10), dt.date(2025, 2, 12)
    fresh = split_valid(jobs.judged_feeds(spark, sf0001)).where(F.to_date("event_timestamp") != F.lit(dt.date(2025, 2, 11)))
    stored = jobs.events(spark, sf0001).select(*fresh.columns)
    path = f"{fresh_workspace(spark, 'backfill-test')}/warehouse"
    jobs.W.export_by_date(stored, path)

    def ids(df, inside):
        days = df.where(F.to_date("event_timestamp").isin(dt.date(2025, 2, 10), dt.date(2025, 2, 12)) == inside)
        return sorted(r[0] for r in days.select("event_id").collect())

    for _ in range(2):
        repaired = repair.backfill_days(spark, fresh, path, first, last)
        assert ids(repaired, True) == ids(fresh, True) != []
        assert ids(repaired, False) == ids(stored, False)
