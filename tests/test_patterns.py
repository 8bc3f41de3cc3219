"""Patterns in time against brute force over made-up payments, in which one customer takes part in a third of all rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyline import schema as S
from tallyline.operators import patterns
from tallyline.operators.reports import product_adoption_paths

START = dt.datetime(2025, 1, 1, 23, 0)
HUB = "hub"


def event(k, customer, other, at, *, status="completed", amount="10.00", currency="SAR", kind="transfer", load=0, source_id=None):
    system = {"transfer": "transfers", "card_transaction": "cards", "bill_payment": "bill_payments"}[kind]
    name = other if kind == "card_transaction" else None
    return (f"e{k:05d}-{load}", system, source_id or f"s{k}", customer, None if name else other, name, Decimal(amount), currency, at, status, kind,
            None, {}, 2, str(load), START + dt.timedelta(days=90 + load))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    people = [f"c{i}" for i in range(6)] + [""]
    found = []
    for k in range(900):
        pair = [HUB if rng.random() < 0.35 else rng.choice(people) for _ in range(2)]
        at = START + dt.timedelta(minutes=5 * rng.randrange(4000), seconds=rng.choice([0, 0, 1]))
        found.append(event(k, *pair, at, status=rng.choice(["completed", "completed", "failed", "pending"]), currency=rng.choice(["SAR", "USD"]),
                           amount=rng.choice(["10.00", "10.00", "25.50", "0.00"]), kind=rng.choice(["transfer", "transfer", "card_transaction"])))
    # Exactly at and just after each limit, and a reloaded copy that must not count.
    for k, seconds in enumerate([0, 600, 1200, 1800, 2401, 3600, 3601, 86400, 86401, 604800]):
        found.append(event(1000 + k, "edge", "shop", START + dt.timedelta(days=20, seconds=seconds), kind="card_transaction",
                           status="failed" if k in (0, 7) else "completed"))
    for k, late in enumerate([86400, 86401]):
        found += [event(2000 + 2 * k + n, f"edge{k}", "shop", START + dt.timedelta(days=40, seconds=late * n), kind="card_transaction",
                        status=("failed", "completed")[n]) for n in (0, 1)]
    return found + [(r[0] + "x", *r[1:14], "1", r[15] + dt.timedelta(days=1)) for r in found[:200]]


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame(rows, S.WAREHOUSE_SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def payments(rows):
    kept = [dict(zip(S.WAREHOUSE_COLUMNS, r)) for r in rows if r[14] == "0"]
    for p in kept:
        p["counterparty"] = p["counterparty_id"] if p["counterparty_name"] is None else p["counterparty_name"]
    return kept


def result(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(("minutes", "least"), [(60, 5), (17, 2), (3000, 20)])
def test_bursts(events, payments, minutes, least):
    times, span = defaultdict(list), dt.timedelta(minutes=minutes)
    for p in payments:
        times[p["customer_id"]].append(p["event_timestamp"])
    want = []
    for customer, at in times.items():
        sizes = [(sum(t - span < u <= t for u in at), t) for t in at]
        if (peak := max(size for size, _ in sizes)) >= least:
            want.append((customer, sum(size >= least for size, _ in sizes), peak, min(t for size, t in sizes if size == peak)))
    assert want and result(patterns.customer_payment_bursts(events, span, least)) == sorted(want)


def test_double_charges_form_series(events, payments):
    groups, gap = defaultdict(list), dt.timedelta(minutes=10)
    for p in payments:
        if p["status"] == "completed" and p["amount"] > 0:
            groups[tuple(p[c] for c in ("source_system", "customer_id", "counterparty", "currency", "amount"))].append((p["event_timestamp"], p["source_event_id"]))
    want = []
    for key, found in groups.items():
        series = []
        for at, source_id in sorted(found):
            if series and at - series[-1][-1][0] <= gap:
                series[-1].append((at, source_id))
            else:
                series.append([(at, source_id)])
        want += [(*key, s[0][0], s[-1][0], len(s), sorted(i for _, i in s), float(key[4] * (len(s) - 1))) for s in series if len(s) > 1]
    assert any(row[7] > 2 for row in want)
    assert result(patterns.double_charge_candidates(events, gap)) == sorted(want)


def test_recovered_failures(events, payments):
    limit = dt.timedelta(hours=24)
    same = ("customer_id", "payment_type", "counterparty", "currency")
    successes = defaultdict(list)
    for p in payments:
        if p["status"] == "completed":
            successes[tuple(p[c] for c in same)].append(p["event_timestamp"])
    totals = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for p in payments:
        if p["status"] == "failed":
            again = any(dt.timedelta(0) < t - p["event_timestamp"] <= limit for t in successes[tuple(p[c] for c in same)])
            total = totals[p["payment_type"], p["currency"]]
            total[0], total[1], total[2] = total[0] + 1, total[1] + again, total[2] + p["amount"]
            total[3] += 0 if again else p["amount"]
    want = [(*key, n, again, float((Decimal(again * 100) / n).quantize(Decimal("0.01"), ROUND_HALF_UP)), float(failed), float(lost))
            for key, (n, again, failed, lost) in totals.items()]
    assert result(patterns.failed_payment_recovery(events, limit)) == sorted(want)


@pytest.mark.parametrize("hours", [24, 72])
def test_rings_through_a_hub(events, payments, hours):
    limit, sent = dt.timedelta(hours=hours), defaultdict(list)
    for p in payments:
        if p["payment_type"] == "transfer" and p["status"] == "completed" and p["customer_id"] and p["counterparty_id"]:
            sent[p["customer_id"], p["currency"]].append((p["event_timestamp"], p["counterparty_id"]))
    found = defaultdict(list)
    for (a, currency), firsts in list(sent.items()):
        for t1, b in firsts:
            for t2, c in sent.get((b, currency), ()):
                if t2 > t1 and len({a, b, c}) == 3:
                    found[a, b, c, currency] += [(t1, t3) for t3, d in sent.get((c, currency), ()) if d == a and t2 < t3 <= t1 + limit]
    want = [(*key, len(rings), min(t for t, _ in rings), max(t for _, t in rings)) for key, rings in found.items() if rings]
    assert any(HUB in row[:3] for row in want) and max(row[4] for row in want) > 2
    assert result(patterns.transfer_rings(events, limit)) == sorted(want)


def test_odd_days_are_judged_exactly(spark):
    counts = [0, 2] * 14 + [4, 5, 0, 0]  # the mean is 1 and the deviation 1: 4 is no anomaly, as it lies at the limit
    counts[0] = 2
    counts[1] = 0
    rows = [event(100 * day + k, "a", "b", START + dt.timedelta(days=day)) for day, n in enumerate(counts) for k in range(n)]
    rows.append(event(9999, "a", "b", START + dt.timedelta(days=len(counts))))
    found = patterns.daily_volume_anomalies(spark.createDataFrame(rows, S.WAREHOUSE_SCHEMA)).orderBy("event_date").collect()
    assert [r["txn_count"] for r in found] == [4, 5, 0, 0, 1]
    assert [r["is_anomaly"] for r in found[:2]] == [False, True]
    counts.append(1)
    for r, day in zip(found, range(28, 33)):
        before = counts[day - 28:day]
        assert r["baseline_mean"] == pytest.approx(statistics.mean(before)) and r["baseline_stddev"] == pytest.approx(statistics.pstdev(before))


def test_adoption_paths(events, payments):
    first = defaultdict(dict)
    for p in payments:
        if p["status"] == "completed":
            known = first[p["customer_id"]]
            known[p["payment_type"]] = min(known.get(p["payment_type"], p["event_timestamp"]), p["event_timestamp"])
    paths, waits = Counter(), defaultdict(list)
    for known in first.values():
        steps = sorted((at, kind) for kind, at in known.items())
        path = " > ".join(kind for _, kind in steps)
        paths[path] += 1
        if len(steps) > 1:
            waits[path].append((steps[1][0] - steps[0][0]).total_seconds() / 86400)
    for row in product_adoption_paths(events).collect():
        assert row["customers"] == paths.pop(row["path"])
        assert row["avg_days_to_second"] == (pytest.approx(statistics.mean(waits[row["path"]])) if row["path"] in waits else None)
    assert not paths


def test_no_payments(spark):
    none = spark.createDataFrame([], S.WAREHOUSE_SCHEMA)
    for find in (patterns.customer_payment_bursts, patterns.double_charge_candidates, patterns.failed_payment_recovery,
                 patterns.daily_volume_anomalies, patterns.transfer_rings, product_adoption_paths):
        assert find(none).count() == 0
