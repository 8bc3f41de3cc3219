"""Status periods, shared copies without identifiers, rules and feeds declared by the caller, and repeated replays."""

from __future__ import annotations

import csv
import datetime as dt
import os
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyline import schema as S
from tallyline.operators import contracts, status_history
from tallyline.operators.dedupe import latest_delivery
from tallyline.operators.normalize import normalize_cards, split_rejects
from tallyline.operators.privacy import pseudonymized
from tallyline.plans import jobs
from tallyline.plans.ingest import IngestPaths, ingest_declared_feed
from tallyline.plans.replay import replay_dead_letters
from tallyline.sources.feeds import MissingFeedColumns, declared_feed, read_declared_feed

DAY = dt.datetime(2025, 1, 1)


def test_periods_have_no_gaps_and_no_overlaps(spark):
    seen = [("a", "pending", 0), ("a", "pending", 1), ("a", "completed", 2), ("a", "failed", 2), ("a", "failed", 5), ("a", "pending", 6),
            ("b", "completed", 3), ("b", "completed", 3)]
    rows = [("cards", key, status, DAY + dt.timedelta(days=day)) for key, status, day in seen]
    history = status_history.status_periods(spark.createDataFrame(rows, "source_system string, source_event_id string, status string, seen_at timestamp"))
    found = sorted((r["source_event_id"], (r["valid_from"] - DAY).days, r["status"], r["valid_to"] and (r["valid_to"] - DAY).days, r["is_current"])
                   for r in history.collect())
    assert found == [("a", 0, "pending", 2, False), ("a", 2, "failed", 6, False), ("a", 6, "pending", None, True), ("b", 3, "completed", None, True)]
    as_of = status_history.status_as_of(history, DAY + dt.timedelta(days=2)).collect()
    assert [(r["source_event_id"], r["status"]) for r in as_of] == [("a", "failed")]


def test_history_of_all_feeds_matches_a_replay_of_observations(spark, odd):
    seen = defaultdict(dict)
    for r in status_history.observations(jobs.events(spark, odd), jobs.valid_deliveries(spark, odd)).collect():
        times = seen[r["source_system"], r["source_event_id"]]
        times[r["seen_at"]] = max(times.get(r["seen_at"], ""), r["status"])
    want = []
    for key, times in seen.items():
        changes = []
        for at in sorted(times):
            if not changes or changes[-1][1] != times[at]:
                changes.append((at, times[at]))
        ends = [at for at, _ in changes[1:]] + [None]
        want += [(*key, status, at, end, end is None) for (at, status), end in zip(changes, ends)]
    got = [tuple(r) for r in jobs.event_status_history(spark, odd).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_pending_payments_are_stuck_until_a_later_delivery(spark, odd):
    events, deliveries = jobs.events(spark, odd), jobs.valid_deliveries(spark, odd)
    review = dt.datetime(2025, 3, 20)
    states = {(r["source_system"], r["source_event_id"]): r for r in events.orderBy("loaded_at", F.desc("event_id")).collect()}
    states |= {(r["source_system"], r["source_event_id"]): r for r in latest_delivery(deliveries).collect()}
    want = {key: (review - r["event_timestamp"]).days for key, r in states.items()
            if r["status"] == "pending" and review - r["event_timestamp"] > dt.timedelta(days=3)}
    got = jobs.stuck_pending_payments(spark, odd, review).collect()
    assert len(got) == len(want) and {(r["source_system"], r["source_event_id"]): r["days_pending"] for r in got} == want


def test_shared_copy_links_customers_without_naming_them(spark, odd):
    events = jobs.events(spark, odd)
    ids = {r[0] for r in events.select("customer_id").union(events.where("payment_type = 'transfer'").select("counterparty_id")).distinct().collect()}
    token = {}
    rows = {r["event_id"]: r for r in events.collect()}
    for r in pseudonymized(events, "first").collect():
        before = rows[r["event_id"]]
        pairs = [(before["customer_id"], r["customer_id"])]
        if before["payment_type"] == "transfer":
            pairs.append((before["counterparty_id"], r["counterparty_id"]))
            assert r["counterparty_name"] is None
        else:
            assert (r["counterparty_id"], r["counterparty_name"]) == (before["counterparty_id"], before["counterparty_name"])
        for known, new in pairs:
            assert token.setdefault(known, new) == new and (new is None) == (known is None) and (known is None or new != known)
        assert r["metadata"] == {k: v for k, v in before["metadata"].items() if k in ("mcc_code", "channel")}
    assert set(token) == ids and len(set(token.values())) == len(ids)
    again = {r["event_id"]: r["customer_id"] for r in pseudonymized(events, "first").collect()}
    other = {r["customer_id"] for r in pseudonymized(events, "second").collect()}
    assert all(again[i] == token[rows[i]["customer_id"]] for i in again) and not (other - {None}) & set(token.values())
    with pytest.raises(ValueError):
        pseudonymized(events, "")


def test_declared_rules_add_to_the_contract(spark, odd):
    records = jobs.records(spark, odd)
    same = contracts.validate_declared_rules(records, [])
    assert same.exceptAll(contracts.validate_v2(records)).isEmpty() and same.count() == records.count()
    fields = ["source_system", "payment_type", "customer_id"]
    rows = [("cards", "transfer", "a"), ("cards", "card_transaction", "  "), ("cards", "card_transaction", ""), ("wallet", "transfer", "\t"),
            (None, "transfer", None), ("transfers", "transfer", "a")]
    made = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields))
    extra = {"customer_blank", "system_type_mismatch"}
    for rules in ((contracts.CUSTOMER_BLANK, contracts.SYSTEM_TYPE_MISMATCH), (contracts.SYSTEM_TYPE_MISMATCH, contracts.CUSTOMER_BLANK)):
        found = [sorted(extra & set(r["error_codes"])) for r in contracts.validate_declared_rules(made, rules).collect()]
        assert found == [["system_type_mismatch"], ["customer_blank"], ["customer_blank"], [], [], []]
    with pytest.raises(ValueError):
        contracts.ExtraRule("a,b", "true")


WALLET = declared_feed("wallet", "wallet_payment", source_id="id", customer="who", amount="sum", fixed_currency="sar", time="at", status="state",
                       status_words={"ok": "completed"}, method="kind")


def write_csv(folder, name, columns, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(columns)
        writer.writerows([[row[c] for c in columns] for row in rows])


def test_a_declared_feed_binds_each_file_by_its_own_header(spark, workdir):
    rows = [{"id": str(k), "who": "a, \"b\"\nc", "sum": ["5.5", "-1", ""][k % 3], "at": "2025-01-02T03:04", "state": ["ok", "OK"][k % 2], "kind": "",
             "more": "x"} for k in range(12)]
    write_csv(f"{workdir}/landing/one", "a b.csv", ["id", "who", "sum", "at", "state", "kind"], rows[:5])
    write_csv(f"{workdir}/landing", "b.csv", ["more", "kind", "state", "at", "sum", "who", "id"], rows[5:9])
    write_csv(f"{workdir}/landing", "c.csv", ["id", "who", "sum", "at", "state", "kind"], rows[9:])
    raw = read_declared_feed(spark, f"{workdir}/landing", WALLET)
    name = f"wallet_{uuid.uuid4().hex}"
    judged = ingest_declared_feed(spark, raw, WALLET, IngestPaths.under(f"{workdir}/out", name)).orderBy(F.col("source_event_id").cast("int")).collect()
    assert [r["source_event_id"] for r in judged] == [r["id"] for r in rows]
    assert {(r["customer_id"], r["currency"], r["payment_method"]) for r in judged} == {(rows[0]["who"], "SAR", "")}
    want = [sorted(([["amount_negative"], ["amount_type"]][k % 3 - 1] if k % 3 else []) + (["status_domain"] if k % 2 else [])) for k in range(12)]
    assert [r["error_codes"] for r in judged] == want
    assert spark.table(name).count() == sum(not codes for codes in want)
    write_csv(f"{workdir}/landing", "d.csv", ["id", "who"], [])
    with pytest.raises(MissingFeedColumns):
        read_declared_feed(spark, f"{workdir}/landing", WALLET)


def test_a_second_replay_loads_nothing(spark, workdir):
    # Cells made up for this test.
    cells = {"txn_id": "1", "card_number": None, "customer_id": "c", "merchant_name": "m", "txn_amount": "5", "txn_currency": "sar",
             "txn_timestamp": "2025-01-01", "txn_status": "approved", "card_type": "debit", "mcc_code": "1"}
    changes = [{"txn_amount": " 5\t"}, {"txn_amount": " 5\t"}, {"txn_status": "Approved \n"}, {"txn_amount": " -5 "}, {"txn_status": "no"}]
    raw = spark.createDataFrame([(*(cells | change).values(), "f.csv", DAY) for change in changes],
                                ", ".join(f"{c} string" for c in cells) + ", file_name string, landed_at timestamp")
    dead = split_rejects(normalize_cards(raw, keep_record=True))
    name, remaining = f"replayed_{uuid.uuid4().hex}", f"{workdir}/remaining"
    for _ in range(2):
        rows = replay_dead_letters(spark, dead, name, f"{workdir}/table", remaining).collect()
        assert spark.table(name).count() == 3 and spark.read.json(remaining).count() == 2
    assert sorted((r["error_codes"], r["remaining_codes"], r["recovered"]) for r in rows) == [
        (["amount_type"], [], True), (["amount_type"], [], True), (["amount_type"], ["amount_negative"], False),
        (["status_domain"], [], True), (["status_domain"], ["status_domain"], False)]
    assert {r["landed_at"] for r in rows} == {DAY}
