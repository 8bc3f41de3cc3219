"""Features of earlier payments, dollar amounts and erased identities against plain Python over the odd tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.operators import currencies
from tallyline.operators.dedupe import dedupe_reloads
from tallyline.operators.history_features import payment_history_features
from tallyline.operators.privacy import expire_customers
from tallyline.plans import jobs


@pytest.mark.parametrize("days", [30, 3])
def test_features_know_only_earlier_payments(spark, odd, sf0001, days):
    for tables in (odd, sf0001):
        events = jobs.events(spark, tables)
        rows, recent = dedupe_reloads(events).collect(), dt.timedelta(days=days)
        of_customer = defaultdict(list)
        for r in rows:
            of_customer[r["customer_id"]].append(r)

        def label(r):
            return r["counterparty_id"] if r["counterparty_name"] is None else r["counterparty_name"]

        want = {}
        for r in rows:
            at = r["event_timestamp"]
            earlier = [] if r["customer_id"] is None else [p for p in of_customer[r["customer_id"]] if p["event_timestamp"] < at]
            amounts = [p["amount"] for p in earlier if p["currency"] == r["currency"] and p["amount"] is not None]
            want[r["source_system"], r["source_event_id"]] = (
                at, r["status"], len(earlier), sum(p["status"] == "failed" and at - p["event_timestamp"] <= recent for p in earlier),
                (at - max(p["event_timestamp"] for p in earlier)) // dt.timedelta(seconds=1) if earlier else None,
                None if label(r) is None else all(label(p) != label(r) for p in earlier),
                float(r["amount"] * len(amounts) / sum(amounts)) if amounts and sum(amounts) else None)
        got = {tuple(r)[:2]: tuple(r)[2:] for r in payment_history_features(events, recent).collect()}
        assert {k: v[:-1] for k, v in got.items()} == {k: v[:-1] for k, v in want.items()}
        assert all(v[-1] == (want[k][-1] and pytest.approx(want[k][-1])) for k, v in got.items())


def test_amounts_are_converted_at_the_rate_of_their_day(spark, sf0001):
    rates = [r for r in currencies.DOLLAR_RATES if r[0] != "SAR"][::-1]
    converted = currencies.convert_currencies(jobs.events(spark, sf0001), rates)
    rows = converted.collect()
    assert len(rows) == jobs.events(spark, sf0001).count()
    for r in rows:
        known = [(first, rate) for currency, first, rate in rates if currency == r["currency"] and first <= r["event_date"]]
        rate = max(known)[1] if known else None
        assert r["rate"] == rate and r["amount_usd"] == (None if rate is None else r["amount"] * rate)
    missing = {r["currency"]: r["rows"] for r in currencies.currencies_without_rate(converted).collect()}
    assert missing["SAR"] == sum(r["currency"] == "SAR" for r in rows)
    with pytest.raises(ValueError):
        currencies.convert_currencies(converted, [*rates, ("EUR", dt.date(2025, 2, 15), Decimal("2"))])


def test_customers_without_recent_payments_are_erased(spark, odd):
    events = jobs.events(spark, odd)
    rows, after = {r["event_id"]: r for r in events.collect()}, dt.timedelta(days=30)
    last = {}
    for r in rows.values():
        for who in {r["customer_id"], r["counterparty_id"] if r["payment_type"] == "transfer" else None} - {None}:
            last[who] = max(r["event_timestamp"], last.get(who, r["event_timestamp"]))
    expired = {who for who, at in last.items() if max(last.values()) - at > after}
    erased = expire_customers(events, after)
    got = erased.collect()
    assert len(got) == events.count() and expired
    for r in got:
        old = rows[r["event_id"]].asDict()
        receiver = old["payment_type"] == "transfer" and old["counterparty_id"] in expired
        if receiver or old["customer_id"] in expired:
            old["metadata"] = old["metadata"] and {k: v for k, v in old["metadata"].items() if k in ("mcc_code", "channel")}
        if receiver:
            old |= {"counterparty_id": "ERASED", "counterparty_name": None}
        if old["customer_id"] in expired:
            old["customer_id"] = "ERASED"
        assert r.asDict() == old
    assert sorted(map(str, expire_customers(erased, after).collect())) == sorted(map(str, got))


def test_payments_without_receiver_are_spread_over_tasks(spark):
    events = spark.range(400).selectExpr(
        "concat('E', id) AS event_id", "concat('C', id) AS customer_id", "CAST(null AS STRING) AS counterparty_id",
        "'Shop' AS counterparty_name", "timestamp'2025-01-01' + make_dt_interval(id) AS event_timestamp",
        "'card_transaction' AS payment_type", "map('channel', 'web', 'card_number', 'x') AS metadata")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        sizes = [r["count"] for r in expire_customers(events).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 400 and max(sizes) < 200
