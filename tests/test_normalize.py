"""Feed normalisation: the example rows of each feed, dirty rows, the valid/reject split and the plan shape."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.operators import normalize as N
from tallyline.sources.feeds import BILLS, CARDS, TRANSFERS, FEEDS, MissingFeedColumns, read_feed_table

UTC = dt.timezone.utc


def _feed(spark, spec, rows):
    cols = list(spec.columns) + ["file_name", "landed_at"]
    full = [tuple(r.get(c) for c in spec.columns) + ("f.csv", dt.datetime(2025, 3, 2, tzinfo=UTC)) for r in rows]
    schema = ", ".join(f"{c} string" for c in spec.columns) + ", file_name string, landed_at timestamp"
    return spark.createDataFrame(full, schema).select(*cols)


CARD = {"txn_id": "TXN-001", "card_number": "4532XXXX1234", "customer_id": "CUST-1001", "merchant_name": "Jarir",
        "txn_amount": "250.00", "txn_currency": "SAR", "txn_timestamp": "2025-03-01T09:15:00Z",
        "txn_status": "approved", "card_type": "debit", "mcc_code": "5942"}
TRANSFER = {"transfer_id": "TRF-2001", "sender_id": "CUST-1001", "receiver_id": "CUST-1002", "amount": "500.00",
            "ccy": "SAR", "created_at": "1709290800000", "state": "COMPLETED", "transfer_type": "internal",
            "reference_note": "Rent"}
BILL = {"payment_id": "BILL-3001", "user_id": "CUST-1001", "biller_code": "STC-001", "biller_name": "STC",
        "pay_amount": "299.00", "currency_code": "SAR", "payment_date": "01/03/2025 09:00",
        "payment_status": "success", "bill_category": "telecom", "account_number": "05X"}


def _utc(row_ts):
    return row_ts.replace(tzinfo=UTC) if row_ts.tzinfo is None else row_ts


def test_card_row_becomes_a_canonical_event(spark):
    r = N.normalize_cards(_feed(spark, CARDS, [CARD])).first()
    assert r["source_system"] == "cards" and r["payment_type"] == "card_transaction"
    assert r["source_event_id"] == "TXN-001" and r["customer_id"] == "CUST-1001"
    assert r["counterparty_id"] is None and r["counterparty_name"] == "Jarir"
    assert r["amount"] == Decimal("250.0000") and r["currency"] == "SAR" and r["status"] == "completed"
    assert r["payment_method"] == "debit" and r["metadata"] == {"card_number": "4532XXXX1234", "mcc_code": "5942"}
    assert r["schema_version"] == 2 and r["error_codes"] == [] and r["event_id"]
    assert r["file_name"] == "f.csv"


def test_transfer_sender_is_the_customer(spark, ):
    r = N.normalize_transfers(_feed(spark, TRANSFERS, [TRANSFER])).select(
        "*", F.unix_micros("event_timestamp").alias("us")).first()
    assert r["source_system"] == "transfers" and r["customer_id"] == "CUST-1001"
    assert r["counterparty_id"] == "CUST-1002" and r["counterparty_name"] is None
    assert r["us"] == 1709290800000 * 1000  # 2024-03-01 11:00 UTC
    assert r["metadata"] == {"reference_note": "Rent"} and r["payment_method"] == "internal"
    assert r["error_codes"] == []


def test_bill_category_is_the_method(spark):
    r = N.normalize_bills(_feed(spark, BILLS, [BILL])).select("*", F.unix_micros("event_timestamp").alias("us")).first()
    assert r["source_system"] == "bill_payments" and r["payment_type"] == "bill_payment"
    assert r["counterparty_id"] == "STC-001" and r["counterparty_name"] == "STC"
    assert r["payment_method"] == "telecom" and r["metadata"] == {"account_number": "05X"}
    assert r["us"] == int(dt.datetime(2025, 3, 1, 9, 0, tzinfo=UTC).timestamp()) * 1_000_000


DIRTY_CARDS = [
    (dict(CARD, txn_currency="INVALID", txn_amount="-50"), ["amount_negative", "currency_shape"]),
    (dict(CARD, txn_amount="abc"), ["amount_type"]),
    (dict(CARD, txn_amount="-0.00001"), ["amount_negative", "amount_precision"]),
    (dict(CARD, txn_amount="1.23456"), ["amount_precision"]),
    (dict(CARD, txn_status="APPROVED"), ["status_domain"]),
    (dict(CARD, txn_status=None), ["status_domain"]),
    (dict(CARD, txn_timestamp="now"), ["event_timestamp_type"]),
    (dict(CARD, txn_amount=None, txn_currency=None, txn_timestamp=None),
     ["amount_type", "currency_shape", "event_timestamp_type"]),
    (dict(CARD, txn_currency="usd"), []),
    (dict(CARD, txn_currency="ÄÖÜ", txn_amount="0", customer_id=""), []),
    (dict(CARD, customer_id=None, merchant_name=None, card_number=None), []),
]


def test_dirty_card_rows_get_every_code(spark):
    out = N.normalize_cards(_feed(spark, CARDS, [r for r, _ in DIRTY_CARDS])).collect()
    assert len(out) == len(DIRTY_CARDS)
    for row, (raw, expected) in zip(out, DIRTY_CARDS):
        assert row["error_codes"] == expected, raw
        if "amount_type" in expected or "amount_negative" in expected or "amount_precision" in expected:
            assert row["amount"] is None
    assert out[8]["currency"] == "USD"
    assert out[10]["customer_id"] == "" and out[10]["counterparty_name"] == "" and out[10]["metadata"]["card_number"] == ""


def test_time_edge_cases_per_feed(spark):
    bills = N.normalize_bills(_feed(spark, BILLS, [dict(BILL, payment_date="1/3/2025 9:5"),
                                                    dict(BILL, payment_date="31/02/2025 09:00")])).collect()
    assert bills[0]["error_codes"] == [] and bills[1]["error_codes"] == ["event_timestamp_type"]
    transfers = N.normalize_transfers(_feed(spark, TRANSFERS, [dict(TRANSFER, created_at="9223372036854775807"),
                                                              dict(TRANSFER, created_at="1740825000")])).collect()
    assert transfers[0]["error_codes"] == ["event_timestamp_type"] and transfers[1]["error_codes"] == []
    card = N.normalize_cards(_feed(spark, CARDS, [dict(CARD, txn_timestamp="2025-03-01T01:15:00+03:00")])).select(
        F.to_date("event_timestamp").alias("d")).first()
    assert card["d"] == dt.date(2025, 2, 28)


def test_split_is_exhaustive_and_exclusive(spark, sf001):
    raws = {s.source_system: read_feed_table(spark, sf001, s) for s in FEEDS}
    annotated = N.normalize_all(raws, keep_record=True)
    total = sum(r.count() for r in raws.values())
    valid = N.split_valid(annotated).count()
    rejects = N.split_rejects(annotated)
    assert valid + rejects.count() == total == annotated.count()
    sample = rejects.first()
    record = json.loads(sample["record"])
    assert sample["error_codes"] and "file_name" in record
    assert N.unify_feeds(raws).count() == total


def test_reject_record_keeps_raw_values_and_nulls(spark):
    raw = _feed(spark, CARDS, [dict(CARD, txn_amount="abc", merchant_name=None)])
    rejects = N.split_rejects(N.normalize_feed(raw, CARDS, keep_record=True)).first()
    record = json.loads(rejects["record"])
    assert record["txn_amount"] == "abc" and record["merchant_name"] is None
    assert rejects["error_codes"] == ["amount_type"]


def test_missing_column_fails_before_any_work(spark):
    raw = _feed(spark, CARDS, [CARD]).drop("txn_status")
    with pytest.raises(MissingFeedColumns):
        N.normalize_cards(raw)


def test_normalize_plan_is_narrow_and_jvm_only(spark, sf001):
    raws = {s.source_system: read_feed_table(spark, sf001, s) for s in FEEDS}
    plan = N.normalize_all(raws)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_repartitioning_does_not_change_results(spark, sf001):
    raws = {s.source_system: read_feed_table(spark, sf001, s) for s in FEEDS}
    shuffled = {k: v.repartition(7) for k, v in raws.items()}
    a = N.unify_feeds(raws).select("event_id", F.array_join("error_codes", ",").alias("c"))
    b = N.unify_feeds(shuffled).select("event_id", F.array_join("error_codes", ",").alias("c"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_odd_tables_normalise(spark, odd):
    raws = {s.source_system: read_feed_table(spark, odd, s) for s in FEEDS}
    total = sum(r.count() for r in raws.values())
    annotated = N.normalize_all(raws)
    assert annotated.count() == total
    assert annotated.where(F.col("event_id").isNull() | F.col("source_event_id").isNull()).count() == 0
