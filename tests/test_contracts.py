"""Contract versions over record tables: the V1/V2 rules, defaults, migration and the upgrade."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline import schema as S
from tallyline.operators import contracts as C

BASE = {
    "event_id": "0b8f9bd4-3a6e-4a5f-8d0b-2d8bd7bb1b11", "source_system": "cards", "source_event_id": "TXN-999",
    "customer_id": "CUST-1001", "counterparty_id": None, "counterparty_name": "Test Merchant", "amount": "100.00",
    "currency": "SAR", "event_timestamp": "2025-03-01T09:00:00+00:00", "status": "completed",
    "payment_type": "card_transaction", "payment_method": "debit", "metadata": {"mcc_code": "5411"},
    "schema_version": 2,
}
V1 = {"source_system": "cards", "source_event_id": "TXN-001", "customer_id": "CUST-1001", "amount": "250",
      "currency": "SAR", "event_timestamp": "2025-03-01T00:00:00", "status": "completed",
      "payment_type": "card_transaction"}


def _records(spark, rows):
    data = [tuple(r.get(n) for n, _ in S.RECORD_FIELDS) for r in rows]
    return spark.createDataFrame(data, S.RECORD_SCHEMA)


def _codes(df):
    return [r["error_codes"] for r in df.collect()]


def test_base_record_is_valid_v2(spark):
    out = C.validate_v2(_records(spark, [BASE])).first()
    assert out["valid"] and out["error_codes"] == [] and out["schema_version"] == 2


@pytest.mark.parametrize("change,code", [
    ({"currency": "INVALID"}, "currency_shape"),
    ({"amount": "-50"}, "amount_negative"),
    ({"status": "unknown"}, "status_domain"),
    ({"status": "Completed"}, "status_domain"),
    ({"source_system": "wallet"}, "source_system_domain"),
    ({"payment_type": "refund"}, "payment_type_domain"),
    ({"customer_id": None}, "customer_id_required"),
    ({"amount": None}, "amount_required"),
    ({"event_timestamp": "yesterday"}, "event_timestamp_type"),
    ({"amount": "1,000"}, "amount_type"),
    ({"currency": "USD\n"}, "currency_shape"),
])
def test_v2_rules(spark, change, code):
    assert _codes(C.validate_v2(_records(spark, [dict(BASE, **change)]))) == [[code]]


def test_v1_accepts_negative_amounts_and_any_currency(spark):
    rows = [dict(V1, amount="-1"), dict(V1, currency="INVALID"), V1]
    assert _codes(C.validate_v1(_records(spark, rows))) == [[], [], []]
    assert _codes(C.validate_v2(_records(spark, rows))) == [["amount_negative"], ["currency_shape"], []]


def test_bad_currency_and_negative_amount_give_both_codes(spark):
    out = _codes(C.validate_v2(_records(spark, [dict(BASE, currency="US1", amount="-3")])))
    assert out == [["amount_negative", "currency_shape"]]


def test_defaults_fill_ids_metadata_and_version(spark):
    rows = [dict(V1), dict(V1), dict(BASE)]
    out = C.apply_defaults(_records(spark, rows)).collect()
    assert out[0]["event_id"] and out[1]["event_id"] and out[0]["event_id"] != out[1]["event_id"]
    assert out[2]["event_id"] == BASE["event_id"]
    assert out[0]["metadata"] == {} and out[0]["schema_version"] == 1 and out[2]["schema_version"] == 2
    assert out[0]["counterparty_id"] is None and out[0]["payment_method"] is None
    assert out[0]["amount"] == "250"


def test_migration_resets_counterparty_and_metadata(spark):
    v1_with_id = dict(V1, event_id="11111111-2222-3333-4444-555555555555", schema_version=1,
                      counterparty_name="Somebody", metadata={"k": "v"})
    out = C.migrate_v1_to_v2(_records(spark, [v1_with_id, dict(V1, amount="-1"), BASE])).collect()
    assert len(out) == 2
    first = out[0]
    assert first["event_id"] == v1_with_id["event_id"] and first["schema_version"] == 2
    assert first["counterparty_name"] is None and first["metadata"] == {} and first["error_codes"] == []
    assert first["amount"] == Decimal("250.0000")
    assert out[1]["error_codes"] == ["amount_negative"] and out[1]["amount"] is None


def test_upgrade_passes_v2_migrates_v1_and_flags_others(spark):
    rows = [BASE, dict(BASE, schema_version=None), dict(BASE, schema_version=3), dict(BASE, schema_version=0),
            dict(BASE, schema_version=1, currency="usd")]
    out = C.ensure_latest_version(_records(spark, rows)).collect()
    assert out[0]["counterparty_name"] == "Test Merchant" and out[0]["metadata"] == {"mcc_code": "5411"}
    assert out[0]["error_codes"] == [] and out[0]["schema_version"] == 2
    assert out[1]["counterparty_name"] is None and out[1]["metadata"] == {} and out[1]["schema_version"] == 2
    assert out[2]["error_codes"] == ["schema_version_unknown"] and out[2]["schema_version"] == 3
    assert out[3]["error_codes"] == ["schema_version_unknown"] and out[3]["schema_version"] == 0
    assert out[4]["currency"] == "USD" and out[4]["error_codes"] == []
    assert out[0]["event_timestamp"] == dt.datetime(2025, 3, 1, 9, 0)


def test_upgrade_is_idempotent(spark, sf001):
    records = spark.read.parquet(f"{sf001}/payment_records.parquet")
    once = C.ensure_latest_version(records).persist()
    twice = C.ensure_latest_version(once)
    cols = [c for c in once.columns if c != "metadata"] + [F.to_json("metadata").alias("m")]
    a, b = once.select(*cols), twice.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    once.unpersist()


def test_contract_version_is_chosen_by_the_caller(spark):
    recs = _records(spark, [dict(BASE, amount="-1", schema_version=2)])
    assert _codes(C.validate_contract_version(recs, 1)) == [[]]
    assert _codes(C.validate_contract_version(recs, 2)) == [["amount_negative"]]
    with pytest.raises(C.UnknownContractVersion, match="3"):
        C.validate_contract_version(recs, 3)


def test_record_table_split_is_exhaustive(spark, sf001, odd):
    for folder in (sf001, odd):
        records = spark.read.parquet(f"{folder}/payment_records.parquet")
        upgraded = C.ensure_latest_version(records)
        valid = upgraded.where(F.size("error_codes") == 0).count()
        rejected = upgraded.where(F.size("error_codes") > 0).count()
        assert valid + rejected == records.count()
        assert upgraded.where(F.col("event_id").isNull()).count() == 0
