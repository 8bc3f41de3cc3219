"""Writers and end-to-end runs: round trips, replacement, empty batches, reruns and the SQL guard."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline import schema as S
from tallyline.operators import normalize as N
from tallyline.operators.dedupe import dedupe_reloads, upsert_events
from tallyline.operators.filters import FilterSet, filter_events
from tallyline.operators.projections import flatten_metadata, serialize_events
from tallyline.plans import ingest as I
from tallyline.plans import reporting as RP
from tallyline.sinks import writers as W
from tallyline.sources.feeds import CARDS, FEEDS, read_feed_csv, read_feed_table


def _events(spark, folder):
    return spark.read.parquet(f"{folder}/payment_events.parquet")


def _feeds(spark, folder):
    return {s.source_system: read_feed_table(spark, folder, s) for s in FEEDS}


def _same_rows(a, b):
    cols = [F.to_json(F.col(c)).alias(c) if t.startswith("map") else F.col(c) for c, t in a.dtypes]
    x, y = a.select(*cols), b.select(*cols)
    return x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_parquet_export_round_trips_and_replaces(spark, odd, workdir):
    events = _events(spark, odd)
    path = f"{workdir}/export"
    W.sink_parquet(events.limit(3), path)
    back = W.sink_parquet(events, path)
    assert back.schema == events.schema and _same_rows(back, events)


def test_export_by_date_puts_each_row_in_its_day(spark, odd, workdir):
    events = _events(spark, odd)
    back = W.export_by_date(events, f"{workdir}/by_date")
    assert back.count() == events.count()
    assert back.where(F.col("event_date") != F.to_date("event_timestamp")).count() == 0
    folders = [d for d in os.listdir(f"{workdir}/by_date") if d.startswith("event_date=")]
    assert len(folders) == events.select(F.to_date("event_timestamp")).distinct().count()
    one_day = sorted(folders)[0].split("=", 1)[1]
    plan = back.where(F.col("event_date") == F.lit(one_day).cast("date"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan


def test_dead_letters_are_rewritten_even_when_empty(spark, odd, workdir):
    rejects = N.split_rejects(N.normalize_all(_feeds(spark, odd), keep_record=True))
    path = f"{workdir}/dlq"
    first = W.sink_dead_letter(rejects, path)
    assert first.count() == rejects.count() > 0
    assert all(r["error_codes"] == sorted(r["error_codes"]) for r in first.collect())
    empty = W.sink_dead_letter(rejects.limit(0), path)
    assert empty.count() == 0


def test_filtered_csv_keeps_awkward_text(spark, workdir):
    # Made-up events whose names carry a comma, a quote, a newline and an empty string.
    rows = [("e1", "cards", "TXN-1", "C1", None, 'Café, "Le Nord"\nBranch', Decimal("12.3400"), "SAR",
             dt.datetime(2025, 1, 5, 10, 0, 0, 123456), "completed", "card_transaction", "debit",
             {"mcc_code": "5411"}, 2, "1", dt.datetime(2025, 1, 6)),
            ("e2", "bill_payments", "BILL-1", "C2", "BLR-1", "", Decimal("0.0000"), "SAR",
             dt.datetime(2025, 1, 5), "failed", "bill_payment", None, {}, 2, "1", dt.datetime(2025, 1, 6))]
    events = spark.createDataFrame(rows, S.WAREHOUSE_SCHEMA)
    filtered = filter_events(events, FilterSet())
    back = W.sink_filtered_csv(filtered, f"{workdir}/csv")
    got = {r["event_id"]: r for r in back.collect()}
    assert got["e1"]["counterparty_name"] == 'Café, "Le Nord"\nBranch'
    assert got["e2"]["counterparty_name"] == "" and got["e2"]["payment_method"] is None
    assert got["e1"]["event_timestamp"] == dt.datetime(2025, 1, 5, 10, 0, 0, 123456)
    assert json.loads(got["e1"]["metadata"]) == {"mcc_code": "5411"} and got["e1"]["amt"] == 12.34
    with open([os.path.join(f"{workdir}/csv", f) for f in os.listdir(f"{workdir}/csv") if f.endswith(".csv")][0]) as fh:
        assert fh.readline().startswith("event_id,source_system")


def test_table_load_overwrites_appends_and_ignores_empty_batches(spark, odd, workdir):
    valid = N.split_valid(N.normalize_all(_feeds(spark, odd)))
    n = valid.count()
    W.sink_table(valid, "t_load", f"{workdir}/t")
    W.sink_table(valid, "t_load", f"{workdir}/t")
    assert spark.table("t_load").count() == n
    W.sink_table(valid, "t_load", f"{workdir}/t", mode="append")
    assert spark.table("t_load").count() == 2 * n
    assert W.sink_table(valid.limit(0), "t_load", f"{workdir}/t") is False
    assert spark.table("t_load").count() == 2 * n


def test_schema_evolution_widens_for_new_keys(spark, sf0001, workdir):
    events = _events(spark, sf0001)
    back = W.sink_schema_evolution(events, f"{workdir}/flat")
    flat = flatten_metadata(events)
    assert back.columns == flat.columns
    assert _same_rows(back, flat)
    assert "metadata__channel" in back.columns


def test_serialized_events_parse_back(spark, odd):
    events = _events(spark, odd)
    text = serialize_events(events)
    back = text.select("event_id", F.col("amount").cast("decimal(18,4)").alias("amount"),
                       F.to_timestamp("event_timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("ts"))
    joined = back.join(events.select("event_id", F.col("amount").alias("a"), F.col("event_timestamp").alias("t")),
                       "event_id")
    assert joined.where((F.col("amount") != F.col("a")) | (F.col("ts") != F.col("t"))).count() == 0
    assert text.where(~F.col("amount").rlike(r"^[0-9]+\.[0-9]{4}$")).count() == 0


def test_ingest_rerun_changes_nothing(spark, odd, workdir):
    raws = _feeds(spark, odd)
    paths = I.IngestPaths.under(f"{workdir}/run", "ingest_rerun")
    first = I.ingest_feeds(spark, raws, paths).first()
    table1 = spark.createDataFrame(spark.read.parquet(paths.export).collect(), spark.read.parquet(paths.export).schema)
    dlq1 = spark.read.json(paths.dead_letters)
    n_dlq = dlq1.count()
    total = sum(r.count() for r in raws.values())
    assert first["total"] == total and first["valid"] + first["errors"] == total
    second = I.ingest_feeds(spark, raws, paths).first()
    assert (second["valid"], second["errors"]) == (first["valid"], first["errors"])
    assert _same_rows(spark.read.parquet(paths.export), table1.select(*table1.columns))
    assert spark.read.json(paths.dead_letters).count() == n_dlq


def test_contract_record_ingest_splits_every_record(spark, odd, workdir):
    records = spark.read.parquet(f"{odd}/payment_records.parquet")
    paths = I.IngestPaths.under(f"{workdir}/records", "records_loaded")
    loaded = I.ingest_contract_records(spark, records, paths)
    rejects = spark.read.schema(W.DEAD_LETTER_SCHEMA).json(paths.dead_letters)
    assert loaded.count() + rejects.count() == records.count()
    assert loaded.where(F.col("schema_version") != 2).count() == 0


def test_scheduled_run_report(spark, odd, workdir):
    report = RP.scheduled_daily_run(spark, _feeds(spark, odd), _events(spark, odd), f"{workdir}/daily",
                                    dt.date(2025, 4, 1)).first()
    assert report["query_count"] == 5 and report["queries"] == list(RP.NAMED_REPORTS)
    again = RP.scheduled_daily_run(spark, _feeds(spark, odd), _events(spark, odd), f"{workdir}/daily",
                                   dt.date(2025, 4, 1)).first()
    assert (again["valid"], again["errors"]) == (report["valid"], report["errors"])


def test_report_batch_counts(spark, odd, workdir):
    events = _events(spark, odd)
    counts = {r["report"]: r["row_count"] for r in RP.report_batch(spark, events, f"{workdir}/rb").collect()}
    assert counts["top_counterparties"] <= 10
    assert counts == {name: fn(events).count() for name, fn in RP.NAMED_REPORTS.items()}


def test_adhoc_sql_runs_queries_and_refuses_commands(spark, odd):
    events = _events(spark, odd)
    default = RP.adhoc_sql(spark, events).collect()
    assert {r["payment_type"] for r in default} == {r["payment_type"] for r in events.select("payment_type").distinct().collect()}
    refused = RP.adhoc_sql(spark, events, "DROP TABLE events").collect()
    assert refused[0]["error"]
    bad = RP.adhoc_sql(spark, events, "SELECT nope FROM events").collect()
    assert "error" in bad[0].asDict()


def test_dashboard_refresh_counts_every_panel(spark, odd, workdir):
    out = {r["panel"]: r["row_count"] for r in RP.dashboard_refresh(spark, _events(spark, odd),
                                                                     FilterSet(statuses=("completed",)),
                                                                     f"{workdir}/dash").collect()}
    assert out["kpi_summary"] == 1 and out["preview_events"] <= 100
    assert out["sink_filtered_csv"] == _events(spark, odd).where("status = 'completed'").count()


def test_dedupe_keeps_the_first_load(spark, odd):
    events = _events(spark, odd)
    rows = events.collect()
    best = {}
    for r in rows:
        key = (r["source_system"], r["source_event_id"])
        cand = (r["loaded_at"], r["event_id"])
        if key not in best or cand < best[key]:
            best[key] = cand
    got = {(r["source_system"], r["source_event_id"]): (r["loaded_at"], r["event_id"])
           for r in dedupe_reloads(events).collect()}
    assert got == best


def test_upsert_is_idempotent_and_prefers_incoming(spark, odd):
    events = _events(spark, odd)
    annotated = N.normalize_all(_feeds(spark, odd))
    incoming = annotated.where(F.size("error_codes") == 0).select(*S.CANONICAL_COLUMNS, "landed_at")
    merged = upsert_events(events, incoming).persist()
    keys = merged.select("source_system", "source_event_id")
    assert keys.count() == keys.distinct().count()
    assert merged.select("event_id").distinct().count() == merged.count()
    expected_keys = events.select("source_system", "source_event_id").union(
        incoming.select("source_system", "source_event_id")).distinct().count()
    assert merged.count() == expected_keys
    again = upsert_events(merged, incoming)
    assert _same_rows(again, merged)
    merged.unpersist()


def test_feed_csv_binds_columns_by_header(spark, workdir):
    folder = f"{workdir}/cards"
    os.makedirs(folder)
    header = ["txn_status", "txn_id", "card_number", "customer_id", "merchant_name", "txn_amount", "txn_currency",
              "txn_timestamp", "card_type", "mcc_code"]
    with open(f"{folder}/a.csv", "w") as fh:
        # Made-up delivery with a quoted comma, a doubled quote and a quoted newline.
        fh.write(",".join(header) + "\n")
        fh.write('approved,TXN-1,4532XXXX1,CUST-1,"Shop, ""A""\nSouth",10.00,SAR,2025-03-01T09:15:00Z,debit,5411\n')
        fh.write('declined,TXN-2,,CUST-2,"",1.5,usd,2025-03-01T10:00:00Z,,\n')
    raw = read_feed_csv(spark, folder, CARDS)
    rows = {r["txn_id"]: r for r in raw.collect()}
    assert rows["TXN-1"]["merchant_name"] == 'Shop, "A"\nSouth' and rows["TXN-1"]["txn_status"] == "approved"
    assert rows["TXN-2"]["merchant_name"] == "" and rows["TXN-2"]["card_number"] is None
    events = N.normalize_cards(raw).collect()
    assert sorted(e["status"] for e in events) == ["completed", "failed"]


def test_feed_csv_without_a_required_column_fails(spark, workdir):
    folder = f"{workdir}/short"
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w") as fh:
        fh.write("txn_id,customer_id\nTXN-1,CUST-1\n")
    with pytest.raises(ValueError):
        read_feed_csv(spark, folder, CARDS)


def test_reconciliation_matches_a_brute_force_pass(spark, odd):
    from tallyline.operators.dedupe import latest_delivery
    from tallyline.operators.reconcile import reconcile_feeds_to_warehouse
    events = _events(spark, odd)
    annotated = N.normalize_all(_feeds(spark, odd))
    valid = annotated.where(F.size("error_codes") == 0).select(*S.CANONICAL_COLUMNS, "landed_at")
    feed = {(r["source_system"], r["source_event_id"]): r for r in latest_delivery(valid).collect()}
    stored = {}
    for r in events.collect():
        key = (r["source_system"], r["source_event_id"])
        best = stored.get(key)
        if best is None or (r["loaded_at"], best["event_id"]) > (best["loaded_at"], r["event_id"]):
            stored[key] = r
    expected = {}
    for key in set(feed) | set(stored):
        f, w = feed.get(key), stored.get(key)
        if w is None:
            cat = "missing_in_warehouse"
        elif f is None:
            cat = "missing_in_feeds"
        elif f["status"] != w["status"]:
            cat = "status_differs"
        elif f["amount"] != w["amount"] or f["currency"] != w["currency"]:
            cat = "amount_differs"
        else:
            cat = "matches"
        expected[(key[0], cat)] = expected.get((key[0], cat), 0) + 1
    got = {(r["source_system"], r["category"]): r["events"]
           for r in reconcile_feeds_to_warehouse(valid, events).collect()}
    assert got == expected


def test_jobs_answer_in_utc_whatever_the_session_zone(spark, sf0001):
    from tallyline.plans import jobs
    expected = jobs.daily_volume(spark, sf0001).collect()
    cards = jobs.normalize_cards(spark, sf0001).select("event_id", "event_timestamp").collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Riyadh")
    try:
        assert jobs.daily_volume(spark, sf0001).collect() == expected
        assert jobs.normalize_cards(spark, sf0001).select("event_id", "event_timestamp").collect() == cards
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_schema_evolution_files_hold_only_their_loads_keys(spark, sf0001, workdir):
    import glob

    import pyarrow.parquet as pq
    W.sink_schema_evolution(_events(spark, sf0001), f"{workdir}/flat2")
    schemas = [set(pq.read_schema(f).names) for f in glob.glob(f"{workdir}/flat2/*.parquet")]
    assert any("metadata__channel" not in names for names in schemas)
    assert any("metadata__channel" in names for names in schemas)
    assert all("metadata" not in names for names in schemas)


def test_ingest_fails_before_writing_when_a_column_is_missing(spark, odd, workdir):
    from tallyline.sources.feeds import MissingFeedColumns
    raws = _feeds(spark, odd)
    raws["transfers"] = raws["transfers"].drop("state")
    paths = I.IngestPaths.under(f"{workdir}/broken", "broken_load")
    with pytest.raises(MissingFeedColumns):
        I.ingest_feeds(spark, raws, paths)
    assert not os.path.exists(f"{workdir}/broken")
