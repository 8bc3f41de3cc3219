"""Streaming jobs over landing files: equal to the batch answers, across two arrivals and a restart."""

from __future__ import annotations

import csv
import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from tallyline import schema as S
from tallyline.operators import dedupe as DD
from tallyline.operators import reports as R
from tallyline.operators.normalize import normalize_all, split_rejects, split_valid
from tallyline.sources.feeds import FEEDS, read_feed_table
from tallyline.streaming import jobs

TS_FMT = "%Y-%m-%dT%H:%M:%S.%f+00:00"


def _write_landing(rows_by_feed, root, deliveries):
    """Write the given deliveries as headed CSV files, one per delivery, timed by their last landing."""
    for spec in FEEDS:
        folder = os.path.join(root, spec.source_system)
        os.makedirs(folder, exist_ok=True)
        groups = defaultdict(list)
        for row in rows_by_feed[spec.source_system]:
            if row["file_name"] in deliveries:
                groups[row["file_name"]].append(row)
        for name, rows in groups.items():
            rows.sort(key=lambda r: r["landed_at"])
            path = os.path.join(folder, name.replace("/", "__"))
            with open(path, "w", newline="", encoding="utf-8") as fh:
                w = csv.writer(fh, lineterminator="\n")
                w.writerow([*spec.columns, "landed_at"])
                for r in rows:
                    w.writerow(["" if r[c] is None else r[c] for c in spec.columns]
                               + [r["landed_at"].strftime(TS_FMT)])
            stamp = rows[-1]["landed_at"].replace(tzinfo=dt.timezone.utc).timestamp()
            os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def landed(spark, odd):
    feeds = {s.source_system: read_feed_table(spark, odd, s) for s in FEEDS}
    rows = {k: v.collect() for k, v in feeds.items()}
    last = {}
    for rs in rows.values():
        for r in rs:
            last[r["file_name"]] = max(last.get(r["file_name"], r["landed_at"]), r["landed_at"])
    names = sorted(last, key=lambda n: (last[n], n))
    return feeds, rows, names


def _two_arrivals(tmp_path, landed, run):
    """Land the first half of the deliveries, run, land the rest, run again from the saved progress."""
    feeds, rows, names = landed
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    half = len(names) // 2
    _write_landing(rows, landing, set(names[:half]))
    run(landing, out)
    _write_landing(rows, landing, set(names[half:]))
    return run(landing, out)


def _same(a, b):
    cols = [F.to_json(F.col(c)).alias(c) if t.startswith("map") else F.col(c) for c, t in a.dtypes]
    x, y = a.select(*cols), b.select(*[c for c in cols])
    return x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_stream_ingest_equals_the_batch(spark, tmp_path, landed):
    feeds = landed[0]
    result = _two_arrivals(tmp_path, landed, lambda l, o: jobs.stream_ingest(spark, l, o, max_files_per_trigger=300))
    batch = split_valid(normalize_all(feeds)).select(*S.CANONICAL_COLUMNS)
    assert result.count() == batch.count()
    assert _same(result.select(*S.CANONICAL_COLUMNS), batch)
    dead = jobs.stream_dead_letters(spark, str(tmp_path / "out"))
    assert dead.count() == split_rejects(normalize_all(feeds, keep_record=True)).count()


def test_stream_daily_volume_equals_the_batch(spark, tmp_path, landed):
    feeds = landed[0]
    result = _two_arrivals(tmp_path, landed,
                           lambda l, o: jobs.stream_daily_volume(spark, l, o, max_files_per_trigger=300))
    batch = R.daily_volume(split_valid(normalize_all(feeds)))
    assert _same(result, batch)


def _valid_with_landing(feeds):
    annotated = normalize_all(feeds)
    return annotated.where(F.size("error_codes") == 0).select(*S.CANONICAL_COLUMNS, "landed_at")


def test_stream_dedupe_keeps_the_earliest_delivery(spark, tmp_path, landed):
    feeds = landed[0]
    result = _two_arrivals(tmp_path, landed,
                           lambda l, o: jobs.stream_dedupe_events(spark, l, o, max_files_per_trigger=300))
    assert _same(result, DD.earliest_delivery(_valid_with_landing(feeds)))


def test_stream_status_upsert_keeps_the_latest_delivery(spark, tmp_path, landed):
    feeds = landed[0]
    result = _two_arrivals(tmp_path, landed,
                           lambda l, o: jobs.stream_status_upsert(spark, l, o, max_files_per_trigger=300))
    assert _same(result, DD.latest_delivery(_valid_with_landing(feeds)))


def test_stream_failure_alerts_equal_the_batch(spark, tmp_path, landed):
    feeds = landed[0]
    result = _two_arrivals(tmp_path, landed, lambda l, o: jobs.stream_failure_alerts(
        spark, l, o, min_total=2, min_rate=0.2, max_files_per_trigger=300))
    valid = _valid_with_landing(feeds)
    batch = (valid.groupBy("source_system", F.window("event_timestamp", "1 hour").start.alias("window_start"))
             .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "failed").alias("failed"))
             .where((F.col("total") >= 2) & (F.col("failed") / F.col("total") >= 0.2))
             .withColumn("failure_rate", F.col("failed") / F.col("total")))
    assert _same(result, batch)


def test_stream_late_quarantine_equals_the_batch(spark, tmp_path, landed):
    feeds = landed[0]
    result = _two_arrivals(tmp_path, landed, lambda l, o: jobs.stream_late_quarantine(
        spark, l, o, max_lateness=dt.timedelta(days=7), max_files_per_trigger=300))
    annotated = normalize_all(feeds)
    micros = F.unix_micros("landed_at") - F.unix_micros("event_timestamp")
    batch = (annotated.where(F.col("event_timestamp").isNotNull() & (micros > 7 * 86400 * 1_000_000))
             .select("source_system", "source_event_id", "event_timestamp", "landed_at",
                     F.floor(micros / 1_000_000).cast("long").alias("delay_seconds")))
    assert _same(result, batch)
    loaded = jobs.read_batches(spark, str(tmp_path / "out" / "table"), S.CANONICAL_SCHEMA).count()
    assert loaded + result.count() <= sum(f.count() for f in feeds.values())


class _Runs(StreamingQueryListener):
    """Ids of the streaming runs that were started."""

    def __init__(self):
        self.ids = []

    def onQueryStarted(self, event):
        self.ids.append(str(event.runId))

    def onQueryProgress(self, event):
        pass

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


def test_an_alert_is_raised_again_only_after_recovery(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    start, ids = dt.datetime(2025, 1, 1, 10), iter(range(100))
    # Card payments made up for the test: failing, failing still, recovered, failing again.
    deliveries = [["declined", "approved"], ["declined"], ["approved"] * 5, ["declined"] * 8]
    cards = [dict(txn_id=f"T{next(ids)}", card_number="4000XXXX0000", customer_id="C1", merchant_name="Shop", txn_amount="5",
                  txn_currency="SAR", txn_timestamp="2025-01-01T09:10:00Z", txn_status=status, card_type="debit", mcc_code="5411",
                  file_name=f"{n}.csv", landed_at=start + dt.timedelta(hours=n)) for n, words in enumerate(deliveries) for status in words]
    _write_landing({"cards": cards, "transfers": [], "bill_payments": []}, landing, {c["file_name"] for c in cards})
    runs = _Runs()
    spark.streams.addListener(runs)
    try:
        now = jobs.stream_failure_alerts(spark, landing, out, min_total=2, min_rate=0.5, max_files_per_trigger=1)
    finally:
        spark.streams.removeListener(runs)
    assert [(r["total"], r["failed"]) for r in now.collect()] == [(16, 10)]
    raised = [(r["batch_id"], r["total"], r["failed"]) for r in jobs.stream_alerts(spark, out).orderBy("batch_id").collect()]
    assert raised == [(0, 2, 1), (3, 16, 10)]
    assert len([j for r in runs.ids for j in spark.sparkContext.statusTracker().getJobIdsForGroup(r)]) <= 5 * len(deliveries)
