"""Open-ended date filters, many saved amount ranges, outer spaces in exports, and errors of ad-hoc queries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyline.operators.dashboard import kpi_by_saved_filter
from tallyline.operators.filters import FilterSet, filter_events
from tallyline.plans import jobs, reporting
from tallyline.plans.ingest import IngestPaths, ingest_feeds
from tallyline.session import fresh_workspace
from tallyline.sinks.writers import sink_filtered_csv


def test_a_filter_may_end_at_the_last_date(spark, sf0001):
    events = jobs.events(spark, sf0001)
    open_end = FilterSet(date_from=dt.date(2025, 1, 1), date_to=dt.date.max)
    assert filter_events(events, open_end).count() == events.count()


def test_saved_filters_with_many_amount_bounds(spark, sf0001):
    events = jobs.events(spark, sf0001)
    schema = spark.read.parquet(f"{sf0001}/saved_filters.parquet").schema
    rows = [{"filter_id": i, "owner": "x", "created_at": dt.datetime(2025, 1, 1), "amount_min": i / 2, "amount_max": i + 0.25}
            for i in range(600)]
    filters = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)
    got = {r["filter_id"]: r["total_events"] for r in kpi_by_saved_filter(spark, events, filters).collect()}
    amounts = [float(r[0]) for r in events.select("amount").collect()]
    assert got == {i: sum(i / 2 <= a <= i + 0.25 for a in amounts) for i in range(600)}


def test_csv_export_keeps_outer_spaces(spark, sf0001):
    events = jobs.events(spark, sf0001).withColumn("counterparty_name", F.lit(" Zed Market "))
    back = sink_filtered_csv(events, f"{fresh_workspace(spark, 'csv-spaces')}/out")
    assert back.select("counterparty_name").distinct().collect() == [(" Zed Market ",)]


def test_adhoc_query_returns_errors_found_in_the_data(spark, sf0001):
    answer = reporting.adhoc_sql(spark, jobs.events(spark, sf0001), "SELECT raise_error('bad row') FROM events")
    assert answer.columns == ["error"] and answer.count() == 1


def test_ingest_refuses_a_missing_feed(spark, sf0001):
    raws = jobs.feeds(spark, sf0001)
    del raws["cards"]
    with pytest.raises(ValueError, match="cards"):
        ingest_feeds(spark, raws, IngestPaths.under(fresh_workspace(spark, "missing-feed")))


def test_failure_risk_scores_after_an_ingest_in_the_same_session(spark, sf0001):
    jobs.ingest_feeds(spark, sf0001).collect()
    assert jobs.failure_risk_model(spark, sf0001).count() > 0
