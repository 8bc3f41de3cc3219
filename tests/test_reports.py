"""Warehouse reports and dashboard panels against their DuckDB statements, plus the order each promises."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyline.operators import dashboard as D
from tallyline.operators import feed_audit as A
from tallyline.operators import reports as R
from tallyline.sources.feeds import FEEDS, read_feed_table

TABLES = ["payment_events", "saved_filters", "card_feed", "transfer_feed", "bill_feed"]

CASES = {
    "daily_volume": (R.daily_volume, R.DAILY_VOLUME_SQL),
    "failure_rate_by_source": (R.failure_rate_by_source, R.FAILURE_RATE_BY_SOURCE_SQL),
    "failure_rate_daily_by_source": (R.failure_rate_daily_by_source, R.FAILURE_RATE_DAILY_BY_SOURCE_SQL),
    "top_counterparties": (R.top_counterparties, R.TOP_COUNTERPARTIES_SQL),
    "counterparty_activity": (R.counterparty_activity, R.COUNTERPARTY_ACTIVITY_SQL),
    "currency_breakdown": (R.currency_breakdown, R.CURRENCY_BREAKDOWN_SQL),
    "cross_product_customers": (R.cross_product_customers, R.CROSS_PRODUCT_CUSTOMERS_SQL),
    "avg_amount_by_type": (R.avg_amount_by_type, R.AVG_AMOUNT_BY_TYPE_SQL),
    "volume_by_method": (R.volume_by_method, R.VOLUME_BY_METHOD_SQL),
    "mcc_spend_breakdown": (R.mcc_spend_breakdown, R.MCC_SPEND_BREAKDOWN_SQL),
    "transfer_pair_volume": (R.transfer_pair_volume, R.TRANSFER_PAIR_VOLUME_SQL),
    "customer_360": (R.customer_360, R.CUSTOMER_360_SQL),
    "customer_cohorts": (R.customer_cohorts, R.CUSTOMER_COHORTS_SQL),
    "merchant_weekly_trend": (R.merchant_weekly_trend, R.MERCHANT_WEEKLY_TREND_SQL),
    "facet_values": (D.facet_values, D.FACET_VALUES_SQL),
    "filter_bounds": (D.filter_bounds, D.FILTER_BOUNDS_SQL),
    "filter_coverage": (D.filter_coverage, D.FILTER_COVERAGE_SQL),
    "kpi_summary": (D.kpi_summary, D.KPI_SUMMARY_SQL),
    "volume_by_type": (D.volume_by_type, D.VOLUME_BY_TYPE_SQL),
    "daily_counts": (D.daily_counts, D.DAILY_COUNTS_SQL),
    "status_distribution": (D.status_distribution, D.STATUS_DISTRIBUTION_SQL),
    "failure_rate_filtered": (D.failure_rate_filtered, D.FAILURE_RATE_FILTERED_SQL),
    "top_cross_product_customers": (D.cross_product_filtered, D.TOP_CROSS_PRODUCT_CUSTOMERS_SQL),
}

ORDERED = {"daily_volume", "failure_rate_by_source", "top_counterparties", "currency_breakdown",
           "cross_product_customers", "avg_amount_by_type", "volume_by_type", "daily_counts",
           "status_distribution", "failure_rate_filtered", "top_cross_product_customers"}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def _assert_rows_equal(got, want, ordered):
    assert len(got) == len(want)
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    report, sql = CASES[name]
    events = spark.read.parquet(f"{folder}/payment_events.parquet")
    got = _rows(report(events).collect())
    want = _rows(_duck(folder).execute(sql).fetchall())
    _assert_rows_equal(got, want, name in ORDERED)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_kpi_by_saved_filter_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    events = spark.read.parquet(f"{folder}/payment_events.parquet")
    filters = spark.read.parquet(f"{folder}/saved_filters.parquet")
    got = _rows(D.kpi_by_saved_filter(spark, events, filters).collect())
    want = _rows(_duck(folder).execute(D.KPI_BY_SAVED_FILTER_SQL).fetchall())
    _assert_rows_equal(got, want, False)
    assert len(got) == filters.count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_map_status_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    raws = {s.source_system: read_feed_table(spark, folder, s) for s in FEEDS}
    got = _rows(A.map_status(raws).collect())
    want = _rows(_duck(folder).execute(A.MAP_STATUS_SQL).fetchall())
    _assert_rows_equal(got, want, False)


def test_top_counterparties_break_ties_by_label(spark):
    rows = [(f"e{i}", name, None, "card_transaction", 10) for i, name in enumerate("LKJIHGFEDCBA")]
    events = spark.createDataFrame(rows, "event_id string, counterparty_name string, counterparty_id string, "
                                         "payment_type string, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(18,4)"))
    got = [r["counterparty"] for r in R.top_counterparties(events).collect()]
    assert got == list("ABCDEFGHIJ")


def test_empty_name_is_a_label_of_its_own(spark):
    rows = [("e1", "", "BLR-1", "bill_payment", 5), ("e2", None, "BLR-1", "bill_payment", 7)]
    events = spark.createDataFrame(rows, "event_id string, counterparty_name string, counterparty_id string, "
                                         "payment_type string, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(18,4)"))
    got = {r["counterparty"]: r["txn_count"] for r in R.top_counterparties(events).collect()}
    assert got == {"": 1, "BLR-1": 1}


def test_report_plans_aggregate_partially_before_the_shuffle(spark, sf001):
    events = spark.read.parquet(f"{sf001}/payment_events.parquet")
    plan = R.customer_360(events)._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in plan or "HashAggregate" in plan
    assert "Python" not in plan


def test_customer_cohorts_match_a_brute_force_pass(spark, odd):
    events = spark.read.parquet(f"{odd}/payment_events.parquet")
    months = {}
    for r in events.where("status = 'completed'").select("customer_id", "event_timestamp").collect():
        ts = r["event_timestamp"]
        months.setdefault(r["customer_id"], set()).add(dt.date(ts.year, ts.month, 1))
    active, sizes = {}, {}
    for ms in months.values():
        first = min(ms)
        sizes[first] = sizes.get(first, 0) + 1
        for m in ms:
            active[(first, m)] = active.get((first, m), 0) + 1
    got = {(r["cohort_month"], r["activity_month"]): (r["months_since_first"], r["cohort_size"],
                                                      r["active_customers"], r["retention_pct"])
           for r in R.customer_cohorts(events).collect()}
    want = {(c, m): ((m.year - c.year) * 12 + m.month - c.month, sizes[c], n, n * 100.0 / sizes[c])
            for (c, m), n in active.items()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:3] == want[k][:3] and math.isclose(got[k][3], want[k][3])


def test_merchant_weekly_trend_adds_up(spark, odd):
    events = spark.read.parquet(f"{odd}/payment_events.parquet")
    rows = R.merchant_weekly_trend(events).collect()
    cards = events.where("payment_type = 'card_transaction'")
    assert sum(r["txn_count"] for r in rows) == cards.count()
    assert sum(r["failed"] for r in rows) == cards.where("status = 'failed'").count()
    assert all(r["week_start"].weekday() == 0 for r in rows)
    total = cards.where("status = 'completed'").agg(F.sum("amount")).first()[0]
    assert math.isclose(sum(r["completed_amount"] for r in rows), float(total), rel_tol=1e-9)


def test_preview_is_the_first_hundred_in_time_order(spark, sf001):
    events = spark.read.parquet(f"{sf001}/payment_events.parquet")
    rows = sorted(events.select("event_timestamp", "event_id").collect(), key=lambda r: (r[0], r[1]))[:100]
    got = [r["event_id"] for r in D.preview_events(events).collect()]
    assert got == [r["event_id"] for r in rows]


def test_coverage_and_kpis_agree_for_every_saved_filter(spark, odd):
    from tallyline.operators.filters import NO_FILTER, FilterSet
    events = spark.read.parquet(f"{odd}/payment_events.parquet")
    total = events.count()
    assert tuple(D.filter_coverage(events, NO_FILTER).first()) == (total, total)
    for saved in spark.read.parquet(f"{odd}/saved_filters.parquet").collect():
        fs = FilterSet.from_mapping(saved)
        filtered, all_events = D.filter_coverage(events, fs).first()
        kpi = D.kpi_summary(events, fs).first()
        assert all_events == total and filtered <= total
        assert kpi["total_events"] == filtered == kpi["completed"] + kpi["failed"] + kpi["pending"]
