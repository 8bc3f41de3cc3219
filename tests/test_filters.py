"""Filter sets: list, date and amount semantics, a brute-force check over saved filters, and pushdown."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.operators import dashboard as D
from tallyline.operators.filters import FilterSet, filter_events, passes

SCHEMA = ("event_id string, source_system string, payment_type string, status string, currency string, "
          "amount decimal(18,4), event_timestamp timestamp")


def _events(spark):
    rows = [
        ("a", "cards", "card_transaction", "completed", "SAR", Decimal("10.0000"), dt.datetime(2025, 1, 1, 0, 0)),
        ("b", "cards", "card_transaction", "failed", "USD", Decimal("0.1000"), dt.datetime(2025, 1, 1, 23, 59, 59)),
        ("c", "transfers", "transfer", "pending", "SAR", Decimal("100.0000"), dt.datetime(2025, 1, 2, 0, 0)),
        ("d", "bill_payments", "bill_payment", "completed", "usd", Decimal("0.0000"), dt.datetime(2025, 1, 3, 12, 0)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _ids(df):
    return sorted(r["event_id"] for r in df.collect())


def test_lists_null_empty_and_exact_case(spark):
    ev = _events(spark)
    assert _ids(filter_events(ev, FilterSet())) == ["a", "b", "c", "d"]
    assert _ids(filter_events(ev, FilterSet(currencies=()))) == []
    assert _ids(filter_events(ev, FilterSet(currencies=("usd",)))) == ["d"]
    assert _ids(filter_events(ev, FilterSet(currencies=("USD", "USD", "XXX")))) == ["b"]
    assert _ids(filter_events(ev, FilterSet(source_systems=("cards",), statuses=("failed",)))) == ["b"]


def test_dates_single_day_range_and_inverted(spark):
    ev = _events(spark)
    jan1, jan2, jan3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)
    assert _ids(filter_events(ev, FilterSet(date_from=jan1))) == ["a", "b"]
    assert _ids(filter_events(ev, FilterSet(date_to=jan2))) == ["c"]
    assert _ids(filter_events(ev, FilterSet(date_from=jan1, date_to=jan2))) == ["a", "b", "c"]
    assert _ids(filter_events(ev, FilterSet(date_from=jan3, date_to=jan1))) == []


def test_amount_bounds_are_inclusive_and_numeric(spark):
    ev = _events(spark)
    assert _ids(filter_events(ev, FilterSet(amount_min=0.1))) == ["a", "b", "c"]
    assert _ids(filter_events(ev, FilterSet(amount_max=0.1))) == ["b", "d"]
    assert _ids(filter_events(ev, FilterSet(amount_min=10.0, amount_max=10.0))) == ["a"]
    assert _ids(filter_events(ev, FilterSet(amount_min=0.0))) == ["a", "b", "c", "d"]


def test_empty_selection_gives_zero_kpis(spark):
    kpi = D.kpi_summary(_events(spark), FilterSet(statuses=())).first()
    assert tuple(kpi) == (0, 0, 0, 0, 0.0)


def _passes(row, fs: FilterSet) -> bool:
    for field, col in (("source_systems", "source_system"), ("payment_types", "payment_type"),
                       ("statuses", "status"), ("currencies", "currency")):
        values = getattr(fs, field)
        if values is not None and row[col] not in values:
            return False
    day = row["event_timestamp"].date()
    if fs.date_from is not None or fs.date_to is not None:
        lo = fs.date_from or fs.date_to
        hi = fs.date_to or fs.date_from
        if not (lo <= day <= hi):
            return False
    amount = float(row["amount"])
    if fs.amount_min is not None and amount < fs.amount_min:
        return False
    if fs.amount_max is not None and amount > fs.amount_max:
        return False
    return True


def test_saved_filters_match_a_brute_force_pass(spark, sf0001, odd):
    for folder in (sf0001, odd):
        events = spark.read.parquet(f"{folder}/payment_events.parquet")
        rows = events.select("event_id", "source_system", "payment_type", "status", "currency", "amount",
                             "event_timestamp").collect()
        for saved in spark.read.parquet(f"{folder}/saved_filters.parquet").collect():
            fs = FilterSet.from_mapping(saved)
            expected = sorted(r["event_id"] for r in rows if _passes(r, fs))
            assert _ids(filter_events(events, fs)) == expected, saved["filter_id"]


def test_filters_reach_the_parquet_scan(spark, sf001):
    events = spark.read.parquet(f"{sf001}/payment_events.parquet")
    fs = FilterSet(statuses=("completed",), date_from=dt.date(2025, 2, 1), date_to=dt.date(2025, 2, 7),
                   amount_min=10.0)
    plan = filter_events(events, fs).select("event_id")._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "event_timestamp" in pushed and "status" in pushed and "amount" in pushed
    assert "ReadSchema" in plan


def test_null_values_do_not_pass(spark):
    ev = _events(spark).withColumn("status", F.lit(None).cast("string"))
    fs = FilterSet(statuses=("completed",))
    assert all(r["p"] is False for r in ev.select(passes(fs).alias("p")).collect())
    assert filter_events(ev, fs).count() == 0
