"""Column parsers: amounts, the three time formats, currency shape, status words, ids and rounding."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.functions.ids import derived_event_id
from tallyline.functions.parsing import (currency_is_shaped, map_words, parse_amount, parse_day_first,
                                         parse_epoch_millis, parse_iso_timestamp)
from tallyline.functions.rounding import average_half_up, percent_half_even, percent_half_up

UTC = dt.timezone.utc


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


AMOUNT_CASES = [
    # text, value, not_numeral, negative, inexact
    ("123.45", Decimal("123.4500"), False, False, False),
    ("123", Decimal("123.0000"), False, False, False),
    ("0", Decimal("0.0000"), False, False, False),
    ("0.00", Decimal("0.0000"), False, False, False),
    ("-0", Decimal("0.0000"), False, False, False),
    ("+5", Decimal("5.0000"), False, False, False),
    ("1e3", Decimal("1000.0000"), False, False, False),
    ("1.23456e2", Decimal("123.4560"), False, False, False),
    ("12345678901234", Decimal("12345678901234.0000"), False, False, False),
    ("123456789012345", None, False, False, True),
    ("1.23456", None, False, False, True),
    ("1e-30", None, False, False, True),
    ("9.9999e99", None, False, False, True),
    ("1e9999999999999", None, False, False, True),
    ("0e9999999999999", Decimal("0.0000"), False, False, False),
    ("-12.50", None, False, True, False),
    ("-0.00001", None, False, True, True),
    ("abc", None, True, False, False),
    ("NaN", None, True, False, False),
    ("1,250.00", None, True, False, False),
    ("12.5.0", None, True, False, False),
    ("$40.00", None, True, False, False),
    ("", None, True, False, False),
    (" 12", None, True, False, False),
    ("12\n", None, True, False, False),
    ("5.", None, True, False, False),
    (".5", None, True, False, False),
    ("1_000", None, True, False, False),
]


def test_amounts_follow_the_numeral_and_exactness_rules(spark):
    df = _one_col(spark, [c[0] for c in AMOUNT_CASES])
    a = parse_amount(F.col("t"))
    rows = df.select("t", a.value.alias("v"), a.not_numeral.alias("n"), a.negative.alias("neg"),
                     a.inexact.alias("inx")).collect()
    got = {r["t"]: (r["v"], r["n"], r["neg"], r["inx"]) for r in rows}
    for text, value, n, neg, inx in AMOUNT_CASES:
        assert got[text] == (value, n, neg, inx), text


def test_null_amount_text_gives_nulls(spark):
    a = parse_amount(F.col("t"))
    r = _one_col(spark, [None]).select(a.value.alias("v"), a.not_numeral.alias("n")).first()
    assert r["v"] is None and r["n"] is None


ISO_CASES = [
    ("2025-03-01T09:15:00Z", dt.datetime(2025, 3, 1, 9, 15, tzinfo=UTC)),
    ("2025-03-01T01:15:00+03:00", dt.datetime(2025, 2, 28, 22, 15, tzinfo=UTC)),
    ("2025-03-01T01:15+19:00", dt.datetime(2025, 2, 28, 6, 15, tzinfo=UTC)),
    ("2025-03-01T01:15:00.500-23:59", dt.datetime(2025, 3, 2, 1, 14, 0, 500000, tzinfo=UTC)),
    ("2025-03-01T01:15:00+24:00", None),
    ("2025-03-01T09:15:00-02:30", dt.datetime(2025, 3, 1, 11, 45, tzinfo=UTC)),
    ("2025-03-01T09:15:00", dt.datetime(2025, 3, 1, 9, 15, tzinfo=UTC)),
    ("2025-03-01 09:15:00", dt.datetime(2025, 3, 1, 9, 15, tzinfo=UTC)),
    ("2025-03-01T09:15", dt.datetime(2025, 3, 1, 9, 15, tzinfo=UTC)),
    ("2025-03-01", dt.datetime(2025, 3, 1, tzinfo=UTC)),
    ("2025-03-01T09:15:00.123Z", dt.datetime(2025, 3, 1, 9, 15, 0, 123000, tzinfo=UTC)),
    ("2025-03-01T09:15:00.123456+00:00", dt.datetime(2025, 3, 1, 9, 15, 0, 123456, tzinfo=UTC)),
    ("2025-03-01T09:15:00.12Z", None),
    ("2025-02-30T10:00:00Z", None),
    ("2025-02-29T00:00:00Z", None),
    ("2024-02-29T00:00:00Z", dt.datetime(2024, 2, 29, tzinfo=UTC)),
    ("2025-03-01T24:00:00Z", None),
    ("2025-03-01T09:60:00Z", None),
    ("2025-03-01T09:15:60Z", None),
    ("now", None),
    ("yesterday", None),
    ("not-a-date", None),
    ("01/03/2025 09:15", None),
    ("2025", None),
    ("09:15:00", None),
    ("", None),
    ("2025-03-01T09:15:00Z\n", None),
]


def _instants(spark, parser, cases):
    df = _one_col(spark, [c[0] for c in cases])
    rows = df.select("t", F.unix_micros(parser(F.col("t"))).alias("us")).collect()
    return {r["t"]: r["us"] for r in rows}


def _micros(value: dt.datetime | None):
    if value is None:
        return None
    return (value - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)


def test_iso_times_parse_to_utc_instants(spark):
    got = _instants(spark, parse_iso_timestamp, ISO_CASES)
    for text, expected in ISO_CASES:
        assert got[text] == _micros(expected), text


EPOCH_CASES = [
    ("1709290800000", dt.datetime(2024, 3, 1, 11, 0, tzinfo=UTC)),
    ("1709290800123", dt.datetime(2024, 3, 1, 11, 0, 0, 123000, tzinfo=UTC)),
    ("1740825000", dt.datetime(1970, 1, 21, 3, 33, 45, tzinfo=UTC)),
    ("-1000", dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)),
    ("253402300799999", dt.datetime(9999, 12, 31, 23, 59, 59, 999000, tzinfo=UTC)),
    ("253402300800000", None),
    ("9223372036854775807", None),
    ("99999999999999999999", None),
    ("1.7409e12", None),
    ("abc", None),
    ("2025-03-01T09:15:00Z", None),
    ("", None),
    ("+1000", None),
]


def test_epoch_millis_parse_within_years_1_to_9999(spark):
    got = _instants(spark, parse_epoch_millis, EPOCH_CASES)
    for text, expected in EPOCH_CASES:
        assert got[text] == _micros(expected), text


DAY_FIRST_CASES = [
    ("01/03/2025 09:00", dt.datetime(2025, 3, 1, 9, 0, tzinfo=UTC)),
    ("1/3/2025 9:5", dt.datetime(2025, 3, 1, 9, 5, tzinfo=UTC)),
    ("31/12/2025 23:59", dt.datetime(2025, 12, 31, 23, 59, tzinfo=UTC)),
    ("31/02/2025 09:00", None),
    ("13/13/2025 10:00", None),
    ("01/03/2025 24:00", None),
    ("2025-03-01 09:00", None),
    ("01/03/25 09:00", None),
    ("01/03/2025  09:00", None),
    ("001/03/2025 09:00", None),
    ("", None),
]


def test_day_first_dates_parse_as_utc(spark):
    got = _instants(spark, parse_day_first, DAY_FIRST_CASES)
    for text, expected in DAY_FIRST_CASES:
        assert got[text] == _micros(expected), text


@pytest.mark.parametrize("text,ok", [
    ("SAR", True), ("ZZZ", True), ("ÄÖÜ", True), ("USD", True),
    ("US1", False), ("USD ", False), ("USD\n", False), ("US", False), ("INVALID", False), ("", False),
    ("S A", False),
])
def test_currency_shape_is_three_unicode_letters(spark, text, ok):
    r = _one_col(spark, [text]).select(currency_is_shaped(F.upper("t")).alias("ok")).first()
    assert r["ok"] is ok


def test_status_words_map_exactly(spark):
    words = {"approved": "completed", "declined": "failed", "pending": "pending"}
    df = _one_col(spark, ["approved", "APPROVED", "approved ", "declined", "pending", "", None])
    got = [r["s"] for r in df.select(map_words(F.col("t"), words).alias("s")).collect()]
    assert got == ["completed", None, None, "failed", "pending", None, None]


def test_derived_ids_are_sha256_in_uuid_layout(spark):
    df = spark.createDataFrame([("cards", "TXN-1"), ("cards", "TXN-1 "), ("transfers", "TXN-1")], "s string, i string")
    got = [r["e"] for r in df.select(derived_event_id(F.col("s"), F.col("i")).alias("e")).collect()]
    for (system, sid), eid in zip([("cards", "TXN-1"), ("cards", "TXN-1 "), ("transfers", "TXN-1")], got):
        h = hashlib.sha256(f"{system}|{sid}".encode()).hexdigest()[:32]
        assert eid == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"
    assert len(set(got)) == 3


def test_percentages_round_the_exact_ratio(spark):
    df = spark.createDataFrame([(1, 16), (1, 3), (2, 3), (0, 5), (5, 5), (1, 8), (3, 8), (1, 40), (1, 80)],
                               "p long, w long")
    rows = df.select(percent_half_up(F.col("p"), F.col("w"), 2).alias("up"),
                     percent_half_even(F.col("p"), F.col("w"), 1).alias("even")).collect()
    assert [r["up"] for r in rows] == [6.25, 33.33, 66.67, 0.0, 100.0, 12.5, 37.5, 2.5, 1.25]
    # 6.25 -> 6.2 (even), 12.5 -> 12.5, 37.5 -> 37.5, 1.25 -> 1.2 (even), 2.5 -> 2.5
    assert [r["even"] for r in rows] == [6.2, 33.3, 66.7, 0.0, 100.0, 12.5, 37.5, 2.5, 1.2]


def test_average_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.0050"), 1), (Decimal("2.0100"), 2), (Decimal("10.0000"), 3),
                                (Decimal("-1.0050"), 1)], "s decimal(28,4), n long")
    got = [r["a"] for r in df.select(average_half_up(F.col("s"), F.col("n"), 2).alias("a")).collect()]
    assert got == [1.01, 1.01, 3.33, -1.01]


def test_staged_amount_parse_agrees_with_the_column_parse(spark):
    from tallyline.functions.parsing import with_amount
    df = _one_col(spark, [c[0] for c in AMOUNT_CASES] + [None])
    staged = with_amount(df, "t", "_a_").collect()
    for row in staged:
        expected = next((c for c in AMOUNT_CASES if c[0] == row["t"]), None)
        if expected is None:
            assert row["_a_value"] is None and row["_a_not_numeral"] is None
            continue
        assert (row["_a_value"], row["_a_not_numeral"], row["_a_negative"], row["_a_inexact"]) == expected[1:], row["t"]
