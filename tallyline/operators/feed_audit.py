"""Data-quality audits of the raw feeds: how their texts parse, how status words map, how often and how late
rows are delivered, and which contract rules they break.

All audits share one per-feed projection (``audit_rows``) built from the feed specs, so the three feeds are
unioned into one narrow frame before any aggregation; every aggregate below is a single shuffle of partial
results (two for the distinct counts).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import derived_event_id
from ..functions.parsing import TIME_PARSERS, map_words, parse_amount, codes
from ..functions.rounding import int_div, percent_half_up
from ..schema import AMOUNT_NEGATIVE, AMOUNT_PRECISION, AMOUNT_TYPE_CODE
from ..sources.feeds import FEEDS, FeedSpec, check_columns
from .normalize import normalize_all


def _cell(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _audit_one(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    check_columns(raw, spec)
    payload = [c for c in spec.columns]
    landed = F.col("landed_at") if "landed_at" in raw.columns else F.lit(None).cast("timestamp")
    raw_status = _cell(spec.status)
    return raw.select(
        F.lit(spec.source_system).alias("source_system"),
        _cell(spec.source_id).alias("source_event_id"),
        _cell(spec.time).alias("raw_time"),
        TIME_PARSERS[spec.time_format](_cell(spec.time)).alias("event_timestamp"),
        _cell(spec.amount).alias("raw_amount"),
        raw_status.alias("raw_status"),
        map_words(raw_status, spec.status_words).alias("status"),
        # Payload identity: SHA-256 of the cells as a JSON array, so the shuffle carries 32 bytes per row instead
        # of the whole payload text.
        F.unhex(F.sha2(F.to_json(F.array(*[_cell(c) for c in payload])), 256)).alias("payload"),
        landed.alias("landed_at"),
    )


def audit_rows(raws: dict[str, DataFrame]) -> DataFrame:
    """One row per feed row of every feed given: ids, raw texts, parsed time and status, payload identity."""
    parts = [_audit_one(raws[s.source_system], s) for s in FEEDS if s.source_system in raws]
    return reduce(DataFrame.unionByName, parts)


def parse_feed_timestamps(raws: dict[str, DataFrame]) -> DataFrame:
    """The UTC instant each feed time text parses to, or null, with its UTC date."""
    rows = audit_rows(raws)
    return rows.select("source_system", "source_event_id", "raw_time", "event_timestamp",
                       F.to_date("event_timestamp").alias("event_date"),
                       F.col("event_timestamp").isNotNull().alias("parsed"))


def parse_feed_amounts(raws: dict[str, DataFrame]) -> DataFrame:
    """The exact decimal(18,4) value of each feed amount text, or which amount rules it breaks."""
    rows = audit_rows(raws)
    amount = parse_amount(F.col("raw_amount"))
    return rows.select(
        "source_system", "source_event_id", "raw_amount", amount.value.alias("amount"),
        codes((AMOUNT_NEGATIVE, amount.negative), (AMOUNT_PRECISION, amount.inexact),
              (AMOUNT_TYPE_CODE, amount.not_numeral)).alias("amount_codes"),
    )


def map_status(raws: dict[str, DataFrame]) -> DataFrame:
    """Row counts per (feed, raw status word) with the canonical status it maps to (null if unmapped)."""
    rows = audit_rows(raws)
    return (rows.groupBy("source_system", "raw_status")
            .agg(F.first("status").alias("status"), F.count(F.lit(1)).alias("row_count"))
            .orderBy("source_system", "raw_status"))


def assign_event_ids(raws: dict[str, DataFrame]) -> DataFrame:
    """The reproducible event id of every feed row, derived from its source system and source id."""
    rows = audit_rows(raws)
    return rows.select("source_system", "source_event_id",
                       derived_event_id(F.col("source_system"), F.col("source_event_id")).alias("event_id"))


def duplicate_delivery_report(raws: dict[str, DataFrame]) -> DataFrame:
    """Source events delivered more than once: deliveries, distinct payloads, landing span, status words.

    Two aggregation levels: (key, payload) groups first, then keys; both combine map-side, so a key
    delivered very often costs no more than its distinct payloads.
    """
    rows = audit_rows(raws)
    per_payload = rows.groupBy("source_system", "source_event_id", "payload").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.first("raw_status").alias("raw_status"),
    )
    per_key = per_payload.groupBy("source_system", "source_event_id").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_payloads"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
        F.array_sort(F.collect_set("raw_status")).alias("status_words"),
    )
    return per_key.where(F.col("deliveries") >= 2)


def status_transitions(raws: dict[str, DataFrame]) -> DataFrame:
    """How source events change canonical status between their first and last delivery, per feed.

    Among rows landing at the same instant, the lower raw status word counts as the earlier delivery.
    """
    rows = audit_rows(raws)
    order = F.struct("landed_at", "raw_status")
    per_key = rows.groupBy("source_system", "source_event_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(order).alias("first"), F.max(order).alias("last"))
    status_of = {s.source_system: s.status_words for s in FEEDS}

    def canonical(word: Column) -> Column:
        expr = F.lit(None).cast("string")
        for system, words in status_of.items():
            expr = F.when(F.col("source_system") == system, map_words(word, words)).otherwise(expr)
        return expr

    keyed = per_key.where(F.col("n") >= 2).select(
        "source_system",
        canonical(F.col("first.raw_status")).alias("from_status"),
        canonical(F.col("last.raw_status")).alias("to_status"),
    )
    return (keyed.where(~F.col("from_status").eqNullSafe(F.col("to_status")))
            .groupBy("source_system", "from_status", "to_status").agg(F.count(F.lit(1)).alias("event_count")))


def _delay_seconds(landed: Column, ts: Column) -> Column:
    """Whole seconds from ``ts`` to ``landed``, rounded down, computed exactly on microseconds."""
    return int_div(F.unix_micros(landed) - F.unix_micros(ts), F.lit(1000000)).cast("bigint")


def late_arrival_profile(raws: dict[str, DataFrame]) -> DataFrame:
    """How late feed rows land after their event time, per source system."""
    rows = audit_rows(raws).withColumn("delay", _delay_seconds(F.col("landed_at"), F.col("event_timestamp")))
    parsed = F.col("event_timestamp").isNotNull()
    return (rows.groupBy("source_system").agg(
        F.count_if(parsed).alias("parsed_rows"),
        F.count_if(~parsed).alias("unparsed_rows"),
        F.count_if(parsed & (F.col("delay") > 86400)).alias("late_1d"),
        F.count_if(parsed & (F.col("delay") > 604800)).alias("late_7d"),
        F.count_if(parsed & (F.col("delay") < 0)).alias("early_rows"),
        F.max(F.when(parsed, F.col("delay"))).alias("max_delay_seconds"),
    ).orderBy("source_system"))


def feed_quality_daily(raws: dict[str, DataFrame]) -> DataFrame:
    """Rows received, valid and rejected per feed and UTC landing day, with the reject rate."""
    annotated = normalize_all(raws)
    rejected = F.size("error_codes") > 0
    agg = annotated.groupBy("source_system", F.to_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(~rejected).alias("valid_rows"),
        F.count_if(rejected).alias("rejected_rows"))
    return (agg.withColumn("reject_rate_pct", percent_half_up(F.col("rejected_rows"), F.col("total_rows"), 2))
            .orderBy("source_system", "landing_date"))


def reject_reason_summary(raws: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per (feed, error code) and their share of all rows of that feed, in one scan.

    Each row contributes one null-coded entry (counting the feed's rows) plus one entry per code; the
    per-feed total then comes from the tiny aggregated result, not from a second scan.
    """
    annotated = normalize_all(raws)
    entries = annotated.select(
        "source_system",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("error_codes"))).alias("error_code"))
    counts = entries.groupBy("source_system", "error_code").agg(F.count(F.lit(1)).alias("rejected_rows"))
    per_feed = Window.partitionBy("source_system")
    total = F.max(F.when(F.col("error_code").isNull(), F.col("rejected_rows"))).over(per_feed)
    return (counts.withColumn("feed_rows", total).where(F.col("error_code").isNotNull())
            .select("source_system", "error_code", "rejected_rows",
                    (F.col("rejected_rows").cast("double") * 100.0 / F.col("feed_rows")).alias("share_pct"))
            .orderBy("source_system", "error_code"))


# DuckDB statement stating the status mapping above; tests compare it with ``map_status``.
MAP_STATUS_SQL = """
SELECT 'cards' AS source_system, COALESCE(txn_status, '') AS raw_status,
       CASE COALESCE(txn_status, '') WHEN 'approved' THEN 'completed' WHEN 'declined' THEN 'failed'
            WHEN 'pending' THEN 'pending' END AS status,
       COUNT(*) AS row_count
FROM card_feed GROUP BY 2
UNION ALL
SELECT 'transfers', COALESCE(state, ''),
       CASE COALESCE(state, '') WHEN 'COMPLETED' THEN 'completed' WHEN 'FAILED' THEN 'failed'
            WHEN 'PROCESSING' THEN 'pending' END,
       COUNT(*)
FROM transfer_feed GROUP BY 2
UNION ALL
SELECT 'bill_payments', COALESCE(payment_status, ''),
       CASE COALESCE(payment_status, '') WHEN 'success' THEN 'completed' WHEN 'failed' THEN 'failed'
            WHEN 'in_progress' THEN 'pending' END,
       COUNT(*)
FROM bill_feed GROUP BY 2
"""
