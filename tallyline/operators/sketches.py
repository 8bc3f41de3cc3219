"""Cheap approximate summaries over all history: distinct customers, amount quantiles, heavy hitters.

Sketch states are merged map-side, so each task sends one small state per group to the shuffle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .reports import counterparty_label

# HyperLogLog++ relative standard deviation; 1% keeps every estimate well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy; the rank error is at most 1/accuracy of the group's rows.
QUANTILE_ACCURACY = 1000


def approx_distinct_customers(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per UTC date and payment type (HyperLogLog++)."""
    return (events.groupBy(F.to_date("event_timestamp").alias("event_date"), "payment_type")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
            .orderBy("event_date", "payment_type"))


def approx_amount_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per currency; values are actual amounts."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (events.groupBy("currency").agg(q.alias("q"))
            .select("currency", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
            .orderBy("currency"))


def approx_top_counterparties(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Counterparty labels holding at least ``share`` of all counterparty rows.

    Label counts are combined map-side and only the per-label totals are shuffled, so the counts are
    exact and trivially within any error budget. The row total is a separate global count (a scalar), so
    no task ever holds all labels.
    """
    rows = events.where(F.col("counterparty_name").isNotNull() | F.col("counterparty_id").isNotNull())
    total = rows.count()
    counts = rows.groupBy(counterparty_label().alias("counterparty")).agg(F.count(F.lit(1)).alias("n"))
    ratio = Fraction(share).limit_denominator(10 ** 6)
    return (counts.where(F.col("n") * F.lit(ratio.denominator) >= F.lit(total * ratio.numerator))
            .select("counterparty", F.col("n").cast("double").alias("approx_count"))
            .orderBy(F.desc("approx_count"), "counterparty"))
