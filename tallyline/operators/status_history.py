"""The status of every source event over time, from the warehouse and from feed deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .dedupe import SOURCE_KEY, upsert_events


def observations(events: DataFrame, valid_deliveries: DataFrame) -> DataFrame:
    """What status each source event was seen to have, and when: at a load or at a landing."""
    return (events.select(*SOURCE_KEY, "status", F.col("loaded_at").alias("seen_at"))
            .unionByName(valid_deliveries.select(*SOURCE_KEY, "status", F.col("landed_at").alias("seen_at"))))


def status_periods(seen: DataFrame) -> DataFrame:
    """Merge observations into periods without gaps or overlaps: ``status``, ``valid_from``, ``valid_to`` (null: still valid).

    Of several statuses at one instant the greatest counts. An observation that repeats the status before it adds nothing; a
    status that comes back begins a new period. Repeats are reduced within tasks before the shuffle.
    """
    instants = seen.groupBy(*SOURCE_KEY, "seen_at").agg(F.max("status").alias("status"))
    in_time = Window.partitionBy(*SOURCE_KEY).orderBy("seen_at")
    changes = instants.withColumn("previous", F.lag("status").over(in_time)).where(~F.col("status").eqNullSafe(F.col("previous")))
    return changes.select(*SOURCE_KEY, "status", F.col("seen_at").alias("valid_from"), F.lead("seen_at").over(in_time).alias("valid_to")
                          ).withColumn("is_current", F.col("valid_to").isNull())


def status_as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The status that each source event was known to have at an instant; events not yet seen then are missing."""
    at = F.lit(instant)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*SOURCE_KEY, "status")


def stuck_pending_payments(events: DataFrame, valid_deliveries: DataFrame, reviewed_at: dt.datetime,
                           patience: dt.timedelta = dt.timedelta(days=3)) -> DataFrame:
    """Payments whose latest known status is still pending more than ``patience`` after they were made."""
    waited = F.unix_micros(F.lit(reviewed_at)) - F.unix_micros("event_timestamp")
    day = dt.timedelta(days=1) // dt.timedelta(microseconds=1)
    return (upsert_events(events, valid_deliveries).where(F.col("status") == "pending")
            .where(waited > patience // dt.timedelta(microseconds=1))
            .select(*SOURCE_KEY, "customer_id", "amount", "currency", "event_timestamp",
                    F.call_function("div", waited, F.lit(day)).alias("days_pending")))
