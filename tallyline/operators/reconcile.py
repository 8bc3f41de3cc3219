"""Reconcile the feeds with the warehouse: is every source event loaded, and loaded as delivered?

Each side is reduced to one row per source key first (the latest valid delivery; the latest load), then the
two are joined on the key with a full outer join, a sort-merge join on the key that AQE splits when one key
is hot. Every key lands in exactly one category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .dedupe import SOURCE_KEY, latest_delivery

CATEGORIES = ("missing_in_warehouse", "missing_in_feeds", "status_differs", "amount_differs", "matches")


def latest_load(events: DataFrame) -> DataFrame:
    """Per source key, the warehouse row of the latest load (ties: the smaller event id)."""
    w = Window.partitionBy(*SOURCE_KEY).orderBy(F.col("loaded_at").desc_nulls_last(), F.col("event_id").asc())
    return events.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def reconcile_feeds_to_warehouse(valid_feed_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Source events per (source system, category): missing on either side, or loaded with another status,
    amount or currency than last delivered, or matching.

    ``valid_feed_rows`` are canonical feed events that passed the contract, with ``landed_at``.
    """
    feed = latest_delivery(valid_feed_rows).select(
        *SOURCE_KEY, F.col("status").alias("feed_status"), F.col("amount").alias("feed_amount"),
        F.col("currency").alias("feed_currency"), F.lit(True).alias("in_feed"))
    stored = latest_load(events).select(
        *SOURCE_KEY, F.col("status").alias("wh_status"), F.col("amount").alias("wh_amount"),
        F.col("currency").alias("wh_currency"), F.lit(True).alias("in_warehouse"))
    joined = feed.join(stored, list(SOURCE_KEY), "full_outer")
    category = (F.when(F.col("in_warehouse").isNull(), F.lit("missing_in_warehouse"))
                .when(F.col("in_feed").isNull(), F.lit("missing_in_feeds"))
                .when(~F.col("feed_status").eqNullSafe(F.col("wh_status")), F.lit("status_differs"))
                .when(~F.col("feed_amount").eqNullSafe(F.col("wh_amount"))
                      | ~F.col("feed_currency").eqNullSafe(F.col("wh_currency")), F.lit("amount_differs"))
                .otherwise(F.lit("matches")))
    return (joined.groupBy("source_system", category.alias("category"))
            .agg(F.count(F.lit(1)).alias("events"))
            .orderBy("source_system", "category"))
