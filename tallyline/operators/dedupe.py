"""Keep one row per source event: drop reload copies, and merge feed batches into the warehouse by key.

Both pick a winner per (source_system, source_event_id) with ``row_number() = 1`` over a window. Spark
plans this with a partial ``WindowGroupLimit`` before the shuffle, so each task forwards at most one row
per key: a source event repeated very often costs no more than one that appears once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S

SOURCE_KEY = ("source_system", "source_event_id")


def dedupe_reloads(events: DataFrame) -> DataFrame:
    """One row per source event: the copy of the earliest load, ties broken by the smaller event id."""
    w = Window.partitionBy(*SOURCE_KEY).orderBy(F.col("loaded_at").asc_nulls_last(), F.col("event_id").asc())
    return (events.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .select(*events.columns))


# After landing time and status, the rest of the row decides, so equal deliveries that differ elsewhere
# are still ordered the same way by the batch and the streaming versions.
TIE_BREAK = ("customer_id", "counterparty_id", "counterparty_name", "amount", "currency", "event_timestamp",
             "payment_method")


def delivery_order() -> list[Column]:
    """Order of deliveries of one source event: landing time, status, then the rest of the row."""
    return [F.col("landed_at"), F.col("status"), *[F.col(c) for c in TIE_BREAK],
            F.to_json("metadata")]


def latest_delivery(valid: DataFrame, keys: Sequence[str] = SOURCE_KEY) -> DataFrame:
    """Per source key, the latest-landed valid row; equal landing times keep the greater status."""
    w = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in delivery_order()])
    return valid.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def earliest_delivery(valid: DataFrame, keys: Sequence[str] = SOURCE_KEY) -> DataFrame:
    """Per source key, the earliest-landed valid row; equal landing times keep the lower status."""
    w = Window.partitionBy(*keys).orderBy(*[c.asc_nulls_first() for c in delivery_order()])
    return valid.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def upsert_events(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming valid events (with ``landed_at``) into stored events by source key.

    Per key, the latest-landed incoming row wins and replaces the stored row entirely; a key without
    incoming rows keeps its stored row of the latest load (ties: smaller event id). One row per key on
    either side. Merging the same batch again changes nothing.
    """
    stored_ts = F.col("loaded_at") if "loaded_at" in stored.columns else F.lit(None).cast("timestamp")
    old = stored.select(*S.CANONICAL_COLUMNS, F.lit(0).alias("_side"), stored_ts.alias("_ts"))
    new = incoming.select(*S.CANONICAL_COLUMNS, F.lit(1).alias("_side"), F.col("landed_at").alias("_ts"))
    both = old.unionByName(new)
    incoming_order = [F.when(F.col("_side") == 1, c).desc_nulls_last() for c in delivery_order()[1:]]
    w = Window.partitionBy(*SOURCE_KEY).orderBy(
        F.col("_side").desc(),
        F.col("_ts").desc_nulls_last(),
        *incoming_order,
        F.when(F.col("_side") == 0, F.col("event_id")).asc_nulls_last(),
    )
    return (both.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .select(*S.CANONICAL_COLUMNS))
