"""Structured Streaming jobs over landing folders of feed files.

Each job runs with ``trigger(availableNow=True)``: it processes every file that has landed since its last
run, in micro-batches, and stops; run it on a schedule or switch the trigger to ``processingTime`` for a
continuous job. Progress lives in the checkpoint folder, so a stopped or failed job resumes where it was.

Sinks are written per micro-batch with ``foreachBatch`` into ``batch_id=<n>`` folders that a retried batch
overwrites, which makes every sink exactly-once. Jobs that keep a current result merge each micro-batch into a
``StateTable``, which costs as much as the micro-batch is large and keeps no long history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..operators.dedupe import earliest_delivery, latest_delivery
from ..operators.normalize import normalize_feed
from ..sinks.writers import DEAD_LETTER_SCHEMA
from ..sources.feeds import FEEDS
from .sources import feed_streams, union_all
from .state import StateTable

BATCH = "batch_id"


@dataclass(frozen=True)
class StreamPaths:
    """Output and progress folders of one streaming job."""

    root: str

    def out(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.out("_checkpoint")


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def annotated_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int = 500,
                     keep_record: bool = False) -> DataFrame:
    """Every landed feed row normalised and judged, with its landing columns."""
    streams = feed_streams(spark, landing_root, max_files_per_trigger)
    parts = [normalize_feed(streams[spec.source_system], spec, keep_record) for spec in FEEDS]
    return union_all(parts)


def valid_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int = 500) -> DataFrame:
    """The valid rows. Spark would push the condition below the parsing steps and repeat them in it, but not below ``inline``."""
    annotated = annotated_stream(spark, landing_root, max_files_per_trigger)
    judged = annotated.select(F.inline(F.array(F.struct(*annotated.columns))))
    return judged.where(F.size("error_codes") == 0).select(*S.CANONICAL_COLUMNS, "landed_at")


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(_batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """All micro-batch outputs under ``path`` (with their ``batch_id``); empty if none was written."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Nothing has been written yet.
        return spark.createDataFrame([], full)


# Ingest ---------------------------------------------------------------------------------------------------

def _ingest_batch(batch: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = batch.where(F.size("error_codes") == 0).select(*S.CANONICAL_COLUMNS)
        rejects = batch.where(F.size("error_codes") > 0).select(
            "source_system", "source_event_id", "error_codes", "record")
        _write_batch(valid, paths.out("table"), batch_id)
        _write_batch(rejects, paths.out("dead_letters"), batch_id, "json")
    finally:
        batch.unpersist()


def stream_ingest(spark: SparkSession, landing_root: str, out_root: str, max_files_per_trigger: int = 500
                  ) -> DataFrame:
    """Normalise and validate newly landed feed files; load valid rows and dead-letter the rest.

    Returns the loaded table: every valid row of every file processed so far, across restarts.
    """
    paths = StreamPaths(out_root)
    annotated = annotated_stream(spark, landing_root, max_files_per_trigger, keep_record=True)
    _run(annotated.writeStream.foreachBatch(lambda df, bid: _ingest_batch(df, bid, paths)), paths.checkpoint)
    return read_batches(spark, paths.out("table"), S.CANONICAL_SCHEMA).drop(BATCH)


def stream_dead_letters(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, StreamPaths(out_root).out("dead_letters"), DEAD_LETTER_SCHEMA, "json").drop(BATCH)


# Current results ------------------------------------------------------------------------------------------

VOLUME_KEYS = ["payment_date", "payment_type", "currency"]
VOLUME_STATE = T.StructType([
    T.StructField("payment_date", T.DateType()), T.StructField("payment_type", T.StringType()),
    T.StructField("currency", T.StringType()), T.StructField("txn_count", T.LongType()),
    T.StructField("exact_total", T.DecimalType(28, 4)),
])


def stream_daily_volume(spark: SparkSession, landing_root: str, out_root: str, max_files_per_trigger: int = 500
                        ) -> DataFrame:
    """Daily count and exact total per payment type and currency, kept current as files land.

    A late row updates its own day however late it lands. The table holds one small row per (day, type, currency), so it is
    bounded by the calendar, not by the data volume.
    """
    paths = StreamPaths(out_root)

    def total(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*VOLUME_KEYS).agg(F.sum("txn_count").alias("txn_count"),
                                              F.sum("exact_total").cast("decimal(28,4)").alias("exact_total"))

    state = StateTable(spark, paths.out("daily_volume"), VOLUME_STATE, total)

    def merge(batch: DataFrame, batch_id: int) -> None:
        counted = (batch.groupBy(F.to_date("event_timestamp").alias("payment_date"), "payment_type", "currency")
                   .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("exact_total")))
        state.add(counted, batch_id)

    _run(valid_stream(spark, landing_root, max_files_per_trigger).writeStream.foreachBatch(merge), paths.checkpoint)
    return state.current().select(*VOLUME_KEYS, "txn_count", F.col("exact_total").cast("double").alias("total_amount"))


ALERT_KEYS = ["source_system", "window_start"]
ALERT_STATE = T.StructType([
    T.StructField("source_system", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("total", T.LongType()), T.StructField("failed", T.LongType()),
])


def _alert_condition(total: Column, failed: Column, min_total: int, min_rate: float) -> Column:
    return (total >= min_total) & F.coalesce(F.try_divide(failed, total) >= F.lit(min_rate), F.lit(False))


def stream_failure_alerts(spark: SparkSession, landing_root: str, out_root: str, min_total: int = 20,
                          min_rate: float = 0.25, max_files_per_trigger: int = 500) -> DataFrame:
    """Alerts for (source system, UTC hour) groups whose failure rate crosses ``min_rate``.

    Late rows count toward their own hour. A group is written to ``alerts`` by the micro-batch that takes it over the threshold,
    and again only if it has been below since. Returns the groups above the threshold now.
    """
    paths = StreamPaths(out_root)
    over = _alert_condition(F.col("total"), F.col("failed"), min_total, min_rate)
    was_over = _alert_condition(F.col("old_total"), F.col("old_failed"), min_total, min_rate)
    sums = [F.sum("total").alias("total"), F.sum("failed").alias("failed")]
    state = StateTable(spark, paths.out("failure_rates"), ALERT_STATE, lambda rows: rows.groupBy(*ALERT_KEYS).agg(*sums))

    def merge(batch: DataFrame, batch_id: int) -> None:
        counted = (batch.groupBy("source_system", F.window("event_timestamp", "1 hour").start.alias("window_start"))
                   .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "failed").alias("failed")))
        before, new = state.merge(counted, batch_id)
        rows = (before.withColumns({"old_total": F.col("total"), "old_failed": F.col("failed")})
                .unionByName(new.withColumns({"old_total": F.lit(0), "old_failed": F.lit(0)})))
        counts = rows.groupBy(*ALERT_KEYS).agg(*sums, F.sum("old_total").alias("old_total"), F.sum("old_failed").alias("old_failed"))
        _write_batch(counts.where(over & ~was_over).drop("old_total", "old_failed"), paths.out("alerts"), batch_id)

    _run(valid_stream(spark, landing_root, max_files_per_trigger).writeStream.foreachBatch(merge), paths.checkpoint)
    return state.current().where(over).select(*ALERT_KEYS, "total", "failed", (F.col("failed") / F.col("total")).alias("failure_rate"))


def stream_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """Every alert that was raised, with the micro-batch that raised it and the counts at that time."""
    return read_batches(spark, StreamPaths(out_root).out("alerts"), ALERT_STATE)


EVENT_STATE = T.StructType([T.StructField(n, t) for n, t in [*S.CANONICAL_FIELDS, ("landed_at", T.TimestampType())]])


def _keep_one_per_key(spark: SparkSession, landing_root: str, out_root: str, winner: Callable[[DataFrame], DataFrame],
                      max_files_per_trigger: int) -> DataFrame:
    paths = StreamPaths(out_root)
    state = StateTable(spark, paths.out("events"), EVENT_STATE, winner)

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.add(batch, batch_id)

    _run(valid_stream(spark, landing_root, max_files_per_trigger).writeStream.foreachBatch(merge), paths.checkpoint)
    return state.current()


def stream_dedupe_events(spark: SparkSession, landing_root: str, out_root: str, max_files_per_trigger: int = 500
                         ) -> DataFrame:
    """Each source event once: its earliest-landed valid row (equal times: the lower status).

    Events seen before are in the table across micro-batches and restarts, so repeats and re-sends are dropped however late
    they arrive.
    """
    return _keep_one_per_key(spark, landing_root, out_root, earliest_delivery, max_files_per_trigger)


def stream_status_upsert(spark: SparkSession, landing_root: str, out_root: str, max_files_per_trigger: int = 500
                         ) -> DataFrame:
    """The latest state of every source event: its latest-landed valid row (equal times: greater status)."""
    return _keep_one_per_key(spark, landing_root, out_root, latest_delivery, max_files_per_trigger)


# Late-row quarantine --------------------------------------------------------------------------------------

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_system", T.StringType()), T.StructField("source_event_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("delay_seconds", T.LongType()),
])


def stream_late_quarantine(spark: SparkSession, landing_root: str, out_root: str,
                           max_lateness: dt.timedelta = dt.timedelta(days=7), max_files_per_trigger: int = 500
                           ) -> DataFrame:
    """Divert rows landing more than ``max_lateness`` after their event time to a quarantine output; every
    other row continues to the ingest (valid rows loaded, the rest dead-lettered). Returns the quarantine."""
    paths = StreamPaths(out_root)
    limit_micros = int(max_lateness.total_seconds() * 1_000_000)
    lateness = F.unix_micros("landed_at") - F.unix_micros("event_timestamp")
    late = F.coalesce(F.col("event_timestamp").isNotNull() & (lateness > F.lit(limit_micros)), F.lit(False))
    stream = annotated_stream(spark, landing_root, max_files_per_trigger, keep_record=True).withColumn("_late", late)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            micros = F.unix_micros("landed_at") - F.unix_micros("event_timestamp")
            quarantined = batch.where("_late").select(
                "source_system", "source_event_id", "event_timestamp", "landed_at",
                ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long").alias("delay_seconds"))
            _write_batch(quarantined, paths.out("quarantine"), batch_id)
            _ingest_batch(batch.where(~F.col("_late")).drop("_late"), batch_id, paths)
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(route), paths.checkpoint)
    return read_batches(spark, paths.out("quarantine"), QUARANTINE_SCHEMA).drop(BATCH)
