"""Ingest runs: feeds to the warehouse table, with dead letters, export and run statistics.

The run is one narrow stage per feed (scan, normalise, judge) feeding three writers. Row counts are taken
with ``DataFrame.observe`` while writing, so no extra scan is spent on statistics.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..operators.contracts import upgrade_with_records
from ..operators.normalize import normalize_all, normalize_feed, split_rejects, split_valid
from ..sinks.writers import sink_dead_letter, sink_parquet, sink_table, write_table
from ..sources.feeds import FEEDS, FeedSpec

STATS_SCHEMA = T.StructType([
    T.StructField("total", T.LongType()),
    T.StructField("valid", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
])


@dataclass(frozen=True)
class IngestPaths:
    """Where one ingest run writes: the warehouse table folder, its Parquet export and the dead letters."""

    table: str
    export: str
    dead_letters: str
    table_name: str = "payment_events_loaded"
    staging: str = ""

    @classmethod
    def under(cls, root: str, table_name: str = "payment_events_loaded") -> "IngestPaths":
        root = root.rstrip("/")
        return cls(f"{root}/table", f"{root}/export", f"{root}/dead_letters", table_name, f"{root}/_staged")


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_stats(raws: dict[str, DataFrame]) -> DataFrame:
    """Row accounting of a run over the feeds without writing: rows read, valid and rejected, run time."""
    annotated = normalize_all(raws, keep_landing=False)
    rejected = F.size("error_codes") > 0
    return annotated.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~rejected).alias("valid"),
        F.count_if(rejected).alias("errors"),
    ).withColumn("run_at", F.current_timestamp())


def ingest_feeds(spark: SparkSession, raws: dict[str, DataFrame], paths: IngestPaths,
                 mode: str = "overwrite") -> DataFrame:
    """Normalise, upgrade and validate every feed row; dead-letter failures; load and export valid rows.

    Feeds and their columns are checked when the raw frames are built, before anything is written. Rows
    are normalised once and staged as Parquet split by validity (``_valid=true|false``); the staged copy
    cuts the lineage, so both outputs come from the same judged rows and a lost executor re-reads the
    stage instead of re-parsing the feeds. One bad row never stops the batch. A rerun with the same input
    leaves table, export and dead letters unchanged, because event ids derive from the source keys and
    every output is replaced.
    """
    missing = [spec.source_system for spec in FEEDS if spec.source_system not in raws]
    if missing:
        raise ValueError(f"no rows given for the feeds {', '.join(missing)}")
    annotated = normalize_all(raws, keep_record=True).withColumn("_valid", F.size("error_codes") == 0)
    counts = Observation("ingest")
    staged_rows = annotated.observe(counts, F.count(F.lit(1)).alias("total"),
                                    F.count_if(F.col("_valid")).alias("valid"))
    staging = paths.staging or f"{paths.table.rstrip('/')}_staged"
    staged_rows.write.mode("overwrite").partitionBy("_valid").parquet(staging)
    n_total, n_valid = counts.get["total"], counts.get["valid"]
    staged = spark.read.schema(staged_rows.schema).parquet(staging)
    sink_dead_letter(split_rejects(staged.where(~F.col("_valid"))), paths.dead_letters)
    if n_valid > 0:
        write_table(split_valid(staged.where(F.col("_valid"))), paths.table_name, paths.table, mode)
        sink_parquet(spark.table(paths.table_name), paths.export)
    return spark.createDataFrame([(n_total, n_valid, n_total - n_valid, _utc_now())], STATS_SCHEMA)


def ingest_contract_records(spark: SparkSession, records: DataFrame, paths: IngestPaths) -> DataFrame:
    """Upgrade every contract record to version 2 (or flag it), dead-letter failures, load the valid ones.

    Returns the loaded table read back: canonical version-2 rows, repeats kept.
    """
    upgraded = upgrade_with_records(records).withColumn("_valid", F.size("error_codes") == 0)
    # Staged once, split by validity, so both sides come from the same judged records.
    staging = paths.staging or f"{paths.table.rstrip('/')}_staged"
    upgraded.write.mode("overwrite").partitionBy("_valid").parquet(staging)
    staged = spark.read.schema(upgraded.schema).parquet(staging)
    valid = staged.where(F.col("_valid")).select(*S.CANONICAL_COLUMNS)
    rejects = staged.where(~F.col("_valid")).select("source_system", "source_event_id", "error_codes", "record")
    sink_dead_letter(rejects, paths.dead_letters)
    if sink_table(valid, paths.table_name, paths.table, "overwrite"):
        return spark.table(paths.table_name).select(*S.CANONICAL_COLUMNS)
    return spark.createDataFrame([], S.CANONICAL_SCHEMA)


def ingest_declared_feed(spark: SparkSession, raw: DataFrame, spec: FeedSpec, paths: IngestPaths, mode: str = "overwrite") -> DataFrame:
    """Judge every row of a feed that the caller declared, load the valid ones and dead-letter the others.

    Missing columns are found before anything is written. Rows are judged once, into a staged table that both outputs are taken
    from. Returns that table: one canonical event with its error codes per raw row.
    """
    judged = normalize_feed(raw, spec, keep_record=True).withColumn("_valid", F.size("error_codes") == 0)
    judged.write.mode("overwrite").partitionBy("_valid").parquet(paths.staging)
    staged = spark.read.schema(judged.schema).parquet(paths.staging)
    sink_dead_letter(staged.where(~F.col("_valid")), paths.dead_letters)
    sink_table(split_valid(staged.where(F.col("_valid"))), paths.table_name, paths.table, mode)
    return staged.select(*S.CANONICAL_COLUMNS, "error_codes")
