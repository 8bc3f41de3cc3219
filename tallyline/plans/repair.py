"""Guarded loads and repairs: hold back broken deliveries, and replace single days of the warehouse."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators.normalize import split_rejects, split_valid
from ..sinks.writers import sink_dead_letter, sink_parquet, write_table
from .ingest import IngestPaths


def gated_ingest(spark: SparkSession, judged: DataFrame, paths: IngestPaths, quarantine: str,
                 most_rejected: str | Decimal = "0.2") -> DataFrame:
    """Load deliveries of which at most the share ``most_rejected`` of rows is bad, and hold the others back whole.

    ``judged`` holds normalised feed rows with their raw ``record`` and ``file_name``. Of an accepted delivery, valid rows go to the
    warehouse table and the others to dead letters. Of a held one, every raw row goes to ``quarantine``. Returns one row per delivery.
    Rows are judged once, into a staged table. Every output is replaced, so a rerun loads nothing twice.
    """
    judged.write.mode("overwrite").parquet(paths.staging)
    staged = spark.read.schema(judged.schema).parquet(paths.staging)
    limit = Fraction(str(most_rejected))
    bad = F.count_if(F.size("error_codes") > 0)
    total = F.count(F.lit(1))
    accepted = F.col("rejected_rows") * limit.denominator <= F.col("total_rows") * limit.numerator
    counts = staged.groupBy("source_system", "file_name").agg(total.alias("total_rows"), bad.alias("rejected_rows"))
    deliveries = sink_parquet(counts.withColumn("accepted", accepted).withColumn(
        "loaded_rows", F.when(accepted, F.col("total_rows") - F.col("rejected_rows")).otherwise(F.lit(0).cast("bigint"))),
        f"{quarantine.rstrip('/')}_deliveries")

    verdicts = deliveries.select(F.col("source_system").alias("_system"), F.col("file_name").alias("_file"), "accepted")
    gated = staged.join(verdicts, (F.col("source_system") == F.col("_system")) & F.col("file_name").eqNullSafe(F.col("_file")))
    passed, held = gated.where("accepted"), gated.where("NOT accepted")
    write_table(split_valid(passed), paths.table_name, paths.table)
    sink_dead_letter(split_rejects(passed), paths.dead_letters)
    sink_parquet(held.select("source_system", "file_name", "landed_at", "record"), quarantine)
    return deliveries


def backfill_days(spark: SparkSession, fresh: DataFrame, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Replace the days from ``first`` to ``last`` of the warehouse stored by ``event_date`` at ``path`` with the fresh valid rows.

    Only the folders of days with fresh rows are written anew; a day without any keeps its rows, and so do all other days. A rerun
    with the same rows changes nothing. Returns the whole warehouse.
    """
    day = F.to_date("event_timestamp")
    dated = fresh.select(*S.CANONICAL_COLUMNS, day.alias("event_date")).where(F.col("event_date").between(F.lit(first), F.lit(last)))
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)
    return spark.read.schema(dated.schema).parquet(path).select(*S.CANONICAL_COLUMNS)
