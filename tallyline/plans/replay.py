"""Repair dead letters with agreed text fixes and load the rows that then pass."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions.parsing import map_words
from ..operators.normalize import normalize_feed
from ..session import fresh_workspace
from ..sinks.writers import sink_dead_letter, write_table
from ..sources.feeds import FEEDS, FeedSpec

LANDED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Begins the load ids of replayed rows, which tell which dead letters have been loaded.
REPLAY = "replay-"


def _trimmed(cell: str) -> Column:
    return F.expr(f"trim(BOTH ' \\t\\n\\r' FROM `{cell}`)")


def repaired_rows(dead_letters: DataFrame, spec: FeedSpec) -> DataFrame:
    """One feed's dead letters as raw rows again, with white space around amount, currency, time and status removed and status
    words in the feed's own case. ``first_codes`` and ``record`` keep what the dead letter said."""
    cells = T.StructType([T.StructField(c, T.StringType()) for c in [*spec.columns, *spec.landing_columns]])
    raw = (dead_letters.where(F.col("source_system") == spec.source_system)
           .select(F.col("error_codes").alias("first_codes"), "record", F.from_json("record", cells).alias("cells"))
           .select("first_codes", "record", "cells.*"))
    own_case = map_words(F.lower(_trimmed(spec.status)), {word.lower(): word for word in spec.status_words})
    return raw.withColumns({
        **{c: _trimmed(c) for c in (spec.amount, spec.currency, spec.time) if c},
        spec.status: F.coalesce(own_case, _trimmed(spec.status)),
        "landed_at": F.to_timestamp("landed_at", LANDED_AT_FORMAT),
    })


def rejudged(dead_letters: DataFrame, feeds: tuple[FeedSpec, ...] = FEEDS) -> DataFrame:
    """Every dead letter repaired and judged again: the canonical event, ``first_codes``, ``error_codes`` and ``record``."""
    parts = []
    for spec in feeds:
        kept = replace(spec, landing_columns=(*spec.landing_columns, "first_codes", "record"))
        parts.append(normalize_feed(repaired_rows(dead_letters, spec), kept))
    return reduce(DataFrame.unionByName, parts)


def replay_dead_letters(spark: SparkSession, dead_letters: DataFrame, table_name: str, table_path: str, remaining_path: str,
                        feeds: tuple[FeedSpec, ...] = FEEDS) -> DataFrame:
    """Repair dead letters, append those that pass to the warehouse table, and write the others as dead letters again.

    A loaded row's ``load_id`` is made of its dead letter, and of a number where several are the same. Dead letters whose load ids
    are in the table already aren't loaded again, so a replay can be repeated, also after it broke off. Returns a row per dead
    letter: what it is, its codes before and after the repair, and the repaired values.
    """
    same = Window.partitionBy("source_system", "record").orderBy("record")
    judged = rejudged(dead_letters, feeds).withColumn("copy", F.row_number().over(same))
    staged = f"{fresh_workspace(spark, 'replay')}/judged"
    judged.write.parquet(staged)
    judged = spark.read.schema(judged.schema).parquet(staged)

    passed = F.size("error_codes") == 0
    load_id = F.concat(F.lit(REPLAY), F.sha2(F.concat_ws("|", "source_system", "record"), 256), F.lit("-"), F.col("copy"))
    loads = judged.where(passed).select(*S.CANONICAL_COLUMNS, load_id.alias("load_id"), F.current_timestamp().alias("loaded_at"))
    if spark.catalog.tableExists(table_name):
        done = spark.table(table_name).where(F.col("load_id").startswith(REPLAY)).select("load_id")
        loads = loads.join(done, "load_id", "left_anti").select(*S.WAREHOUSE_COLUMNS)
    write_table(loads, table_name, table_path, "append")
    sink_dead_letter(judged.where(~passed), remaining_path)
    return judged.select("source_system", "source_event_id", "file_name", "landed_at", F.col("first_codes").alias("error_codes"),
                         F.col("error_codes").alias("remaining_codes"), passed.alias("recovered"), "amount", "currency",
                         "event_timestamp", "status")
