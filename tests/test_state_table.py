"""A table that takes in micro-batches: what each of them writes, and what is left of many."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.streaming import state
from tallyline.streaming.state import StateTable

SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.LongType())])


def _latest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


def _rows(spark, keys, value):
    return spark.range(keys).select(F.col("id").alias("key"), F.lit(value).cast("long").alias("value"))


def _stored(path):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names)


def test_a_micro_batch_writes_only_its_own_changes(spark, workdir):
    table = StateTable(spark, workdir, SCHEMA, _latest)
    table.merge(_rows(spark, 1000, 0), 0)
    before, own = table.merge(_rows(spark, 1, 1), 1)
    assert (before.count(), own.count()) == (1000, 1)
    assert spark.read.parquet(f"{workdir}/changes/batch_id=1").count() == 1
    assert sorted(map(tuple, table.current().collect())) == [(0, 1)] + [(k, 0) for k in range(1, 1000)]


def test_a_micro_batch_takes_one_spark_job(spark, workdir):
    table = StateTable(spark, workdir, SCHEMA, _latest)
    table.merge(_rows(spark, 100, 0), 0)
    spark.sparkContext.setJobGroup("one-batch", "a micro-batch")
    try:
        table.merge(_rows(spark, 100, 1), 1)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("one-batch")) == 1


def test_adding_a_micro_batch_reads_no_stored_rows(spark, workdir, monkeypatch):
    table, read = StateTable(spark, workdir, SCHEMA, _latest), []
    monkeypatch.setattr(table, "_read", lambda names: read.append(names))
    for batch in range(3):
        table.add(_rows(spark, 10, batch).coalesce(1), batch)
    assert not read
    monkeypatch.undo()
    assert sorted(map(tuple, table.current().collect())) == [(k, 2) for k in range(10)]


def test_replaced_rows_do_not_pile_up(spark, workdir):
    table = StateTable(spark, workdir, SCHEMA, _latest)
    for batch in range(36):
        table.merge(_rows(spark, 5, batch).coalesce(1), batch)
    assert sorted(map(tuple, table.current().collect())) == [(k, 35) for k in range(5)]
    assert _stored(workdir) < 30


def test_a_batch_that_is_tried_again_counts_once(spark, workdir):
    def total(rows):
        return rows.groupBy("key").agg(F.sum("value").alias("value"))

    for tries in range(2):
        table = StateTable(spark, workdir, SCHEMA, total)
        for batch in range(20 * tries, 20 * tries + 21):
            table.merge(_rows(spark, 2, 1).coalesce(1), batch)
    assert sorted(map(tuple, table.current().collect())) == [(0, 41), (1, 41)]


def test_a_micro_batch_that_reads_the_table_opens_few_folders(spark, workdir, monkeypatch):
    monkeypatch.setattr(state, "FEWEST_CHANGES", 2)
    table, opened = StateTable(spark, workdir, SCHEMA, _latest), []
    for batch in range(15):
        rows = spark.range(10 * batch, 10 * batch + 10).select(F.col("id").alias("key"), F.col("id").alias("value"))
        table.merge(rows.coalesce(1), batch)
        opened.append(len(table.sizes))
    assert max(opened) <= 3
    assert sorted(map(tuple, table.current().collect())) == [(k, k) for k in range(150)]
