"""Selecting rows by keys found elsewhere."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline.llm.tables import without


def test_only_rows_that_may_have_a_key_are_moved(spark):
    rows = spark.range(0, 4000, 1, 4).select(F.when(F.col("id") % 1000 > 0, F.col("id")).alias("id"), F.spark_partition_id().alias("was"))
    rows = rows.union(rows)
    left = without(rows, "id", spark.range(5, 4000, 100)).withColumn("part", F.spark_partition_id())
    found = left.collect()
    ids = [k if k % 1000 else None for k in range(4000) if k % 100 != 5]
    assert sorted((r["id"] or 0) for r in found) == sorted((k or 0) for k in ids * 2)
    moved = [r for r in found if r["part"] % 4 != r["was"] or r["part"] > 7]
    assert len(moved) < 80
