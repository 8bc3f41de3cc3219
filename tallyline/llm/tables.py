"""Helpers for intermediate tables and for selecting rows by keys found elsewhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes in a batch handed to a Python function; with the row limit it bounds what a worker holds at once.
BATCH_BYTES = 16 << 20
#: 64-bit cells of a key filter: at most 16 MB, whatever the number of keys.
FILTER_CELLS = 1 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes as well as by rows, since texts differ in length by orders of magnitude."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table below ``folder`` (shared by all executors) and read it back; what follows doesn't compute it anew."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _cell(c: Column) -> Column:
    return F.pmod(F.xxhash64(c), F.lit(FILTER_CELLS))


def _bit(c: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(c), F.lit(64)))


def _key_filter(keys: DataFrame) -> DataFrame:
    key = F.col(keys.columns[0])
    return F.broadcast(keys.groupBy(_cell(key).alias("_cell")).agg(F.bit_or(_bit(key)).alias("_bits")))


def likely_in(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Keep the rows whose ``column`` is in ``keys`` (one column), and a few others, without a shuffle of ``df``.

    The keys set bits in a table of ``FILTER_CELLS`` cells, which is small enough to broadcast for any number of keys.
    No row with a key is lost; the more keys, the more other rows pass, so an exact join must follow.
    """
    return (df.withColumn("_cell", _cell(F.col(column))).join(_key_filter(keys), "_cell")
            .where(F.col("_bits").bitwiseAND(_bit(F.col(column))) != 0).drop("_cell", "_bits"))


def without(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Leave out the rows whose ``column`` is in ``keys`` (one column of that name). Only these and a few others are shuffled."""
    marked = df.withColumn("_cell", _cell(F.col(column))).join(_key_filter(keys), "_cell", "left")
    likely = F.coalesce(F.col("_bits").bitwiseAND(_bit(F.col(column))) != 0, F.lit(False))
    checked = marked.where(likely).join(keys.hint("shuffle_hash"), column, "left_anti")
    return marked.where(~likely).select(*df.columns).union(checked.select(*df.columns))


def hash_sample(df: DataFrame, id_column: str, rows: int) -> DataFrame:
    """About ``rows`` rows, or all if there are fewer: those whose ids have the smallest hashes, so the same on every run."""
    rank = F.xxhash64(F.col(id_column), F.lit(5))
    last = df.select(rank.alias("rank")).orderBy("rank").limit(rows).agg(F.max("rank")).first()[0]
    return df.where(rank <= F.lit(last)) if last is not None else df.limit(0)


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew so that all rows of one ``unit`` come together; a unit must fit in memory."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        units = batch.column("unit").to_numpy()
        last = int(np.searchsorted(units, units[-1]))
        if last:
            yield pa.concat_batches([*waiting, batch.slice(0, last)])
            waiting = []
        elif waiting and waiting[-1].column("unit")[0].as_py() != units[-1]:
            yield pa.concat_batches(waiting)
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.concat_batches(waiting)


def unit_starts(units: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end."""
    return np.append(np.flatnonzero(np.diff(units, prepend=units[0] - 1)), len(units))
