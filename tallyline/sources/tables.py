"""Readers for the warehouse tables kept as Parquet in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a Parquet table. Filters and column choices made later are pushed into this scan by Catalyst."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def payment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse table of validated canonical events from earlier loads."""
    return read_table(spark, tables_dir, "payment_events")


def payment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract records from upstream producers, of mixed contract versions."""
    return read_table(spark, tables_dir, "payment_records")


def saved_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard filter sets saved by users."""
    return read_table(spark, tables_dir, "saved_filters")
