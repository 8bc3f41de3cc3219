"""Writers for the warehouse table, Parquet exports, dead letters, CSV downloads and run reports.

Every writer is idempotent for a rerun with the same input: outputs are replaced, never appended, unless a
caller asks for append. Each returns the output read back with its declared schema, so a caller (or test)
sees exactly what was stored.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..operators.projections import METADATA_PREFIX, flat_metadata_columns, metadata_keys

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("source_system", T.StringType()),
    T.StructField("source_event_id", T.StringType()),
    T.StructField("error_codes", T.ArrayType(T.StringType())),
    T.StructField("record", T.StringType()),
])

RUN_REPORT_SCHEMA = T.StructType([
    T.StructField("valid", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("query_count", T.IntegerType()),
    T.StructField("queries", T.ArrayType(T.StringType())),
])

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Null marker used when reading CSV: an unquoted empty cell reads as null, a quoted "" as ''. (With the
# default marker '' both would read as null.)
CSV_READ_NULL = "\u0000"


def sink_table(df: DataFrame, table_name: str, path: str, mode: str = "overwrite") -> bool:
    """Load rows into the named table stored at ``path``; overwrite by default, append on request.

    A batch without rows leaves the table as it was (an empty load never replaces a good table). Returns
    whether anything was written.
    """
    if df.isEmpty():
        return False
    write_table(df, table_name, path, mode)
    return True


def write_table(df: DataFrame, table_name: str, path: str, mode: str = "overwrite") -> None:
    """Write rows to the named Parquet table at ``path`` without the empty-batch check."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported load mode {mode!r}")
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(table_name)


def read_table(spark: SparkSession, table_name: str) -> DataFrame:
    return spark.table(table_name)


def sink_parquet(df: DataFrame, path: str) -> DataFrame:
    """Publish all rows and columns as a Parquet snapshot that replaces whatever the folder held."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def export_by_date(events: DataFrame, path: str, max_records_per_file: int = 0) -> DataFrame:
    """Publish events as Parquet with one folder per UTC ``event_date``, replacing the previous export.

    No shuffle is added: each task writes the dates it holds (Spark sorts a task's rows by date so only one
    file is open at a time). Warehouse loads arrive in date order, so tasks hold few dates. Date filters on
    the export then read only their folders (partition pruning).
    """
    spark = events.sparkSession
    dated = events.withColumn("event_date", F.to_date("event_timestamp"))
    writer = dated.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("event_date")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)
    return spark.read.schema(dated.schema).parquet(path)


def sink_dead_letter(rejects: DataFrame, path: str) -> DataFrame:
    """Write rejected rows (ids, error codes, raw record text) as JSON Lines, replacing the previous
    output on every run; with no rejects the output is empty rather than stale."""
    spark = rejects.sparkSession
    out = rejects.select("source_system", "source_event_id", "error_codes", "record")
    out.write.mode("overwrite").json(path)
    return spark.read.schema(DEAD_LETTER_SCHEMA).json(path)


def sink_filtered_csv(filtered: DataFrame, path: str) -> DataFrame:
    """Export rows with all columns as headed CSV; metadata becomes JSON text.

    Texts are quoted with doubled quotes, so commas, quotes, newlines and outer spaces survive; a null is an empty cell
    and '' a quoted empty string, and both read back as they were. Read back with the stated types.
    """
    spark = filtered.sparkSession
    cols = [F.to_json(F.col(c)).alias(c) if dtype.startswith("map") else F.col(c) for c, dtype in filtered.dtypes]
    out = filtered.select(*cols)
    options = {"header": "true", "escape": '"', "timestampFormat": CSV_TIMESTAMP_FORMAT,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    out.write.mode("overwrite").options(**options).csv(path)
    return spark.read.schema(out.schema).options(multiLine="true", nullValue=CSV_READ_NULL, **options).csv(path)


def sink_run_report(spark: SparkSession, valid: int, errors: int, run_at, queries: Iterable[str],
                    path: str) -> DataFrame:
    """Write the run report (counts, run time, the names of the reports run) as one JSON object."""
    names = list(queries)
    row = spark.createDataFrame([(int(valid), int(errors), run_at, len(names), names)], RUN_REPORT_SCHEMA)
    row.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(RUN_REPORT_SCHEMA).json(path)


def sink_schema_evolution(events: DataFrame, path: str) -> DataFrame:
    """Append warehouse loads to flat Parquet storage whose columns widen when a load brings a new key.

    Each stored file holds only the metadata keys its load carries (``metadata__<key>`` columns). Loads are
    appended in order of load time; loads carrying exactly the same keys are appended in the same write, so
    the number of writes follows the number of distinct key sets, not the number of loads. A load with a new
    key widens the stored schema; reading with ``mergeSchema`` gives earlier rows null there.
    """
    spark = events.sparkSession
    keys_of_load = (events.groupBy("load_id")
                    .agg(F.min("loaded_at").alias("first_loaded_at"),
                         F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.map_keys("metadata")))))
                         .alias("keys"))
                    .persist())
    key_sets = (keys_of_load.groupBy("keys").agg(F.min("first_loaded_at").alias("first_loaded_at"))
                .orderBy("first_loaded_at").collect())
    base = [c for c in events.columns if c != "metadata"]
    try:
        for entry in key_sets:
            keys = list(entry["keys"])
            loads = keys_of_load.where(F.col("keys") == F.array(*[F.lit(k) for k in keys]).cast("array<string>"))
            batch = events.join(loads.select("load_id"), "load_id", "left_semi")
            flat = batch.select(*[F.col(c) for c in base], *flat_metadata_columns(keys))
            flat.write.mode("append").parquet(path)
    finally:
        keys_of_load.unpersist()
    order = metadata_keys(events)
    stored = spark.read.option("mergeSchema", "true").parquet(path)
    cols = []
    for name in events.columns:
        if name == "metadata":
            for k in order:
                col = METADATA_PREFIX + k
                cols.append(F.col(col) if col in stored.columns else F.lit(None).cast("string").alias(col))
        else:
            cols.append(F.col(name))
    return stored.select(*cols)


def canonical_read(spark: SparkSession, path: str) -> DataFrame:
    """Read a canonical-event Parquet folder with the declared schema."""
    return spark.read.schema(S.CANONICAL_SCHEMA).parquet(path)
