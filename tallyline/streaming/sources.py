"""Streaming reads of landing folders: one folder per feed, one headed CSV file per delivery.

Files are picked up once, oldest modification time first, at most ``max_files_per_trigger`` per micro-batch
and feed. Columns bind by header name against the declared string schema: a file whose header does not
match is refused (``enforceSchema=false``) rather than bound by position. Each file is one delivery: its
file name becomes the ``file_name`` column, and each row carries its landing time as ``landed_at``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_utc
from ..sources.feeds import CSV_READ_NULL, FEEDS, FeedSpec

LANDED_AT = "landed_at"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def landing_schema(spec: FeedSpec) -> T.StructType:
    """Declared schema of a landing file: payload columns and the landing time, all as text."""
    fields = [T.StructField(c, T.StringType(), True) for c in spec.columns]
    fields.append(T.StructField(LANDED_AT, T.StringType(), True))
    return T.StructType(fields)


def feed_stream(spark: SparkSession, landing_root: str, spec: FeedSpec, max_files_per_trigger: int = 500,
                multi_line: bool = True) -> DataFrame:
    """A stream of raw rows of one feed, with ``file_name`` and a typed ``landed_at``."""
    ensure_utc(spark)
    raw = (spark.readStream.format("csv").schema(landing_schema(spec))
           .options(header=True, escape='"', multiLine=multi_line, enforceSchema=False, mode="FAILFAST",
                    maxFilesPerTrigger=max_files_per_trigger, emptyValue="", nullValue=CSV_READ_NULL)
           .load(f"{landing_root.rstrip('/')}/{spec.source_system}"))
    return raw.withColumns({LANDED_AT: F.to_timestamp(F.col(LANDED_AT), CSV_TIMESTAMP_FORMAT),
                            "file_name": F.col("_metadata.file_name")})


def feed_streams(spark: SparkSession, landing_root: str, max_files_per_trigger: int = 500
                 ) -> dict[str, DataFrame]:
    return {spec.source_system: feed_stream(spark, landing_root, spec, max_files_per_trigger) for spec in FEEDS}


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
