"""Reporting jobs: the named report batch, the scheduled daily run, the dashboard refresh and ad-hoc SQL."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import dashboard as D
from ..operators.filters import NO_FILTER, FilterSet, filter_events, predicate
from ..operators.reports import NAMED_REPORTS, avg_amount_by_type
from ..sinks.writers import sink_filtered_csv, sink_run_report
from .ingest import IngestPaths, ingest_feeds

REPORT_COUNT_SCHEMA = T.StructType([T.StructField("report", T.StringType()),
                                    T.StructField("row_count", T.LongType())])

EVENTS_VIEW = "events"


# Independent small jobs (reports, panels) are submitted from a few threads at once; Spark schedules
# concurrent jobs of one application side by side, so short jobs overlap instead of queueing.
PARALLEL_JOBS = 4


def _write_and_count(df: DataFrame, path: str) -> int:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def _run_all(tasks: dict[str, Callable[[], int]]) -> list[tuple[str, int]]:
    """Run named zero-argument jobs concurrently; results keep the order of ``tasks``."""
    with ThreadPoolExecutor(max_workers=min(PARALLEL_JOBS, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return [(name, futures[name].result()) for name in tasks]


def report_batch(spark: SparkSession, events: DataFrame, out_dir: str) -> DataFrame:
    """Run the five named reports; each result is stored under ``out_dir/<report>`` and kept by name.

    Returns one row per report with the number of rows it returned.
    """
    root = out_dir.rstrip("/")
    tasks = {name: partial(_write_and_count, report(events), f"{root}/{name}") for name, report in NAMED_REPORTS.items()}
    return spark.createDataFrame(_run_all(tasks), REPORT_COUNT_SCHEMA)


def scheduled_daily_run(spark: SparkSession, raws: dict[str, DataFrame], events: DataFrame, out_dir: str,
                        run_date: dt.date | None = None) -> DataFrame:
    """The daily run: ingest the feeds, run the five reports over the warehouse, write the run report.

    All outputs of a day live under ``out_dir/<run date>`` and are replaced by a rerun of the same day, so a
    rerun changes nothing but the run time.
    """
    day = (run_date or dt.datetime.now(dt.timezone.utc).date()).isoformat()
    root = f"{out_dir.rstrip('/')}/run_date={day}"
    stats = ingest_feeds(spark, raws, IngestPaths.under(f"{root}/ingest")).first()
    report_batch(spark, events, f"{root}/reports")
    return sink_run_report(spark, stats["valid"], stats["errors"], stats["run_at"], NAMED_REPORTS.keys(),
                           f"{root}/run_report")


def register_events_view(events: DataFrame) -> None:
    """Register the unfiltered analytics view as ``events`` (all columns plus event_date and amt)."""
    D.events_view(events).createOrReplaceTempView(EVENTS_VIEW)


def adhoc_sql(spark: SparkSession, events: DataFrame, sql_text: str | None = None) -> DataFrame:
    """Run a user's read-only SQL query on the unfiltered ``events`` view; return its rows or its error.

    The text is first planned with ``DESCRIBE QUERY``, which accepts a single query and refuses commands,
    inserts and DDL, so nothing is executed eagerly before the check. This is a guard, not a sandbox. The query
    then runs once without output, so that errors in the data are returned too. Without a text, the answer is the
    average amount per payment type.
    """
    if sql_text is None:
        return avg_amount_by_type(events)
    register_events_view(events)
    try:
        spark.sql(f"DESCRIBE QUERY {sql_text}").collect()
        answer = spark.sql(sql_text)
        answer.write.format("noop").mode("overwrite").save()
        return answer
    except Exception as exc:  # the error is the user's answer
        message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
        return spark.createDataFrame([(message,)], "error string")


def dashboard_refresh(spark: SparkSession, events: DataFrame, fs: FilterSet = NO_FILTER,
                      out_dir: str | None = None) -> DataFrame:
    """Refresh every dashboard panel for one filter set and return (panel, row_count, refreshed_at) rows.

    The filtered events are persisted once and shared by all panels. With ``out_dir`` each panel's rows are
    stored under ``out_dir/<panel>`` and the CSV download is written too.
    """
    passing = events.where(predicate(fs)).persist(StorageLevel.MEMORY_AND_DISK)
    panels = {
        "facet_values": D.facet_values(events),
        "filter_bounds": D.filter_bounds(events),
        "filter_coverage": D.filter_coverage(events, fs),
        "kpi_summary": D.kpi_summary(passing),
        "volume_by_type": D.volume_by_type(passing),
        "daily_counts": D.daily_counts(passing),
        "status_distribution": D.status_distribution(passing),
        "failure_rate_filtered": D.failure_rate_filtered(passing),
        "top_cross_product_customers": D.cross_product_filtered(passing),
        "preview_events": D.preview_events(passing),
    }
    try:
        if out_dir:
            root = out_dir.rstrip("/")
            tasks = {name: partial(_write_and_count, panel, f"{root}/{name}") for name, panel in panels.items()}
            tasks["sink_filtered_csv"] = lambda: sink_filtered_csv(filter_events(passing), f"{root}/export_csv").count()
        else:
            tasks = {name: panel.count for name, panel in panels.items()}
        counts = _run_all(tasks)
    finally:
        passing.unpersist()
    return (spark.createDataFrame(counts, "panel string, row_count bigint")
            .withColumn("refreshed_at", F.current_timestamp()))
