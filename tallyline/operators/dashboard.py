"""Dashboard panels: facets, bounds, coverage, KPIs, charts, the cross-product table and the preview.

Panels take the warehouse events and a ``FilterSet``. Small results reach the driver; event rows never do.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rounding import percent_half_even
from .filters import FACET_COLUMNS, NO_FILTER, FilterSet, filter_events, passes, with_view_columns
from .reports import is_completed, is_failed, is_pending, top_cross_product_customers

DEFAULT_PREVIEW_COLUMNS = ("event_id", "source_system", "customer_id", "amt", "currency", "status",
                           "payment_type", "event_date")


def events_view(events: DataFrame) -> DataFrame:
    """Every warehouse event with its UTC calendar date and the amount as a double."""
    return with_view_columns(events)


def facet_values(events: DataFrame) -> DataFrame:
    """Distinct non-null values of the four filter facets, as (facet, value) rows."""
    pairs = F.array(*[F.struct(F.lit(col).alias("facet"), F.col(col).cast("string").alias("value"))
                      for col in FACET_COLUMNS.values()])
    return (events.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
            .orderBy("facet", "value"))


def filter_bounds(events: DataFrame) -> DataFrame:
    """Earliest and latest UTC dates and the smallest and largest amount, as one row."""
    return events.agg(
        F.to_date(F.min("event_timestamp")).alias("min_date"),
        F.to_date(F.max("event_timestamp")).alias("max_date"),
        F.min("amount").cast("double").alias("min_amt"),
        F.max("amount").cast("double").alias("max_amt"),
    )


def filter_coverage(events: DataFrame, fs: FilterSet = NO_FILTER) -> DataFrame:
    """Rows passing ``fs`` against all rows, in one scan."""
    return events.agg(F.count_if(passes(fs)).alias("filtered_events"), F.count(F.lit(1)).alias("all_events"))


def kpi_summary(events: DataFrame, fs: FilterSet = NO_FILTER) -> DataFrame:
    """Headline counts per status and exact total volume of the passing rows; zeros when none pass."""
    return filter_events(events, fs).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(is_completed()).alias("completed"),
        F.count_if(is_failed()).alias("failed"),
        F.count_if(is_pending()).alias("pending"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("total_volume"),
    )


def volume_by_type(events: DataFrame, fs: FilterSet = NO_FILTER) -> DataFrame:
    """Exact total amount per payment type among passing rows, smallest first."""
    agg = filter_events(events, fs).groupBy("payment_type").agg(F.sum("amount").alias("exact"))
    return (agg.orderBy("exact", "payment_type")
            .select("payment_type", F.col("exact").cast("double").alias("total_amount")))


def daily_counts(events: DataFrame, fs: FilterSet = NO_FILTER) -> DataFrame:
    """Passing rows per UTC date, in date order; days without rows are absent."""
    return (filter_events(events, fs).groupBy("event_date").agg(F.count(F.lit(1)).alias("txn_count"))
            .orderBy("event_date"))


def status_distribution(events: DataFrame, fs: FilterSet = NO_FILTER) -> DataFrame:
    """Passing rows per status, most frequent first."""
    return (filter_events(events, fs).groupBy("status").agg(F.count(F.lit(1)).alias("txn_count"))
            .orderBy(F.desc("txn_count"), "status"))


def failure_rate_filtered(events: DataFrame, fs: FilterSet = NO_FILTER) -> DataFrame:
    """Failed share per source system among passing rows, to 1 place with halves to even."""
    agg = filter_events(events, fs).groupBy("source_system").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_failed()).alias("failed"))
    return (agg.select("source_system", percent_half_even(F.col("failed"), F.col("total"), 1)
                       .alias("failure_rate_pct"))
            .orderBy("source_system"))


def cross_product_filtered(events: DataFrame, fs: FilterSet = NO_FILTER, k: int = 15) -> DataFrame:
    """The ``k`` top-spending multi-product customers among passing rows."""
    return top_cross_product_customers(filter_events(events, fs), k)


def preview_events(events: DataFrame, fs: FilterSet = NO_FILTER,
                   columns: tuple[str, ...] = DEFAULT_PREVIEW_COLUMNS, rows: int = 100) -> DataFrame:
    """The first ``rows`` passing events in (event_timestamp, event_id) order, chosen columns only.

    Spark plans this as a top-k (``TakeOrderedAndProject``): each task keeps its own best ``rows``.
    """
    ordered = filter_events(events, fs).orderBy("event_timestamp", "event_id").limit(rows)
    return ordered.select(*columns)


# Saved filters are a small, fixed-size table. They are evaluated on a cube of the events: rows grouped by
# the four facets, the UTC date and the amount's position among all filters' amount bounds. Every filter
# treats all events of one cube cell alike, so the cube answers every filter exactly, and its size is
# bounded by the calendar and the value domains rather than by the number of events.
FILTERS_PER_PASS = 64


def _with_amount_cell(events: DataFrame, bounds: list[float]) -> DataFrame:
    """Add ``cell``, the position of the amount among the sorted distinct bounds, found by binary search.

    Each bound is a cell of its own, up to the next larger double. Two amounts of one cell compare the same way
    with every bound, so they pass or fail every amount range alike.
    """
    if not bounds:
        return events.withColumn("cell", F.lit(0.0))
    splits = sorted({-math.inf, math.inf, *bounds, *(math.nextafter(b, math.inf) for b in bounds)})
    search = Bucketizer(splits=splits, inputCol="_amount", outputCol="cell", handleInvalid="keep")
    return search.transform(events.withColumn("_amount", F.col("amount").cast("double")))


def kpi_by_saved_filter(spark: SparkSession, events: DataFrame, filters: DataFrame) -> DataFrame:
    """Headline KPIs for every saved filter at once; filters with no passing row get zeros.

    One scan of the events builds the cube (combined map-side, so only partial cells are shuffled); each
    filter is then a handful of conditional sums over the small cube, ``FILTERS_PER_PASS`` filters per pass.
    """
    rows = filters.orderBy("filter_id").collect()
    schema = ("filter_id bigint, total_events bigint, completed bigint, failed bigint, pending bigint, "
              "total_volume double")
    if not rows:
        return spark.createDataFrame([], schema)
    sets = [(row["filter_id"], FilterSet.from_mapping(row)) for row in rows]
    bounds = sorted({b for _, fs in sets for b in (fs.amount_min, fs.amount_max) if b is not None})
    cube = (_with_amount_cell(events, bounds).groupBy("source_system", "payment_type", "status", "currency",
                           F.to_date("event_timestamp").alias("event_date"), "cell")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("volume"), F.min("amount").alias("amount"))
            .withColumn("day_start", F.col("event_date").cast("timestamp")))
    if len(sets) > FILTERS_PER_PASS:
        cube = cube.persist()
    parts = []
    for start in range(0, len(sets), FILTERS_PER_PASS):
        chunk = sets[start:start + FILTERS_PER_PASS]
        # Each filter's condition is evaluated once per cube cell, as a column; the sums refer to it by name.
        flags = cube.select("n", "volume", "status", *[
            passes(fs, ts_col="day_start", amount_col="amount", pushdown=False).alias(f"p{i}") for i, (_, fs) in enumerate(chunk)])
        # The sums and the result rows hold only generated column names and integer ids, so they are written
        # as SQL expressions (one call each instead of one per Column operation).
        sums = []
        for i in range(len(chunk)):
            sums += [f"sum(if(p{i}, n, NULL)) AS t{i}",
                     f"sum(if(p{i} AND status = 'completed', n, NULL)) AS c{i}",
                     f"sum(if(p{i} AND status = 'failed', n, NULL)) AS f{i}",
                     f"sum(if(p{i} AND status = 'pending', n, NULL)) AS q{i}",
                     f"sum(if(p{i}, volume, NULL)) AS v{i}"]
        rows_sql = ", ".join(
            f"named_struct('filter_id', CAST({int(fid)} AS BIGINT), "
            f"'total_events', CAST(coalesce(t{i}, 0) AS BIGINT), 'completed', CAST(coalesce(c{i}, 0) AS BIGINT), "
            f"'failed', CAST(coalesce(f{i}, 0) AS BIGINT), 'pending', CAST(coalesce(q{i}, 0) AS BIGINT), "
            f"'total_volume', CAST(coalesce(v{i}, 0) AS DOUBLE))"
            for i, (fid, _) in enumerate(chunk))
        parts.append(flags.selectExpr(*sums).selectExpr(f"inline(array({rows_sql}))"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# DuckDB statements stating what the panels above return for the default filter set (no restriction), and
# the saved-filter KPIs; tests compare them with the panels.

_UTC_DATE = "CAST(timezone('UTC', event_timestamp) AS DATE)"

FACET_VALUES_SQL = """
SELECT DISTINCT facet, value FROM (
    SELECT 'source_system' AS facet, source_system AS value FROM payment_events
    UNION ALL SELECT 'payment_type', payment_type FROM payment_events
    UNION ALL SELECT 'status', status FROM payment_events
    UNION ALL SELECT 'currency', currency FROM payment_events
) WHERE value IS NOT NULL
ORDER BY facet, value
"""

FILTER_BOUNDS_SQL = """
SELECT CAST(timezone('UTC', MIN(event_timestamp)) AS DATE) AS min_date,
       CAST(timezone('UTC', MAX(event_timestamp)) AS DATE) AS max_date,
       CAST(MIN(amount) AS DOUBLE) AS min_amt, CAST(MAX(amount) AS DOUBLE) AS max_amt
FROM payment_events
"""

FILTER_COVERAGE_SQL = """
SELECT COUNT(*) AS filtered_events, COUNT(*) AS all_events FROM payment_events
"""

KPI_SUMMARY_SQL = """
SELECT COUNT(*) AS total_events, CAST(COUNT_IF(status = 'completed') AS BIGINT) AS completed,
       CAST(COUNT_IF(status = 'failed') AS BIGINT) AS failed, CAST(COUNT_IF(status = 'pending') AS BIGINT) AS pending,
       CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS total_volume
FROM payment_events
"""

VOLUME_BY_TYPE_SQL = """
SELECT payment_type, CAST(SUM(amount) AS DOUBLE) AS total_amount
FROM payment_events
GROUP BY payment_type
ORDER BY SUM(amount), payment_type
"""

DAILY_COUNTS_SQL = f"""
SELECT {_UTC_DATE} AS event_date, COUNT(*) AS txn_count
FROM payment_events
GROUP BY 1
ORDER BY event_date
"""

STATUS_DISTRIBUTION_SQL = """
SELECT status, COUNT(*) AS txn_count
FROM payment_events
GROUP BY status
ORDER BY txn_count DESC, status
"""

FAILURE_RATE_FILTERED_SQL = """
WITH c AS (
    SELECT source_system, COUNT(*) AS total, CAST(COUNT_IF(status = 'failed') AS BIGINT) AS failed
    FROM payment_events GROUP BY source_system
)
SELECT source_system,
       CAST((failed * 1000) // total
            + CASE WHEN 2 * ((failed * 1000) % total) > total THEN 1
                   WHEN 2 * ((failed * 1000) % total) = total AND ((failed * 1000) // total) % 2 = 1 THEN 1
                   ELSE 0 END AS DOUBLE) / 10 AS failure_rate_pct
FROM c
ORDER BY source_system
"""

TOP_CROSS_PRODUCT_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(DISTINCT payment_type) AS products, COUNT(event_id) AS txns,
       CAST(SUM(amount) AS DOUBLE) AS total_spend
FROM payment_events
WHERE status = 'completed'
GROUP BY customer_id
HAVING COUNT(DISTINCT payment_type) > 1
ORDER BY SUM(amount) DESC, customer_id
LIMIT 15
"""

KPI_BY_SAVED_FILTER_SQL = f"""
SELECT f.filter_id,
       COUNT(e.event_id) AS total_events,
       CAST(COALESCE(COUNT_IF(e.status = 'completed'), 0) AS BIGINT) AS completed,
       CAST(COALESCE(COUNT_IF(e.status = 'failed'), 0) AS BIGINT) AS failed,
       CAST(COALESCE(COUNT_IF(e.status = 'pending'), 0) AS BIGINT) AS pending,
       CAST(COALESCE(SUM(e.amount), 0) AS DOUBLE) AS total_volume
FROM saved_filters f
LEFT JOIN payment_events e ON
    (f.source_systems IS NULL OR list_contains(f.source_systems, e.source_system))
    AND (f.payment_types IS NULL OR list_contains(f.payment_types, e.payment_type))
    AND (f.statuses IS NULL OR list_contains(f.statuses, e.status))
    AND (f.currencies IS NULL OR list_contains(f.currencies, e.currency))
    AND ((f.date_from IS NULL AND f.date_to IS NULL)
         OR CAST(timezone('UTC', e.event_timestamp) AS DATE)
            BETWEEN COALESCE(f.date_from, f.date_to) AND COALESCE(f.date_to, f.date_from))
    AND (f.amount_min IS NULL OR CAST(e.amount AS DOUBLE) >= f.amount_min)
    AND (f.amount_max IS NULL OR CAST(e.amount AS DOUBLE) <= f.amount_max)
GROUP BY f.filter_id
"""
