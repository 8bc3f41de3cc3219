"""Reports over the warehouse table.

Each report is a ``DataFrame -> DataFrame`` function. Sums are taken exactly in decimal and turned into
doubles last. Grouping keys are low-cardinality (dates, types, currencies) or customers; Spark's partial
(map-side) aggregation combines rows before the shuffle, which also absorbs a hot customer. Distinct counts
are written as two explicit aggregation levels so every level stays a code-generated hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rounding import average_half_up, percent_half_up


def is_failed() -> Column:
    return F.col("status") == "failed"


def is_completed() -> Column:
    return F.col("status") == "completed"


def is_pending() -> Column:
    return F.col("status") == "pending"


def _utc_date(col: str = "event_timestamp") -> Column:
    return F.to_date(F.col(col))


def _dsum(col: str | Column = "amount") -> Column:
    """Exact decimal sum turned into a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast("double")


def counterparty_label() -> Column:
    """Counterparty label: the name when not null ('' included), else the id."""
    return F.coalesce(F.col("counterparty_name"), F.col("counterparty_id"))


def daily_volume(events: DataFrame) -> DataFrame:
    """Count and exact total per UTC date, payment type and currency; currencies are never mixed."""
    return (
        events.groupBy(_utc_date().alias("payment_date"), "payment_type", "currency")
        .agg(F.count(F.lit(1)).alias("txn_count"), _dsum().alias("total_amount"))
        .orderBy("payment_date", "payment_type", "currency")
    )


def failure_rate_by_source(events: DataFrame) -> DataFrame:
    """Failed share of all rows per source system as a percentage (2 places, half up), worst first."""
    agg = events.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_failed()).alias("failed"))
    return (agg.withColumn("failure_rate_pct", percent_half_up(F.col("failed"), F.col("total"), 2))
            .orderBy(F.desc("failure_rate_pct"), "source_system"))


def failure_rate_daily_by_source(events: DataFrame) -> DataFrame:
    """Failure rate per UTC date and source system, the trend behind the health report."""
    agg = events.groupBy(_utc_date().alias("event_date"), "source_system").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_failed()).alias("failed"))
    return (agg.withColumn("failure_rate_pct", percent_half_up(F.col("failed"), F.col("total"), 2))
            .orderBy("event_date", "source_system"))


def counterparty_rows(events: DataFrame) -> DataFrame:
    """The rows with a counterparty, labelled as ``counterparty``."""
    return (events.where(F.col("counterparty_name").isNotNull() | F.col("counterparty_id").isNotNull())
            .withColumn("counterparty", counterparty_label()))


def top_counterparties(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (counterparty, payment type) pairs with the largest exact total; ties by lower labels."""
    agg = counterparty_rows(events).groupBy("counterparty", "payment_type").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("exact_total"))
    return (agg.orderBy(F.desc("exact_total"), "counterparty", "payment_type").limit(k)
            .select("counterparty", "payment_type", "txn_count",
                    F.col("exact_total").cast("double").alias("total_amount")))


def counterparty_activity(events: DataFrame) -> DataFrame:
    """Full league table per (counterparty, payment type): activity, reach, amounts and active dates.

    Distinct customers are counted in two levels: (label, type, customer) first, then (label, type).
    """
    rows = counterparty_rows(events)
    per_customer = rows.groupBy("counterparty", "payment_type", "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total"),
        F.sum(F.when(is_completed(), F.col("amount"))).alias("completed"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
    )
    return per_customer.groupBy("counterparty", "payment_type").agg(
        F.sum("n").alias("txn_count"),
        F.count("customer_id").alias("customers"),
        F.sum("total").cast("double").alias("total_amount"),
        F.coalesce(F.sum("completed"), F.lit(0)).cast("double").alias("completed_amount"),
        F.to_date(F.min("first_ts")).alias("first_date"),
        F.to_date(F.max("last_ts")).alias("last_date"),
    ).select("counterparty", "payment_type", F.col("txn_count").cast("bigint").alias("txn_count"),
             "customers", "total_amount", "completed_amount", "first_date", "last_date")


def product_adoption_paths(events: DataFrame) -> DataFrame:
    """In which order customers complete their first payment of each type, with the number of customers on each path and the
    mean number of days from the first type to the second."""
    adopted = events.where(is_completed()).groupBy("customer_id", "payment_type").agg(F.min("event_timestamp").alias("since"))
    steps = adopted.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("since", "payment_type"))).alias("steps"))
    second = F.unix_micros(F.try_element_at("steps", F.lit(2))["since"]) - F.unix_micros(F.col("steps")[0]["since"])
    return (steps.groupBy(F.array_join("steps.payment_type", " > ").alias("path"))
            .agg(F.count(F.lit(1)).alias("customers"), (F.avg(second) / 86_400_000_000).alias("avg_days_to_second")))


def currency_breakdown(events: DataFrame) -> DataFrame:
    """Count, exact total, mean, min and max amount per currency; largest total first."""
    agg = events.groupBy("currency").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("exact_total"),
        F.min("amount").cast("double").alias("min_amount"),
        F.max("amount").cast("double").alias("max_amount"),
    )
    total = F.col("exact_total").cast("double")
    return (agg.orderBy(F.desc("exact_total"), "currency")
            .select("currency", "txn_count", total.alias("total_amount"),
                    (total / F.col("txn_count")).alias("avg_amount"), "min_amount", "max_amount"))


def _per_customer_product(completed: DataFrame, count_col: Column) -> DataFrame:
    return completed.groupBy("customer_id", "payment_type").agg(
        count_col.alias("n"), F.sum("amount").alias("spend"))


def cross_product_customers(events: DataFrame) -> DataFrame:
    """Customers with completed payments in two or more payment types; spend summed across currencies."""
    per_product = _per_customer_product(events.where(is_completed()), F.count(F.lit(1)))
    agg = per_product.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("n").cast("bigint").alias("total_txns"),
        F.sum("spend").alias("exact_spend"),
    ).where(F.col("product_count") >= 2)
    return (agg.orderBy(F.desc("exact_spend"), "customer_id")
            .select("customer_id", "product_count", "total_txns",
                    F.col("exact_spend").cast("double").alias("total_spend")))


def top_cross_product_customers(events: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` highest-spending customers with completed payments in two or more products."""
    per_product = _per_customer_product(events.where(is_completed()), F.count("event_id"))
    agg = per_product.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("n").cast("bigint").alias("txns"),
        F.sum("spend").alias("exact_spend"),
    ).where(F.col("products") > 1)
    return (agg.orderBy(F.desc("exact_spend"), "customer_id").limit(k)
            .select("customer_id", "products", "txns", F.col("exact_spend").cast("double").alias("total_spend")))


def avg_amount_by_type(events: DataFrame) -> DataFrame:
    """Count and exact average amount per payment type, rounded to 2 places half up; largest count first."""
    agg = events.groupBy("payment_type").agg(F.count(F.lit(1)).alias("cnt"), F.sum("amount").alias("s"))
    return (agg.select("payment_type", "cnt", average_half_up(F.col("s"), F.col("cnt"), 2).alias("avg_amt"))
            .orderBy(F.desc("cnt"), "payment_type"))


def volume_by_method(events: DataFrame) -> DataFrame:
    """Counts, failures and exact amounts per payment type and method; a null method is its own group."""
    return (events.groupBy("payment_type", "payment_method")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.count_if(is_failed()).alias("failed"),
                 _dsum().alias("total_amount"))
            .orderBy("payment_type", "payment_method"))


def mcc_spend_breakdown(events: DataFrame) -> DataFrame:
    """Card rows per merchant category code (from metadata) and currency, with completed spend."""
    cards = events.where(F.col("payment_type") == "card_transaction").withColumn(
        "mcc_code", F.try_element_at(F.col("metadata"), F.lit("mcc_code")))
    return (cards.groupBy("mcc_code", "currency")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.count_if(is_completed()).alias("completed_txns"),
                 F.coalesce(F.sum(F.when(is_completed(), F.col("amount"))), F.lit(0)).cast("double")
                 .alias("completed_amount"))
            .orderBy("mcc_code", "currency"))


def transfer_pair_volume(events: DataFrame) -> DataFrame:
    """Completed transfer volume per (sender, receiver, currency); a null receiver is its own group."""
    transfers = events.where((F.col("payment_type") == "transfer") & is_completed())
    return (transfers.groupBy(F.col("customer_id").alias("sender"), F.col("counterparty_id").alias("receiver"),
                              "currency")
            .agg(F.count(F.lit(1)).alias("txn_count"), _dsum().alias("total_amount"),
                 F.min("event_timestamp").alias("first_at"), F.max("event_timestamp").alias("last_at")))


def customer_360(events: DataFrame) -> DataFrame:
    """One profile row per customer: activity span, counts, products used and completed spend per product.

    Aggregated by (customer, payment type) first, so product counts need no distinct aggregate and a hot
    customer is combined map-side.
    """
    per_type = events.groupBy("customer_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_completed()).alias("n_completed"),
        F.sum(F.when(is_completed(), F.col("amount"))).alias("completed_spend"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
    )

    def spend_of(ptype: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("payment_type") == ptype, F.col("completed_spend"))),
                          F.lit(0)).cast("double")

    return per_type.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("txn_count"),
        F.sum("n_completed").cast("bigint").alias("completed_txns"),
        F.count_if(F.col("n_completed") > 0).alias("product_count"),
        spend_of("card_transaction").alias("card_spend"),
        spend_of("transfer").alias("transfer_spend"),
        spend_of("bill_payment").alias("bill_spend"),
        F.min("first_ts").alias("first_event_at"),
        F.max("last_ts").alias("last_event_at"),
    )


# The five named warehouse reports run by the scheduled batch, in their run order.
NAMED_REPORTS = {
    "daily_volume": daily_volume,
    "failure_rate_by_source": failure_rate_by_source,
    "top_counterparties": top_counterparties,
    "currency_breakdown": currency_breakdown,
    "cross_product_customers": cross_product_customers,
}


# DuckDB statements over the same tables that state what the reports above return; tests compare them.
# Dates are UTC dates; exact decimal sums become doubles last; rounding uses integer arithmetic.

DAILY_VOLUME_SQL = """
SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS payment_date, payment_type, currency,
       COUNT(*) AS txn_count, CAST(SUM(amount) AS DOUBLE) AS total_amount
FROM payment_events
GROUP BY 1, 2, 3
ORDER BY payment_date, payment_type, currency
"""

FAILURE_RATE_BY_SOURCE_SQL = """
SELECT source_system, COUNT(*) AS total, CAST(COUNT_IF(status = 'failed') AS BIGINT) AS failed,
       CAST((COUNT_IF(status = 'failed') * 20000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS failure_rate_pct
FROM payment_events
GROUP BY source_system
ORDER BY failure_rate_pct DESC, source_system
"""

FAILURE_RATE_DAILY_BY_SOURCE_SQL = """
SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date, source_system, COUNT(*) AS total,
       CAST(COUNT_IF(status = 'failed') AS BIGINT) AS failed,
       CAST((COUNT_IF(status = 'failed') * 20000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS failure_rate_pct
FROM payment_events
GROUP BY 1, 2
ORDER BY event_date, source_system
"""

TOP_COUNTERPARTIES_SQL = """
SELECT COALESCE(counterparty_name, counterparty_id) AS counterparty, payment_type, COUNT(*) AS txn_count,
       CAST(SUM(amount) AS DOUBLE) AS total_amount
FROM payment_events
WHERE counterparty_name IS NOT NULL OR counterparty_id IS NOT NULL
GROUP BY 1, 2
ORDER BY SUM(amount) DESC, counterparty, payment_type
LIMIT 10
"""

COUNTERPARTY_ACTIVITY_SQL = """
SELECT COALESCE(counterparty_name, counterparty_id) AS counterparty, payment_type, COUNT(*) AS txn_count,
       COUNT(DISTINCT customer_id) AS customers, CAST(SUM(amount) AS DOUBLE) AS total_amount,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'completed'), 0) AS DOUBLE) AS completed_amount,
       CAST(timezone('UTC', MIN(event_timestamp)) AS DATE) AS first_date,
       CAST(timezone('UTC', MAX(event_timestamp)) AS DATE) AS last_date
FROM payment_events
WHERE counterparty_name IS NOT NULL OR counterparty_id IS NOT NULL
GROUP BY 1, 2
"""

CURRENCY_BREAKDOWN_SQL = """
SELECT currency, COUNT(*) AS txn_count, CAST(SUM(amount) AS DOUBLE) AS total_amount,
       CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS avg_amount,
       CAST(MIN(amount) AS DOUBLE) AS min_amount, CAST(MAX(amount) AS DOUBLE) AS max_amount
FROM payment_events
GROUP BY currency
ORDER BY SUM(amount) DESC, currency
"""

CROSS_PRODUCT_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(DISTINCT payment_type) AS product_count, COUNT(*) AS total_txns,
       CAST(SUM(amount) AS DOUBLE) AS total_spend
FROM payment_events
WHERE status = 'completed'
GROUP BY customer_id
HAVING COUNT(DISTINCT payment_type) >= 2
ORDER BY SUM(amount) DESC, customer_id
"""

AVG_AMOUNT_BY_TYPE_SQL = """
SELECT payment_type, COUNT(*) AS cnt,
       CAST((CAST(SUM(amount) * 10000 AS HUGEINT) * 200 + COUNT(*) * 10000) // (COUNT(*) * 20000) AS DOUBLE) / 100
           AS avg_amt
FROM payment_events
GROUP BY payment_type
ORDER BY cnt DESC, payment_type
"""

VOLUME_BY_METHOD_SQL = """
SELECT payment_type, payment_method, COUNT(*) AS txn_count, CAST(COUNT_IF(status = 'failed') AS BIGINT) AS failed,
       CAST(SUM(amount) AS DOUBLE) AS total_amount
FROM payment_events
GROUP BY 1, 2
"""

MCC_SPEND_BREAKDOWN_SQL = """
SELECT metadata['mcc_code'] AS mcc_code, currency, COUNT(*) AS txn_count,
       CAST(COUNT_IF(status = 'completed') AS BIGINT) AS completed_txns,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'completed'), 0) AS DOUBLE) AS completed_amount
FROM payment_events
WHERE payment_type = 'card_transaction'
GROUP BY 1, 2
"""

TRANSFER_PAIR_VOLUME_SQL = """
SELECT customer_id AS sender, counterparty_id AS receiver, currency, COUNT(*) AS txn_count,
       CAST(SUM(amount) AS DOUBLE) AS total_amount, MIN(event_timestamp) AS first_at, MAX(event_timestamp) AS last_at
FROM payment_events
WHERE payment_type = 'transfer' AND status = 'completed'
GROUP BY 1, 2, 3
"""

CUSTOMER_360_SQL = """
SELECT customer_id, COUNT(*) AS txn_count, CAST(COUNT_IF(status = 'completed') AS BIGINT) AS completed_txns,
       COUNT(DISTINCT payment_type) FILTER (WHERE status = 'completed') AS product_count,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'completed' AND payment_type = 'card_transaction'), 0)
            AS DOUBLE) AS card_spend,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'completed' AND payment_type = 'transfer'), 0)
            AS DOUBLE) AS transfer_spend,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'completed' AND payment_type = 'bill_payment'), 0)
            AS DOUBLE) AS bill_spend,
       MIN(event_timestamp) AS first_event_at, MAX(event_timestamp) AS last_event_at
FROM payment_events
GROUP BY customer_id
"""


def customer_cohorts(events: DataFrame) -> DataFrame:
    """Retention by cohort: customers grouped by the UTC month of their first completed payment, and how many
    of them complete a payment in each later month.

    Per customer, the set of active months is bounded by the calendar, not by the number of payments, so it is
    collected map-side per customer; only (cohort, month) counts are shuffled after that.
    """
    completed = events.where(is_completed()).select(
        "customer_id", F.trunc(F.to_date("event_timestamp"), "month").alias("month"))
    per_customer = completed.groupBy("customer_id").agg(
        F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    active = (per_customer.select("cohort_month", F.explode("months").alias("activity_month"))
              .groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = active.where(F.col("activity_month") == F.col("cohort_month")).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "activity_month",
                    F.months_between("activity_month", "cohort_month").cast("bigint").alias("months_since_first"),
                    "cohort_size", "active_customers",
                    (F.col("active_customers").cast("double") * 100.0 / F.col("cohort_size")).alias("retention_pct"))
            .orderBy("cohort_month", "activity_month"))


def merchant_weekly_trend(events: DataFrame) -> DataFrame:
    """Weekly card activity per merchant category code and currency: rows, failures, failure rate (2 places,
    half up) and completed spend. Weeks start on Monday, UTC."""
    cards = events.where(F.col("payment_type") == "card_transaction").select(
        F.date_trunc("week", "event_timestamp").cast("date").alias("week_start"),
        F.try_element_at(F.col("metadata"), F.lit("mcc_code")).alias("mcc_code"),
        "currency", "status", "amount")
    agg = cards.groupBy("week_start", "mcc_code", "currency").agg(
        F.count(F.lit(1)).alias("txn_count"), F.count_if(is_failed()).alias("failed"),
        F.coalesce(F.sum(F.when(is_completed(), F.col("amount"))), F.lit(0)).cast("double").alias("completed_amount"))
    return (agg.withColumn("failure_rate_pct", percent_half_up(F.col("failed"), F.col("txn_count"), 2))
            .orderBy("week_start", "mcc_code", "currency"))

CUSTOMER_COHORTS_SQL = """
WITH months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', event_timestamp)) AS DATE) AS month
    FROM payment_events WHERE status = 'completed'
), firsts AS (
    SELECT customer_id, MIN(month) AS cohort_month FROM months GROUP BY customer_id
), active AS (
    SELECT f.cohort_month, m.month AS activity_month, COUNT(*) AS active_customers
    FROM months m JOIN firsts f USING (customer_id) GROUP BY 1, 2
), sizes AS (
    SELECT cohort_month, active_customers AS cohort_size FROM active WHERE activity_month = cohort_month
)
SELECT a.cohort_month, a.activity_month,
       CAST(date_diff('month', a.cohort_month, a.activity_month) AS BIGINT) AS months_since_first,
       s.cohort_size, a.active_customers, a.active_customers * 100.0 / s.cohort_size AS retention_pct
FROM active a JOIN sizes s USING (cohort_month)
ORDER BY a.cohort_month, a.activity_month
"""

MERCHANT_WEEKLY_TREND_SQL = """
SELECT CAST(date_trunc('week', timezone('UTC', event_timestamp)) AS DATE) AS week_start,
       metadata['mcc_code'] AS mcc_code, currency, COUNT(*) AS txn_count,
       CAST(COUNT_IF(status = 'failed') AS BIGINT) AS failed,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'completed'), 0) AS DOUBLE) AS completed_amount,
       CAST((COUNT_IF(status = 'failed') * 20000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS failure_rate_pct
FROM payment_events
WHERE payment_type = 'card_transaction'
GROUP BY 1, 2, 3
"""
