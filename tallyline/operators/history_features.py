"""Describe each payment by what was known of its customer just before it, for failure and fraud models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .dedupe import SOURCE_KEY, dedupe_reloads
from .patterns import time_part
from .reports import counterparty_label


def _with_earlier(rows: DataFrame, key: list[str], totals: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Add to each row an aggregate of all rows with its ``key`` and an earlier ``at``, for each name in ``totals``.

    Each total is an aggregate and the one that joins two of its results. It is formed within a time part (``part``) first and then
    over the parts before, of which a key has few. So the rows of one busy key are worked on by many tasks.
    """
    within = Window.partitionBy(*key, "part").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*[f"_{k}" for k in key]).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in [*key, "part"]]).agg(*[total.alias(name) for name, (total, _) in totals.items()])
    parts = parts.select(*[f"_{k}" for k in [*key, "part"]], *[joined(F.col(name)).over(before).alias(f"_{name}") for name, (_, joined) in totals.items()])
    here = rows.select("*", *[total.over(within).alias(name) for name, (total, _) in totals.items()])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*key, "part"]]
    return here.join(parts, same, "left")


def payment_history_features(events: DataFrame, recent: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """One row per source event with features of its history: the payments of the same customer at an earlier instant.

    ``prior_payments`` counts them and ``failures_30d`` the failed ones at most ``recent`` older. ``seconds_since_previous`` is null
    without a history. ``is_new_counterparty`` is null for a payment without counterparty. ``amount_to_mean`` compares the amount with
    the mean of the history in the same currency, and is null without one or if it is 0. A payment without a customer has no history.

    A failure adds one when it happens and takes one away once it is too old, so running totals count the recent ones.
    """
    span = recent // dt.timedelta(microseconds=1)
    at = F.unix_micros("event_timestamp")
    who = F.coalesce(F.concat(F.lit("c"), "customer_id"), F.concat_ws(" ", F.lit("e"), *SOURCE_KEY))
    rows = dedupe_reloads(events).select(*SOURCE_KEY, "event_timestamp", "status", "amount", "currency", who.alias("who"), at.alias("at"),
                                         counterparty_label().alias("label"))
    first = rows.where("label IS NOT NULL").groupBy(F.col("who").alias("_by"), F.col("label").alias("_label")).agg(F.min("at").alias("first"))
    rows = rows.join(first, (F.col("who") == F.col("_by")) & (F.col("label") == F.col("_label")), "left").drop("_by", "_label")

    rows = _with_earlier(rows.withColumn("part", time_part(F.col("at"), span)), ["who", "currency"],
                         {"spent": (F.sum("amount"), F.sum), "paid": (F.count("amount"), F.sum)})
    number = F.coalesce("paid", F.lit(0)) + F.coalesce("_paid", F.lit(0))
    total = F.coalesce(F.col("spent").cast("decimal(38,4)"), F.lit(0)) + F.coalesce(F.col("_spent").cast("decimal(38,4)"), F.lit(0))
    mean = F.when(number > 0, total.cast("double") / number)
    payment = F.struct(*SOURCE_KEY, "event_timestamp", "status", (F.col("first") == F.col("at")).alias("is_new_counterparty"),
                       (F.col("amount").cast("double") / F.nullif(mean, F.lit(0.0))).alias("amount_to_mean"))

    failed = F.when(F.col("status") == "failed", 1).otherwise(0)
    happens = F.struct("at", failed.alias("change"), payment.alias("payment"))
    expires = F.struct((F.col("at") + span).alias("at"), F.lit(-1).alias("change"), F.lit(None).alias("payment"))
    steps = rows.select("who", F.inline(F.when(failed == 1, F.array(happens, expires)).otherwise(F.array(happens))))
    own = F.when(F.col("payment").isNotNull(), F.col("at"))
    steps = _with_earlier(steps.withColumn("part", time_part(F.col("at"), span)), ["who"],
                          {"payments": (F.count(own), F.sum), "failures": (F.sum("change"), F.sum), "previous": (F.max(own), F.max)})

    def both(name: str) -> Column:
        return (F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))).cast("bigint")

    since = F.col("at") - F.coalesce("previous", "_previous")
    return steps.where("payment IS NOT NULL").select(
        *[F.col("payment")[c].alias(c) for c in (*SOURCE_KEY, "event_timestamp", "status")], both("payments").alias("prior_payments"),
        both("failures").alias("failures_30d"), F.call_function("div", since, F.lit(1_000_000)).alias("seconds_since_previous"),
        F.col("payment.is_new_counterparty"), F.col("payment.amount_to_mean"))
