"""Copies of the warehouse without personal identifiers."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Metadata that doesn't lead to a person: the merchant's category and the channel of the payment.
SHARED_METADATA = ("mcc_code", "channel")
ERASED = "ERASED"


def id_token(customer: Column, secret: str) -> Column:
    """A token for an id that only the secret reproduces: a nested keyed SHA-256, computed by built-in functions.

    The key in the query plan is a digest of the secret, from which the secret can't be found. It would let a reader of the
    plan recompute tokens, though, so keep event logs of such runs as private as the ids.
    """
    key = F.lit(hashlib.sha256(f"payment ids:{secret}".encode()).hexdigest())
    return F.sha2(F.concat(key, F.sha2(F.concat(key, customer), 256)), 256)


def pseudonymized(events: DataFrame, secret: str) -> DataFrame:
    """Every row with tokens for customers, who keep one token as sender and receiver, and without what else identifies them.

    Null ids stay null. Billers and merchants aren't persons and keep their ids and names. Names of receivers, metadata other
    than ``SHARED_METADATA`` and the ids of source events are left out. An empty secret is refused.
    """
    if not secret:
        raise ValueError("the secret may not be empty")
    transfer = F.coalesce(F.col("payment_type") == "transfer", F.lit(False))
    shared = F.map_filter("metadata", lambda key, value: key.isin(*SHARED_METADATA))
    return (events.withColumns({
        "counterparty_id": F.when(transfer, id_token(F.col("counterparty_id"), secret)).otherwise(F.col("counterparty_id")),
        "customer_id": id_token(F.col("customer_id"), secret),
        "counterparty_name": F.when(~transfer, F.col("counterparty_name")),
        "metadata": shared,
    }).drop("source_event_id"))


def expire_customers(events: DataFrame, after: dt.timedelta = dt.timedelta(days=60), as_of: dt.datetime | None = None) -> DataFrame:
    """Every row, with the ids of customers without recent payments replaced by ``ERASED``.

    A customer has expired if every payment, sent or received by transfer, is more than ``after`` older than ``as_of``, by default the
    time of the latest payment. With the id of a receiver goes the name. Rows with a replaced id keep only ``SHARED_METADATA``. Nulls
    stay null. Counts and sums don't change, and neither does anything in a second run.
    """
    transfer = F.coalesce(F.col("payment_type") == "transfer", F.lit(False))
    ids = F.when(transfer, F.array("customer_id", "counterparty_id")).otherwise(F.array("customer_id"))
    seen = events.select("event_timestamp", F.explode(ids).alias("_id")).where("_id IS NOT NULL")
    last = F.lit(as_of) if as_of else F.lit(events.agg(F.max("event_timestamp")).first()[0]).cast("timestamp")
    # Grouped by a hash as well, so that the joins deal the ids out anew: only then can Spark split the rows of a very frequent customer.
    latest = seen.groupBy("_id", F.xxhash64("_id")).agg(F.max("event_timestamp").alias("_last"))
    expired = latest.where(F.col("_last") < last - F.lit(after)).select("_id")
    senders, receivers = expired.withColumnRenamed("_id", "_sender"), expired.withColumnRenamed("_id", "_receiver")
    # Only rows with a receiver look for one: all the others would meet in one task.
    received = transfer & F.col("counterparty_id").isNotNull()
    marked = (events.where(received).join(receivers, F.col("counterparty_id") == F.col("_receiver"), "left")
              .unionByName(events.where(~received).withColumn("_receiver", F.lit(None).cast("string")))
              .join(senders, F.col("customer_id") == F.col("_sender"), "left"))
    sender, receiver = F.col("_sender").isNotNull(), F.col("_receiver").isNotNull()
    return marked.withColumns({
        "customer_id": F.when(sender, ERASED).otherwise(F.col("customer_id")),
        "counterparty_id": F.when(receiver, ERASED).otherwise(F.col("counterparty_id")),
        "counterparty_name": F.when(~receiver, F.col("counterparty_name")),
        "metadata": F.when(sender | receiver, F.map_filter("metadata", lambda key, value: key.isin(*SHARED_METADATA)))
        .otherwise(F.col("metadata")),
    }).select(*events.columns)
