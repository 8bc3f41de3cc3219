"""Follow money from given customers through chains of quick onward transfers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .dedupe import dedupe_reloads
from .graph import completed_transfers
from .patterns import time_part


def _next_transfers(transfers: DataFrame, arrivals: DataFrame, width: int) -> DataFrame:
    """Transfers sent after money arrived at their sender, at most ``width`` microseconds later.

    Both are laid out by account and time part of that width; an arrival also stands in the part after its own. The latest
    arrival before a transfer decides, so no transfer is paired with every arrival, and a busy account fills many tasks.
    """
    home = time_part(F.col("at"), width)
    came = (arrivals.select(F.col("dst").alias("src"), "at").distinct()
            .select("src", "at", F.explode(F.array(home, home + 1)).alias("part")))
    sent = transfers.join(came.select("src", "part").distinct(), ["src", "part"], "left_semi")
    both = (sent.select("src", "part", "at", "dst", F.lit(None).cast("bigint").alias("came"))
            .unionByName(came.select("src", "part", "at", F.lit(None).cast("string").alias("dst"), F.col("at").alias("came"))))
    earlier = Window.partitionBy("src", "part").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    return (both.withColumn("latest", F.max("came").over(earlier))
            .where(F.col("dst").isNotNull() & (F.col("at") - F.col("latest") <= width)).select("src", "dst", "at", "part"))


def trace_funds(events: DataFrame, suspects: Collection[str], folder: str, within: dt.timedelta = dt.timedelta(days=3)) -> DataFrame:
    """Whom money from the suspects can have reached: ``customer_id``, ``reached_at`` (earliest) and ``hops`` (fewest transfers).

    A suspect sends the first transfer of a chain; each receiver sends the next one, later and at most ``within`` later. Amounts
    and currencies may differ, and a chain may meet a customer twice. Suspects themselves are left out.

    Each round takes the chains one transfer further and writes the transfers that no shorter chain ends with below ``folder``,
    which must be new. Since times only rise along a chain, the rounds end.
    """
    spark = events.sparkSession
    width = max(within // dt.timedelta(microseconds=1), 1)
    at = F.unix_micros("event_timestamp")
    transfers = (completed_transfers(dedupe_reloads(events)).where("event_timestamp IS NOT NULL").select("src", "dst", at.alias("at")).distinct()
                 .withColumn("part", time_part(F.col("at"), width)))
    transfers.write.parquet(f"{folder}/transfers")
    transfers = spark.read.schema(transfers.schema).parquet(f"{folder}/transfers")

    def reached(hops: int | str) -> DataFrame:
        return spark.read.schema(transfers.schema).parquet(f"{folder}/reached/hops={hops}")

    hops = 1
    transfers.where(F.col("src").isin(*suspects)).write.parquet(f"{folder}/reached/hops=1")
    while not reached(hops).isEmpty():
        onward = _next_transfers(transfers, reached(hops), width)
        new = onward.join(reached("*"), ["src", "dst", "at"], "left_anti").select(*transfers.columns)
        hops += 1
        new.write.parquet(f"{folder}/reached/hops={hops}")
    ends = spark.read.schema(f"{transfers.schema.simpleString()[7:-1].replace(':', ' ')}, hops bigint").parquet(f"{folder}/reached")
    return (ends.where(~F.col("dst").isin(*suspects)).groupBy(F.col("dst").alias("customer_id"))
            .agg(F.timestamp_micros(F.min("at")).alias("reached_at"), F.min("hops").alias("hops")))
