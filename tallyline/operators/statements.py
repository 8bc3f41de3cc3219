"""Monthly customer statements: money out, money in, and a balance carried forward."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .dedupe import dedupe_reloads

MONEY = "decimal(28,4)"


def customer_statements(events: DataFrame) -> DataFrame:
    """One row per customer, currency and month with a completed payment in or out.

    Every payment leaves its customer; a transfer also reaches its receiver. The balance starts at 0 and is carried over months
    without payments. Payments are added up by month before balances are formed, so a busy customer has one row a month there.
    """
    month = F.trunc(F.to_date("event_timestamp"), "month")
    paid = dedupe_reloads(events).where("status = 'completed'").withColumn("month", month)
    none = F.lit(None).cast("decimal(18,4)")
    out = F.struct(F.col("customer_id"), F.col("amount").alias("paid"), none.alias("got"), F.lit(1).alias("outs"), F.lit(0).alias("ins"))
    into = F.struct(F.col("counterparty_id").alias("customer_id"), none.alias("paid"), F.col("amount").alias("got"),
                    F.lit(0).alias("outs"), F.lit(1).alias("ins"))
    sides = F.when(F.col("payment_type") == "transfer", F.array(out, into)).otherwise(F.array(out))
    zero = F.lit(0).cast(MONEY)
    months = (paid.select("currency", "month", F.inline(sides)).where("customer_id <> ''").groupBy("customer_id", "currency", "month")
              .agg(F.sum("outs").alias("payments_out"), F.coalesce(F.sum("paid").cast(MONEY), zero).alias("paid_out"),
                   F.sum("ins").alias("payments_in"), F.coalesce(F.sum("got").cast(MONEY), zero).alias("received")))
    change = F.col("received") - F.col("paid_out")
    upto = Window.partitionBy("customer_id", "currency").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closed = months.withColumn("closing_balance", F.sum(change).over(upto).cast(MONEY))
    return closed.select("customer_id", "currency", "month", (F.col("closing_balance") - change).cast(MONEY).alias("opening_balance"),
                         "payments_out", "paid_out", "payments_in", "received", "closing_balance")
