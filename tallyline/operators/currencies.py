"""Convert payments to US dollars at the rate of their day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Currency, first day and dollars for one unit.
Rate = tuple[str, dt.date, Decimal]

DOLLAR_RATES: tuple[Rate, ...] = (
    ("USD", dt.date(2025, 1, 1), Decimal("1")),
    ("SAR", dt.date(2025, 1, 1), Decimal("0.2667")),
    ("AED", dt.date(2025, 1, 1), Decimal("0.2723")),
    ("EUR", dt.date(2025, 1, 1), Decimal("1.04")),
    ("GBP", dt.date(2025, 1, 1), Decimal("1.25")),
    ("EGP", dt.date(2025, 1, 1), Decimal("0.0198")),
    ("EUR", dt.date(2025, 2, 15), Decimal("1.05")),
    ("GBP", dt.date(2025, 2, 15), Decimal("1.26")),
)


def convert_currencies(events: DataFrame, rates: Iterable[Rate] = DOLLAR_RATES) -> DataFrame:
    """All events with ``event_date``, the ``rate`` of that day and ``amount_usd``, their exact product.

    A rate holds from its first day until the next one of its currency. Events without a rate stay, with nulls. Rates may come in any
    order; two for one currency and day are refused.
    """
    rates = list(rates)
    if len({rate[:2] for rate in rates}) < len(rates):
        raise ValueError("a currency has two rates for one day")
    given = events.sparkSession.createDataFrame(rates, "_currency string, _from date, rate decimal(10,4)")
    following = Window.partitionBy("_currency").orderBy("_from")
    periods = given.withColumn("_until", F.lead("_from").over(following))
    dated = events.withColumn("event_date", F.to_date("event_timestamp"))
    holds = ((F.col("currency") == F.col("_currency")) & (F.col("event_date") >= F.col("_from"))
             & (F.col("_until").isNull() | (F.col("event_date") < F.col("_until"))))
    return dated.join(periods, holds, "left").select(*dated.columns, "rate", (F.col("amount") * F.col("rate")).cast("decimal(28,8)").alias("amount_usd"))


def currencies_without_rate(converted: DataFrame) -> DataFrame:
    """Currencies of events that found no rate, with their numbers of rows."""
    return converted.where("rate IS NULL").groupBy("currency").agg(F.count(F.lit(1)).alias("rows"))
