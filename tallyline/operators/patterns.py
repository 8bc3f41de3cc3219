"""Find patterns in time among warehouse payments: bursts, repeated charges, recovered failures, rings and odd days.

None of these compares payments pair by pair. Where a pattern is bounded in time, rows are laid out in time parts that
overlap by that bound, so a customer with a large share of all rows is spread over many tasks; within a part, running
totals answer what a sliding window would count anew for every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rounding import percent_half_up
from .dedupe import dedupe_reloads
from .graph import completed_transfers
from .reports import counterparty_rows


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def time_part(micros: Column, length: int) -> Column:
    """Number of the time part of this length that holds an instant."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(length)), F.lit(length))


def customer_payment_bursts(events: DataFrame, span: dt.timedelta = dt.timedelta(hours=1), least: int = 5) -> DataFrame:
    """Customers with ``least`` or more payments within ``span``: how many payments complete such a burst, the largest number
    within ``span``, and when that was first reached.

    Every payment adds one when it happens and takes one away ``span`` later, so a running total is the number of payments
    in the window that ends at each instant. Payments near the end of a part are also laid into the next one.
    """
    width = _micros(span)
    length = max(24 * width, 1)
    at = F.unix_micros("event_timestamp")
    instants = dedupe_reloads(events).groupBy("customer_id", at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    parts = instants.withColumn("home", time_part(F.col("at"), length)).withColumn(
        "part", F.explode(F.sequence("home", time_part(F.col("at") + width, length))))
    steps = parts.select("customer_id", "part", F.inline(F.array(
        F.struct(F.col("at"), F.col("n").alias("change"), F.when(F.col("part") == F.col("home"), F.col("n")).alias("own")),
        F.struct((F.col("at") + width).alias("at"), (-F.col("n")).alias("change"), F.lit(None).cast("bigint").alias("own")))))
    upto = Window.partitionBy("customer_id", "part").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    windows = steps.withColumn("size", F.sum("change").over(upto)).where(F.col("own").isNotNull() & (F.col("size") >= least))
    return windows.groupBy("customer_id").agg(
        F.sum("own").alias("flagged_payments"), F.max("size").alias("peak_count"),
        F.timestamp_micros(-F.max(F.struct("size", (-F.col("at")).alias("at")))["at"]).alias("peak_at"))


def double_charge_candidates(events: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Series of two or more completed payments of one amount by one customer to one counterparty, each at most ``gap`` after the
    one before. A series may last longer than ``gap`` as a whole."""
    keys = ["source_system", "customer_id", "counterparty", "currency", "amount"]
    rows = counterparty_rows(dedupe_reloads(events)).where("status = 'completed' AND amount > 0")
    in_time = Window.partitionBy(*keys).orderBy("event_timestamp", "source_event_id")
    since = F.unix_micros("event_timestamp") - F.lag(F.unix_micros("event_timestamp")).over(in_time)
    rows = rows.withColumn("begins", F.when(since <= _micros(gap), 0).otherwise(1))
    rows = rows.withColumn("series", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (rows.groupBy(*keys, "series")
            .agg(F.min("event_timestamp").alias("first_at"), F.max("event_timestamp").alias("last_at"),
                 F.count(F.lit(1)).alias("payments"), F.array_sort(F.collect_list("source_event_id")).alias("source_event_ids"))
            .where("payments > 1").drop("series")
            .withColumn("excess_amount", (F.col("amount") * (F.col("payments") - 1)).cast("double")))


def failed_payment_recovery(events: DataFrame, within: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Per payment type and currency, how many failed payments the customer repeats with success ``within`` a time limit, and
    the amounts that failed and that stayed lost.

    Going backward in time, the last success seen is the next one for each failure. Successes are also laid into the time
    part before theirs, where a failure can still reach them.
    """
    width = _micros(within)
    rows = counterparty_rows(dedupe_reloads(events)).where("status IN ('failed', 'completed')").select(
        "customer_id", "payment_type", "counterparty", "currency", "amount", F.unix_micros("event_timestamp").alias("at"),
        (F.col("status") == "failed").alias("failed"))
    home = time_part(F.col("at"), max(width, 1))
    rows = rows.withColumn("part", F.explode(F.when(F.col("failed"), F.array(home)).otherwise(F.array(home, home - 1))))
    later = (Window.partitionBy("customer_id", "payment_type", "counterparty", "currency", "part").orderBy(F.desc("at"))
             .rangeBetween(Window.unboundedPreceding, -1))
    success = F.min(F.when(~F.col("failed"), F.col("at"))).over(later)
    failures = rows.withColumn("recovered", F.coalesce(success - F.col("at") <= width, F.lit(False))).where("failed")
    totals = failures.groupBy("payment_type", "currency").agg(
        F.count(F.lit(1)).alias("failed"), F.count_if("recovered").alias("recovered"), F.sum("amount").alias("failed_amount"),
        F.coalesce(F.sum(F.when(~F.col("recovered"), F.col("amount"))), F.lit(0)).alias("lost_amount"))
    return totals.select("payment_type", "currency", "failed", "recovered",
                         percent_half_up(F.col("recovered"), F.col("failed"), 2).alias("recovery_rate_pct"),
                         F.col("failed_amount").cast("double").alias("failed_amount"), F.col("lost_amount").cast("double").alias("lost_amount"))


def daily_volume_anomalies(events: DataFrame, deviations: int = 3, days: int = 28) -> DataFrame:
    """Days on which a source system's number of payments is judged against the ``days`` before, days without payments included.

    A day is an anomaly if it is more than ``deviations`` standard deviations from the mean. With the sums s and q of the
    counts and their squares over n days, that is (n * count - s)^2 > deviations^2 * (n * q - s^2), which whole numbers decide.
    """
    counts = (dedupe_reloads(events).groupBy("source_system", F.to_date("event_timestamp").alias("event_date"))
              .agg(F.count(F.lit(1)).alias("txn_count")))
    calendar = (counts.groupBy("source_system").agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
                .select("source_system", F.explode(F.sequence("first", "last")).alias("event_date")))
    daily = (calendar.join(counts, ["source_system", "event_date"], "left")
             .select("source_system", "event_date", F.coalesce("txn_count", F.lit(0)).alias("txn_count")))
    before = Window.partitionBy("source_system").orderBy("event_date").rowsBetween(-days, -1)
    count = F.col("txn_count").cast("decimal(18,0)")
    sums = daily.select("*", F.count(F.lit(1)).over(before).alias("n"), F.sum(count).over(before).cast("decimal(19,0)").alias("s"),
                        F.sum((count * count).cast("decimal(28,0)")).over(before).cast("decimal(34,0)").alias("q")).where(F.col("n") == days)
    spread = (F.col("q") * days - F.col("s") * F.col("s")).cast("decimal(38,0)")
    distance = (F.col("txn_count") * days - F.col("s")).cast("decimal(19,0)")
    return sums.select("source_system", "event_date", "txn_count", (F.col("s").cast("double") / days).alias("baseline_mean"),
                       (F.sqrt(spread.cast("double")) / days).alias("baseline_stddev"),
                       ((distance * distance).cast("decimal(38,0)") > (spread * (deviations * deviations)).cast("decimal(38,0)"))
                       .alias("is_anomaly"))


def _directed_triangles(transfers: DataFrame) -> DataFrame:
    """``a``, ``b``, ``c``, ``currency`` for which each pays the next and the last pays the first; each triangle once.

    Each triangle is found from its customer with the fewest partners. So an account that deals with everyone is never the one
    whose senders and receivers are combined.
    """
    pairs = transfers.select("src", "dst", "currency").where("src <> dst").distinct()
    ends = pairs.select(F.col("src").alias("id"), "currency").union(pairs.select("dst", "currency"))
    degree = ends.groupBy("id", "currency").agg(F.count(F.lit(1)).alias("degree"))

    def rank_of(end: str) -> DataFrame:
        return degree.select(F.col("id").alias(end), "currency", F.struct("degree", "id").alias(f"{end}_rank"))

    ranked = pairs.join(rank_of("src"), ["src", "currency"]).join(rank_of("dst"), ["dst", "currency"])
    into = ranked.where("dst_rank < src_rank").select(F.col("src").alias("c"), F.col("dst").alias("a"), "currency")
    out_of = ranked.where("src_rank < dst_rank").select(F.col("src").alias("a"), F.col("dst").alias("b"), "currency")
    closing = pairs.select(F.col("src").alias("b"), F.col("dst").alias("c"), "currency")
    return into.join(out_of, ["a", "currency"]).where("b <> c").join(closing, ["b", "c", "currency"]).select("a", "b", "c", "currency")


def transfer_rings(events: DataFrame, within: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Money that returns to its sender through two others: three transfers in one currency, each later than the one before
    and the third at most ``within`` after the first. One row per origin, second, third and currency, with the number of such
    triples and the span of time in which they lie.

    Customers who pay each other in a ring are found first, whatever the times. Their transfers are then counted in order of
    time: before each third transfer stand so many second ones, and the running sum of these numbers, read at a first transfer
    and again ``within`` later, gives the triples that begin with it.
    """
    width = _micros(within)
    transfers = completed_transfers(dedupe_reloads(events)).withColumn("at", F.unix_micros("event_timestamp"))
    found = _directed_triangles(transfers)
    names = ["origin", "second", "third"]
    turns = [F.struct(*[F.col(c).alias(name) for name, c in zip(names, order)]) for order in ("abc", "bca", "cab")]
    rings = found.select("currency", F.inline(F.array(*turns)))
    legs = rings.select("*", F.inline(F.array(
        *[F.struct(F.col(names[k]).alias("src"), F.col(names[(k + 1) % 3]).alias("dst"), F.lit(k + 1).alias("leg")) for k in range(3)])))
    pairs = transfers.groupBy("src", "dst", "currency", "at").agg(F.count(F.lit(1)).alias("n"))
    rows = legs.join(pairs, ["src", "dst", "currency"])

    key = ["currency", *names, "part"]
    home = time_part(F.col("at"), max(width, 1))
    # A first transfer stands twice: when it happens, and when its time is over.
    none = F.lit(None).cast("bigint")
    rows = rows.select("currency", *names, F.inline(
        F.when(F.col("leg") == 1, F.array(
            F.struct(home.alias("part"), F.col("at"), F.lit(1).alias("leg"), F.col("n"), F.col("at").alias("first")),
            F.struct(home.alias("part"), (F.col("at") + width).alias("at"), F.lit(4).alias("leg"), F.col("n"), F.col("at").alias("first"))))
        .otherwise(F.array(*[F.struct((home - k).alias("part"), F.col("at"), F.col("leg"), F.col("n"), none.alias("first")) for k in (0, 1)]))))
    upto = Window.partitionBy(*key).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*key).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    seconds, third = F.when(F.col("leg") == 2, F.col("n")), F.col("leg") == 3
    rows = rows.select("*", F.coalesce(F.sum(seconds).over(earlier), F.lit(0)).alias("before"),
                       F.coalesce(F.sum(seconds).over(upto), F.lit(0)).alias("seconds"))
    rows = rows.select("*", F.coalesce(F.sum(F.when(third, F.col("n") * F.col("before"))).over(upto), F.lit(0)).alias("paths"),
                       F.coalesce(F.sum(F.when(third, F.col("n"))).over(upto), F.lit(0)).alias("thirds"),
                       F.max(F.when(third, F.col("at"))).over(upto).alias("last"))

    def at(leg: int, column: str) -> Column:
        return F.max(F.when(F.col("leg") == leg, F.col(column)))

    firsts = rows.where("leg IN (1, 4)").groupBy(*key, "first").agg(
        (at(1, "n") * (at(4, "paths") - at(1, "paths") - at(1, "seconds") * (at(4, "thirds") - at(1, "thirds")))).alias("rings"),
        at(4, "last").alias("last"))
    return (firsts.where("rings > 0").groupBy(*names, "currency")
            .agg(F.sum("rings").alias("rings"), F.timestamp_micros(F.min("first")).alias("first_at"),
                 F.timestamp_micros(F.max("last")).alias("last_at")))
