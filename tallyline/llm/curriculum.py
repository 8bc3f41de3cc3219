"""Mix sources to target weights along a curriculum: which documents are taken, how often, and when in training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: A document is taken this often at most, so a source's target ends at this multiple of its size.
MOST_REPEATS = 3
#: Each source is dealt by a hash into parts, to add up its sizes in parallel. If all documents had one source, about this many
#: would be in a part.
DOCUMENTS_PER_PART = 10_000
FEWEST_PARTS = 64


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``weight`` and ``target`` from rows with ``source`` and ``size``.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share as many words as there are. A target stops at
    ``MOST_REPEATS`` times its source's size, and what is left over goes to the others by weight: all sources below
    their limit get the same number of words per weight. In order of limit per weight, that number is what remains
    after the sources before, at the first source that stays below its limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.select("*", ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1).alias("weight"),
                           (MOST_REPEATS * F.col("source_size")).alias("most"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy())
    level = ranked.withColumn("place", F.row_number().over(order)).withColumn("level", (everything - before) / left)
    level = level.withColumn("level", F.min_by("level", F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("place")))
                             .over(Window.partitionBy()))
    return level.select("source", "source_size", "weight",
                        F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def moment(share: Column, tilt: Column) -> Column:
    """The time in training, from 0 to 1, by which a source has given this share of its words.

    The source's weight changes linearly over time, from ``1 - tilt`` to ``1 + tilt`` times its mean. Its integral is
    ``(1 - tilt) * t + tilt * t**2``, which is solved for t.
    """
    flat = 1 - tilt
    return 2 * share / F.nullif(flat + F.sqrt(flat * flat + 4 * tilt * share), F.lit(0.0))


def curriculum(docs: DataFrame, columns: list[str], id_column: str = "doc_id", source_column: str = "source",
               text_column: str = "text") -> DataFrame:
    """Plan a mix of all documents: ``document`` (the given columns), ``size``, ``source_size``, ``target``, ``taken``
    and ``positions``, the moments in training at which the document comes up, one for each time that it is taken.

    The documents of a source stand in an order set by a hash of their id, repeated as often as the target asks; a
    document is taken each time that its middle word lies before the target. So a source's words miss the target by at
    most half a document, and reruns agree. Sources of weight 1 come up mostly early, those of weight 3 mostly late.
    A null text counts 0 words; a document without words is planned like any other and adds nothing. Rows that share an
    id are planned one by one.
    """
    parts_of_source = max(FEWEST_PARTS, docs.count() // DOCUMENTS_PER_PART)
    sized = docs.select(F.struct(*columns).alias("document"), docs[id_column].alias("id"), docs[source_column].alias("source"),
                        F.coalesce(F.regexp_count(docs[text_column], F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = sized.withColumn("rank", F.xxhash64("id", F.lit(7))).withColumn("part", F.pmod("rank", F.lit(parts_of_source)))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("size"))
    targets = source_targets(parts).withColumnRenamed("source", "of")
    offsets = parts.select(F.col("source").alias("of_source"), F.col("part").alias("of_part"), (F.sum("size").over(
        Window.partitionBy("source").orderBy("part")) - F.col("size")).alias("offset"))
    offsets = offsets.join(targets, F.col("of_source").eqNullSafe(F.col("of")))
    within = Window.partitionBy("source", "part").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(offsets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
    middle = F.col("offset") + F.col("before") + F.col("size") / 2
    turns = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda k: k * F.col("source_size") + F.col("middle")),
                     lambda at: at < F.col("target"))
    tilt = (F.col("weight") - 2) / 2
    return placed.withColumn("middle", middle).withColumn("turns", turns).select(
        "document", "size", "source_size", "target", (F.size("turns") * F.col("size")).alias("taken"),
        F.transform("turns", lambda at: F.coalesce(moment(at / F.col("target"), tilt), F.lit(0.0))).alias("positions"))
