"""Row-preserving projections of warehouse events: flat metadata columns and a text-only hand-off form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..sources.feeds import FEEDS

METADATA_PREFIX = "metadata__"


def metadata_keys(events: DataFrame) -> list[str]:
    """Distinct metadata keys, in order of first appearance (load time, feed order, position in the map).

    Only the distinct keys reach the driver: a partial aggregation reduces each task to its own keys.
    """
    feed_rank = F.lit(len(FEEDS))
    for rank, spec in reversed(list(enumerate(FEEDS))):
        feed_rank = F.when(F.col("source_system") == spec.source_system, F.lit(rank)).otherwise(feed_rank)
    loaded = F.col("loaded_at") if "loaded_at" in events.columns else F.lit(None).cast("timestamp")
    entries = events.select(loaded.alias("loaded_at"), feed_rank.alias("feed_rank"),
                            F.posexplode(F.map_keys("metadata")).alias("pos", "key"))
    firsts = (entries.groupBy("key").agg(F.min(F.struct("loaded_at", "feed_rank", "pos")).alias("first")).collect())
    ordered = sorted(firsts, key=lambda r: (r["first"]["loaded_at"] is not None, r["first"]["loaded_at"],
                                            r["first"]["feed_rank"], r["first"]["pos"], r["key"]))
    return [r["key"] for r in ordered]


def flat_metadata_columns(keys: list[str]) -> list[Column]:
    return [F.try_element_at(F.col("metadata"), F.lit(k)).alias(METADATA_PREFIX + k) for k in keys]


def replace_metadata(events: DataFrame, keys: list[str]) -> DataFrame:
    """The metadata column replaced, in place, by one text column per key (null when a row lacks it)."""
    cols: list[Column] = []
    for name in events.columns:
        if name == "metadata":
            cols.extend(flat_metadata_columns(keys))
        else:
            cols.append(F.col(name))
    return events.select(*cols)


def flatten_metadata(events: DataFrame) -> DataFrame:
    """One ``metadata__<key>`` column per distinct key found in any row; other columns unchanged."""
    return replace_metadata(events, metadata_keys(events))


def serialize_events(events: DataFrame) -> DataFrame:
    """Text-only, JSON-safe events: plain 4-decimal amounts, fixed-width UTC times, metadata as JSON."""
    out = []
    for name in S.CANONICAL_COLUMNS:
        c = F.col(name)
        if name == "amount":
            c = c.cast(S.AMOUNT_TYPE).cast("string")
        elif name == "event_timestamp":
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
        elif name == "metadata":
            c = F.to_json(c)
        out.append(c.alias(name))
    return events.select(*out)
