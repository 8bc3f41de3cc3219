"""Event identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def derived_event_id(source_system: Column, source_event_id: Column) -> Column:
    """Reproducible id: the first 32 hex digits of SHA-256 over ``source_system|source_event_id``, in UUID
    layout (8-4-4-4-12). Reruns over the same feed give the same ids; case and spaces of the id count."""
    digest = F.sha2(F.concat(source_system, F.lit("|"), source_event_id), 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
        F.substring(digest, 17, 4), F.substring(digest, 21, 12),
    )


def random_event_id() -> Column:
    """A fresh random UUID for records that arrive without an id (unique, not reproducible)."""
    return F.expr("uuid()")
