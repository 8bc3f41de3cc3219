"""Dashboard filter sets and the predicate they define over warehouse events.

A filter set is shaped like a saved filter: four value lists (null = no restriction, [] = nothing passes,
exact case, repeats harmless), an inclusive UTC date range (one null bound means that single day) and an
inclusive amount range (null bounds are open). The predicate is a plain Column, never spliced SQL text.

The date range is expressed on ``event_timestamp`` itself (``[from 00:00 UTC, to+1 00:00 UTC)``), and the
amount range carries a slightly wider decimal pre-filter, so both reach the Parquet scan as pushed filters;
the exact double comparison is applied after.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass
from decimal import ROUND_FLOOR, ROUND_CEILING, Decimal
from typing import Any, Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FilterSet:
    source_systems: tuple[str, ...] | None = None
    payment_types: tuple[str, ...] | None = None
    statuses: tuple[str, ...] | None = None
    currencies: tuple[str, ...] | None = None
    date_from: dt.date | None = None
    date_to: dt.date | None = None
    amount_min: float | None = None
    amount_max: float | None = None

    @classmethod
    def from_mapping(cls, values: dict[str, Any] | Row | None) -> "FilterSet":
        if values is None:
            return cls()
        if isinstance(values, Row):
            values = values.asDict()

        def as_tuple(v: Iterable[str] | None) -> tuple[str, ...] | None:
            return None if v is None else tuple(v)

        def as_float(v: Any) -> float | None:
            if v is None:
                return None
            f = float(v)
            return None if math.isnan(f) else f

        return cls(
            source_systems=as_tuple(values.get("source_systems")),
            payment_types=as_tuple(values.get("payment_types")),
            statuses=as_tuple(values.get("statuses")),
            currencies=as_tuple(values.get("currencies")),
            date_from=values.get("date_from"),
            date_to=values.get("date_to"),
            amount_min=as_float(values.get("amount_min")),
            amount_max=as_float(values.get("amount_max")),
        )


# The dashboard's default: every facet value, the whole date and amount range, i.e. no restriction.
NO_FILTER = FilterSet()

FACET_COLUMNS = {
    "source_systems": "source_system",
    "payment_types": "payment_type",
    "statuses": "status",
    "currencies": "currency",
}



def _membership(col: str, values: tuple[str, ...] | None) -> Column | None:
    """Exact-case membership, or None when the list does not restrict."""
    if values is None:
        return None
    distinct = sorted(set(v for v in values if v is not None))
    if not distinct:
        return F.lit(False)
    return F.col(col).isin(distinct)


def _day_start(day: dt.date) -> Column:
    # Midnight UTC of the day, as a timestamp literal.
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def date_window(fs: FilterSet) -> tuple[dt.date, dt.date] | None:
    """Inclusive day range of the filter, or None when dates are unrestricted."""
    if fs.date_from is None and fs.date_to is None:
        return None
    lo = fs.date_from if fs.date_from is not None else fs.date_to
    hi = fs.date_to if fs.date_to is not None else fs.date_from
    return lo, hi


def _date_conditions(fs: FilterSet, ts_col: str) -> list[Column]:
    window = date_window(fs)
    if window is None:
        return []
    lo, hi = window
    if lo > hi:
        return [F.lit(False)]
    ts = F.col(ts_col)
    until = [ts < _day_start(hi + dt.timedelta(days=1))] if hi < dt.date.max else []  # no day follows the last one
    return [ts >= _day_start(lo), *until]


_AMOUNT_LIMIT = 1e13  # beyond this a double cannot pin down the fourth decimal; skip the pre-filter


def _amount_conditions(fs: FilterSet, amount_col: str, pushdown: bool) -> list[Column]:
    """The exact double comparisons, plus (for scans) slightly wider decimal bounds Parquet can use."""
    out: list[Column] = []
    amount = F.col(amount_col)
    as_double = amount.cast("double")
    if fs.amount_min is not None:
        out.append(as_double >= F.lit(fs.amount_min))
        if pushdown and abs(fs.amount_min) < _AMOUNT_LIMIT:
            bound = Decimal(fs.amount_min).quantize(Decimal("0.0001"), rounding=ROUND_FLOOR) - Decimal("0.0001")
            out.append(amount >= F.lit(bound).cast("decimal(18,4)"))
    if fs.amount_max is not None:
        out.append(as_double <= F.lit(fs.amount_max))
        if pushdown and abs(fs.amount_max) < _AMOUNT_LIMIT:
            bound = Decimal(fs.amount_max).quantize(Decimal("0.0001"), rounding=ROUND_CEILING) + Decimal("0.0001")
            out.append(amount <= F.lit(bound).cast("decimal(18,4)"))
    return out


def predicate(fs: FilterSet, ts_col: str = "event_timestamp", amount_col: str = "amount",
              pushdown: bool = True) -> Column:
    """The condition that holds exactly for events passing ``fs``; null counts as not passing.

    A plain conjunction, so Catalyst splits it and pushes each pushable part into the scan. With
    ``pushdown=False`` the extra decimal bounds that only help a Parquet scan are left out.
    """
    parts = [m for m in (_membership(col, getattr(fs, field)) for field, col in FACET_COLUMNS.items())
             if m is not None]
    parts += _date_conditions(fs, ts_col) + _amount_conditions(fs, amount_col, pushdown)
    if not parts:
        return F.lit(True)
    pred = parts[0]
    for part in parts[1:]:
        pred = pred & part
    return pred


def passes(fs: FilterSet, ts_col: str = "event_timestamp", amount_col: str = "amount",
           pushdown: bool = True) -> Column:
    """Boolean column, never null: whether an event passes ``fs`` (for counting and conditional sums)."""
    return F.coalesce(predicate(fs, ts_col, amount_col, pushdown), F.lit(False))


def with_view_columns(events: DataFrame) -> DataFrame:
    """Add the analytics view's columns: UTC ``event_date`` and ``amt`` (amount as a double)."""
    return events.withColumns({"event_date": F.to_date("event_timestamp"), "amt": F.col("amount").cast("double")})


def filter_events(events: DataFrame, fs: FilterSet = NO_FILTER) -> DataFrame:
    """Every event passing ``fs``, with all columns plus ``event_date`` and ``amt``."""
    return with_view_columns(events.where(predicate(fs)))
