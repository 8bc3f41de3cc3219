"""Normalise raw feeds into canonical payment events, each annotated with the codes of every rule it breaks.

One ``select`` per feed, generated from its ``FeedSpec``: a narrow, shuffle-free projection that Spark fuses
into the scan's code-generated stage. A bad row is annotated, never raised, so one row cannot stop a batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.ids import derived_event_id
from ..functions.parsing import (TIME_PARSERS, codes, currency_is_shaped, map_words, upper_currency,
                                 with_amount)
from ..sources.feeds import CARDS, BILLS, TRANSFERS, FEEDS, FeedSpec, check_columns


def _null_string() -> Column:
    return F.lit(None).cast("string")


def _cell(name: str | None) -> Column:
    """A raw cell as text; a null cell counts as ''."""
    if name is None:
        return _null_string()
    return F.expr(f"coalesce(cast(`{name}` AS STRING), '')")


def raw_record(df: DataFrame) -> Column:
    """JSON object of a raw row: every column name mapped to its text value, nulls kept as null."""
    fields = []
    for name, dtype in df.dtypes:
        value = F.col(name)
        if dtype == "timestamp":
            value = F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        fields.append(value.cast("string").alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def normalize_feed(raw: DataFrame, spec: FeedSpec, keep_record: bool = False) -> DataFrame:
    """Turn every raw row of one feed into a canonical event plus ``error_codes``.

    Landing columns (``file_name``, ``landed_at``) are carried when present. With ``keep_record`` the raw row
    is also kept as JSON text in ``record``, for dead letters. The work is three narrow projections (cells,
    parsed values, canonical row) that Spark fuses into the scan's code-generated stage.
    """
    check_columns(raw, spec)
    landing = [c for c in spec.landing_columns if c in raw.columns]
    cells = [
        _cell(spec.source_id).alias("_sid"),
        _cell(spec.customer).alias("_customer"),
        _cell(spec.counterparty_id).alias("_cp_id"),
        _cell(spec.counterparty_name).alias("_cp_name"),
        _cell(spec.amount).alias("_amount_text"),
        upper_currency(_cell(spec.currency) if spec.currency else F.lit(spec.fixed_currency)).alias("_currency"),
        _cell(spec.time).alias("_time_text"),
        map_words(_cell(spec.status), spec.status_words).alias("_status"),
        _cell(spec.method).alias("_method"),
        F.create_map(*[x for key in spec.metadata for x in (F.lit(key), _cell(key))])
        .cast("map<string,string>").alias("_metadata"),
        *[F.col(c) for c in landing],
    ]
    if keep_record:
        cells.append(raw_record(raw).alias("record"))
    staged = with_amount(raw.select(*cells), "_amount_text", "_a_")
    staged = staged.withColumns({
        "_ts": TIME_PARSERS[spec.time_format](F.col("_time_text")),
        "_currency_ok": currency_is_shaped(F.col("_currency")),
    })
    error_codes = codes(
        (S.AMOUNT_NEGATIVE, F.col("_a_negative")),
        (S.AMOUNT_PRECISION, F.col("_a_inexact")),
        (S.AMOUNT_TYPE_CODE, F.col("_a_not_numeral")),
        (S.CURRENCY_SHAPE, ~F.col("_currency_ok")),
        (S.TIMESTAMP_TYPE, F.col("_ts").isNull()),
        (S.domain_code("status"), F.col("_status").isNull()),
    )
    columns = [
        derived_event_id(F.lit(spec.source_system), F.col("_sid")).alias("event_id"),
        F.lit(spec.source_system).alias("source_system"),
        F.col("_sid").alias("source_event_id"),
        F.col("_customer").alias("customer_id"),
        F.col("_cp_id").alias("counterparty_id"),
        F.col("_cp_name").alias("counterparty_name"),
        F.col("_a_value").alias("amount"),
        F.col("_currency").alias("currency"),
        F.col("_ts").alias("event_timestamp"),
        F.col("_status").alias("status"),
        F.lit(spec.payment_type).alias("payment_type"),
        F.col("_method").alias("payment_method"),
        F.col("_metadata").alias("metadata"),
        F.lit(S.LATEST_VERSION).cast("int").alias("schema_version"),
        error_codes.alias("error_codes"),
        *[F.col(c) for c in landing],
    ]
    if keep_record:
        columns.append(F.col("record"))
    return staged.select(*columns)


def normalize_cards(raw: DataFrame, keep_record: bool = False) -> DataFrame:
    return normalize_feed(raw, CARDS, keep_record)


def normalize_transfers(raw: DataFrame, keep_record: bool = False) -> DataFrame:
    return normalize_feed(raw, TRANSFERS, keep_record)


def normalize_bills(raw: DataFrame, keep_record: bool = False) -> DataFrame:
    return normalize_feed(raw, BILLS, keep_record)


def normalize_all(raws: dict[str, DataFrame], keep_record: bool = False,
                  keep_landing: bool = True) -> DataFrame:
    """Normalise every feed given (keyed by source system) and concatenate them; duplicates are kept."""
    parts = []
    for spec in FEEDS:
        if spec.source_system not in raws:
            continue
        part = normalize_feed(raws[spec.source_system], spec, keep_record)
        if not keep_landing:
            part = part.drop(*spec.landing_columns)
        parts.append(part)
    if not parts:
        raise ValueError("no feed given")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def unify_feeds(raws: dict[str, DataFrame]) -> DataFrame:
    """Bag union of the normalised feeds: canonical columns plus ``error_codes``, landing columns dropped."""
    return normalize_all(raws, keep_landing=False).select(*S.CANONICAL_COLUMNS, "error_codes")


def split_valid(annotated: DataFrame) -> DataFrame:
    """Rows that pass the contract, without the annotation, ready to load."""
    return annotated.where(F.size("error_codes") == 0).select(*S.CANONICAL_COLUMNS)


def split_rejects(annotated: DataFrame) -> DataFrame:
    """Rows that break the contract: ids, codes, raw record and landing columns (needs ``record``)."""
    cols = ["source_system", "source_event_id", "error_codes", "record"]
    cols += [c for c in ("file_name", "landed_at") if c in annotated.columns]
    return annotated.where(F.size("error_codes") > 0).select(*cols)
