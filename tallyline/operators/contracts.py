"""Versioned data contracts applied to whole tables.

A contract version is a set of rules; each rule is a Column that is true when a record breaks it. Every
violated rule of a record is reported (``error_codes``, distinct and ascending), and a record with codes is
diverted rather than raised, so a bad record never stops a batch. Version 2 is the latest.

Records may arrive as text (as producers serialise them) or already typed (re-applying a contract to its
own output); parsing adapts to the column types, so applying an upgrade twice equals applying it once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions.ids import random_event_id
from ..functions.parsing import codes, currency_is_shaped, timestamp_or_parse_iso, with_amount


def empty_metadata() -> Column:
    return F.create_map().cast("map<string,string>")


@dataclass(frozen=True)
class ExtraRule:
    """A rule added to the contract by its user: ``broken_if`` is an SQL condition over the columns of a record. A condition that
    nulls leave undecided isn't broken."""

    code: str
    broken_if: str

    def __post_init__(self) -> None:
        if not self.code or "," in self.code:
            raise ValueError(f"an error code is a word without commas, not {self.code!r}")


#: Payment type of each source system.
SYSTEM_TYPES = dict(zip(S.SOURCE_SYSTEMS, S.PAYMENT_TYPES))

#: Rules that most teams want on top of version 2: a customer that can be told, and a payment type that fits its source.
CUSTOMER_BLANK = ExtraRule("customer_blank", "trim(customer_id) = ''")
SYSTEM_TYPE_MISMATCH = ExtraRule("system_type_mismatch", " OR ".join(
    f"(source_system = '{system}' AND payment_type IN ({', '.join(repr(t) for t in S.PAYMENT_TYPES if t != own)}))"
    for system, own in SYSTEM_TYPES.items()))


class UnknownContractVersion(ValueError):
    """Raised before any work when a caller asks for a contract version that is not registered."""


def _col(df: DataFrame, name: str, dtype: T.DataType = T.StringType()) -> tuple[Column, T.DataType]:
    """A record column, or a typed null when the record layout lacks it."""
    if name in df.columns:
        return F.col(name), df.schema[name].dataType
    return F.lit(None).cast(dtype), dtype


def _prepared(records: DataFrame) -> DataFrame:
    """Records plus their parsed amount (``_a_*`` columns) and time (``_ts``), computed once in small stages."""
    amount_col, amount_type = _col(records, "amount")
    if isinstance(amount_type, T.DecimalType):
        df = records.withColumns({
            "_a_value": F.when(amount_col >= 0, amount_col.cast(S.AMOUNT_TYPE)),
            "_a_not_numeral": F.lit(False),
            "_a_negative": amount_col < 0,
            "_a_inexact": F.lit(False),
        })
    else:
        text = amount_col.cast("decimal(38,18)").cast("string") if isinstance(
            amount_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)) \
            else amount_col.cast("string")
        df = with_amount(records.withColumn("_amount_text", text), "_amount_text", "_a_").drop("_amount_text")
    ts_col, ts_type = _col(records, "event_timestamp")
    return df.withColumn("_ts", timestamp_or_parse_iso(ts_col, ts_type))


def _rules(df: DataFrame, version: int) -> list[tuple[str, Column]]:
    """(code, broken) pairs of the contract ``version`` over prepared records (see ``_prepared``)."""
    rules: list[tuple[str, Column]] = []
    for field in S.REQUIRED_FIELDS:
        c, _ = _col(df, field)
        rules.append((S.required_code(field), c.isNull()))
    amount_col, _ = _col(df, "amount")
    ts_col, _ = _col(df, "event_timestamp")
    rules.append((S.AMOUNT_TYPE_CODE, amount_col.isNotNull() & F.col("_a_not_numeral")))
    rules.append((S.TIMESTAMP_TYPE, ts_col.isNotNull() & F.col("_ts").isNull()))
    for field, domain in S.DOMAINS.items():
        c, _ = _col(df, field)
        rules.append((S.domain_code(field), c.isNotNull() & ~c.isin(domain)))
    if version >= 2:
        cur, _ = _col(df, "currency")
        rules.append((S.CURRENCY_SHAPE, cur.isNotNull() & ~currency_is_shaped(F.upper(cur))))
        rules.append((S.AMOUNT_NEGATIVE, amount_col.isNotNull() & F.col("_a_negative")))
        rules.append((S.AMOUNT_PRECISION, amount_col.isNotNull() & F.col("_a_inexact")))
    return rules


def contract_codes(df: DataFrame, version: int) -> Column:
    """Sorted distinct codes of every rule of ``version`` a prepared record breaks; [] when it is valid."""
    return codes(*_rules(df, version))


def _judge(records: DataFrame, version: int, extra: Sequence[ExtraRule] = ()) -> DataFrame:
    prepared = _prepared(records)
    rules = _rules(prepared, version) + [(rule.code, F.expr(rule.broken_if)) for rule in extra]
    out = prepared.select(
        _col(records, "event_id")[0].alias("event_id"),
        _col(records, "source_system")[0].alias("source_system"),
        _col(records, "source_event_id")[0].alias("source_event_id"),
        _col(records, "schema_version", T.IntegerType())[0].cast("int").alias("schema_version"),
        codes(*rules).alias("error_codes"),
    )
    return out.withColumn("valid", F.size("error_codes") == 0)


def validate_v1(records: DataFrame) -> DataFrame:
    """Judge every record by the version-1 rules only (negative amounts and any currency text pass)."""
    return _judge(records, 1)


def validate_v2(records: DataFrame) -> DataFrame:
    """Judge every record by the version-2 rules as it stands, without migrating it."""
    return _judge(records, 2)


def validate_declared_rules(records: DataFrame, extra: Sequence[ExtraRule] = (CUSTOMER_BLANK, SYSTEM_TYPE_MISMATCH)) -> DataFrame:
    """Judge every record by the version-2 rules and by rules of the caller's own, in any order. Rules that share a code are
    one rule, broken if either is."""
    return _judge(records, 2, extra)


def check_version(version: int) -> int:
    if version not in S.REGISTERED_VERSIONS:
        raise UnknownContractVersion(f"no contract registered for version {version}; "
                                     f"registered versions are {list(S.REGISTERED_VERSIONS)}")
    return version


def validate_contract_version(records: DataFrame, version: int) -> DataFrame:
    """Validate against a caller-chosen registered version; the records' own version is not consulted."""
    check_version(version)
    return _judge(records, version)


def apply_defaults(records: DataFrame) -> DataFrame:
    """Fill contract defaults without parsing: a new id where missing, empty metadata, version 1 if absent."""
    cols = []
    for name, dtype in S.RECORD_FIELDS:
        c, _ = _col(records, name, dtype)
        if name == "event_id":
            c = F.coalesce(c, random_event_id())
        elif name == "metadata":
            c = F.coalesce(c, empty_metadata())
        elif name == "schema_version":
            c = F.coalesce(c.cast("int"), F.lit(1))
        cols.append(c.alias(name))
    return records.select(*cols)


def _upgrade_columns(records: DataFrame) -> list[Column]:
    """Canonical columns of ``ensure_latest_version`` plus ``error_codes``, over prepared records."""
    version_raw, _ = _col(records, "schema_version", T.IntegerType())
    version = version_raw.cast("int")
    is_v1 = version.isNull() | (version == 1)
    is_v2 = version == 2
    v2_codes = contract_codes(records, 2)
    computed = (F.when(is_v1 | is_v2, v2_codes)
                .otherwise(F.array(F.lit(S.SCHEMA_VERSION_UNKNOWN))))
    if "error_codes" in records.columns:
        # A record already judged keeps its verdict, which makes the upgrade idempotent.
        prior = F.col("error_codes")
        computed = F.when(F.coalesce(F.size(prior), F.lit(0)) > 0, prior).otherwise(computed)
    metadata, _ = _col(records, "metadata", T.MapType(T.StringType(), T.StringType()))
    cp_id, _ = _col(records, "counterparty_id")
    cp_name, _ = _col(records, "counterparty_name")
    null_str = F.lit(None).cast("string")

    def text(name: str) -> Column:
        return _col(records, name)[0].cast("string")

    return [
        F.coalesce(text("event_id"), random_event_id()).alias("event_id"),
        text("source_system").alias("source_system"),
        text("source_event_id").alias("source_event_id"),
        text("customer_id").alias("customer_id"),
        F.when(is_v1, null_str).otherwise(cp_id.cast("string")).alias("counterparty_id"),
        F.when(is_v1, null_str).otherwise(cp_name.cast("string")).alias("counterparty_name"),
        F.col("_a_value").alias("amount"),
        F.upper(text("currency")).alias("currency"),
        F.col("_ts").alias("event_timestamp"),
        text("status").alias("status"),
        text("payment_type").alias("payment_type"),
        text("payment_method").alias("payment_method"),
        F.when(is_v1, empty_metadata()).otherwise(F.coalesce(metadata, empty_metadata())).alias("metadata"),
        F.when(is_v1, F.lit(S.LATEST_VERSION)).otherwise(version).cast("int").alias("schema_version"),
        computed.alias("error_codes"),
    ]


def migrate_v1_to_v2(records: DataFrame) -> DataFrame:
    """Upgrade version-1 and versionless records to version 2 and judge them by the version-2 rules.

    Counterparty fields are reset to null and metadata to the empty map, as version 1 has neither; a
    negative amount that version 1 accepts therefore still fails here.
    """
    version, _ = _col(records, "schema_version", T.IntegerType())
    v1 = _prepared(records.where(version.isNull() | (version.cast("int") == 1)))
    return v1.select(*_upgrade_columns(v1))


def ensure_latest_version(records: DataFrame) -> DataFrame:
    """Bring every record to version 2: pass version 2, migrate 1 or absent, flag any other version."""
    prepared = _prepared(records)
    return prepared.select(*_upgrade_columns(prepared))


def with_record_json(records: DataFrame) -> DataFrame:
    """Attach the record as JSON text (nulls kept), for dead letters."""
    fields = []
    for name, dtype in records.dtypes:
        value = F.col(name)
        if dtype == "timestamp":
            value = F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        elif dtype.startswith("map") or dtype.startswith("array") or dtype.startswith("struct"):
            fields.append(value.alias(name))
            continue
        fields.append(value.cast("string").alias(name))
    return records.withColumn("record", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))


def upgrade_with_records(records: DataFrame) -> DataFrame:
    """``ensure_latest_version`` that also keeps the original record as JSON for dead letters."""
    prepared = _prepared(with_record_json(records))
    return prepared.select(*_upgrade_columns(prepared), "record")
