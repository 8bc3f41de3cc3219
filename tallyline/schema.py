"""Canonical payment-event schema, contract versions, value domains and error codes."""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical event, contract version 2: the 14 columns every feed is normalised into.
CANONICAL_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_id", T.StringType()),
    ("source_system", T.StringType()),
    ("source_event_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("counterparty_id", T.StringType()),
    ("counterparty_name", T.StringType()),
    ("amount", T.DecimalType(18, 4)),
    ("currency", T.StringType()),
    ("event_timestamp", T.TimestampType()),
    ("status", T.StringType()),
    ("payment_type", T.StringType()),
    ("payment_method", T.StringType()),
    ("metadata", T.MapType(T.StringType(), T.StringType())),
    ("schema_version", T.IntegerType()),
]
CANONICAL_COLUMNS = [name for name, _ in CANONICAL_FIELDS]
CANONICAL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CANONICAL_FIELDS])

# Warehouse table = canonical event plus the load that wrote it.
WAREHOUSE_FIELDS = CANONICAL_FIELDS + [("load_id", T.StringType()), ("loaded_at", T.TimestampType())]
WAREHOUSE_COLUMNS = [name for name, _ in WAREHOUSE_FIELDS]
WAREHOUSE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in WAREHOUSE_FIELDS])

# Stored decimal type of amounts, and its limits.
AMOUNT_TYPE = T.DecimalType(18, 4)
AMOUNT_SCALE = 4
AMOUNT_INTEGER_DIGITS = 14

# Version-1 contract fields: V2 without counterparty_id, counterparty_name and metadata.
V1_COLUMNS = [c for c in CANONICAL_COLUMNS if c not in ("counterparty_id", "counterparty_name", "metadata")]

# Fields every contract version requires.
REQUIRED_FIELDS = [
    "source_system", "source_event_id", "customer_id", "amount",
    "currency", "event_timestamp", "status", "payment_type",
]

# Exact-case value domains of the contract.
SOURCE_SYSTEMS = ["cards", "transfers", "bill_payments"]
STATUSES = ["completed", "failed", "pending"]
PAYMENT_TYPES = ["card_transaction", "transfer", "bill_payment"]
DOMAINS = {"source_system": SOURCE_SYSTEMS, "status": STATUSES, "payment_type": PAYMENT_TYPES}

LATEST_VERSION = 2
REGISTERED_VERSIONS = (1, 2)

# Error codes written to dead letters.
CURRENCY_SHAPE = "currency_shape"
AMOUNT_TYPE_CODE = "amount_type"
AMOUNT_NEGATIVE = "amount_negative"
AMOUNT_PRECISION = "amount_precision"
TIMESTAMP_TYPE = "event_timestamp_type"
SCHEMA_VERSION_UNKNOWN = "schema_version_unknown"


def required_code(field: str) -> str:
    return f"{field}_required"


def domain_code(field: str) -> str:
    return f"{field}_domain"


# Contract records as upstream producers send them: every value as text except metadata and version.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    (n, T.StringType()) if n not in ("metadata", "schema_version") else (n, t) for n, t in CANONICAL_FIELDS
]
RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])

# Filter set of the dashboard, shaped like a saved filter.
FILTER_FIELDS = ["source_systems", "payment_types", "statuses", "currencies",
                 "date_from", "date_to", "amount_min", "amount_max"]
