"""Declarative specifications of the three product feeds, and their readers.

A feed is described, not coded: which raw column fills which canonical field, how its time text is written
and which status words it uses. A further feed is one more ``FeedSpec``, which its user can declare: ``declared_feed`` makes one
from the columns it names, and ``read_declared_feed`` reads its files whatever the order of their columns.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_utc


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed maps onto the canonical payment event."""

    source_system: str
    payment_type: str
    table: str                       # name of the landed feed table
    columns: tuple[str, ...]         # payload columns, as in the CSV header
    source_id: str
    customer: str
    amount: str
    currency: str | None             # None: every payment is in ``fixed_currency``
    time: str
    time_format: str                 # "iso", "epoch_ms" or "day_first"
    status: str
    status_words: dict[str, str]     # exact-case source word -> canonical status
    method: str
    metadata: tuple[str, ...]
    counterparty_id: str | None = None
    counterparty_name: str | None = None
    fixed_currency: str | None = None
    landing_columns: tuple[str, ...] = field(default=("file_name", "landed_at"))

    @property
    def string_schema(self) -> T.StructType:
        """The declared CSV schema: every payload column as a string, in header order."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])


# Status vocabularies of the feeds, in the order completed, failed, pending.
CARD_STATUS_WORDS = {"approved": "completed", "declined": "failed", "pending": "pending"}
TRANSFER_STATUS_WORDS = {"COMPLETED": "completed", "FAILED": "failed", "PROCESSING": "pending"}
BILL_STATUS_WORDS = {"success": "completed", "failed": "failed", "in_progress": "pending"}

CARDS = FeedSpec(
    source_system="cards",
    payment_type="card_transaction",
    table="card_feed",
    columns=("txn_id", "card_number", "customer_id", "merchant_name", "txn_amount", "txn_currency",
             "txn_timestamp", "txn_status", "card_type", "mcc_code"),
    source_id="txn_id",
    customer="customer_id",
    amount="txn_amount",
    currency="txn_currency",
    time="txn_timestamp",
    time_format="iso",
    status="txn_status",
    status_words=CARD_STATUS_WORDS,
    method="card_type",
    metadata=("card_number", "mcc_code"),
    counterparty_name="merchant_name",
)

TRANSFERS = FeedSpec(
    source_system="transfers",
    payment_type="transfer",
    table="transfer_feed",
    columns=("transfer_id", "sender_id", "receiver_id", "amount", "ccy", "created_at", "state",
             "transfer_type", "reference_note"),
    source_id="transfer_id",
    customer="sender_id",
    amount="amount",
    currency="ccy",
    time="created_at",
    time_format="epoch_ms",
    status="state",
    status_words=TRANSFER_STATUS_WORDS,
    method="transfer_type",
    metadata=("reference_note",),
    counterparty_id="receiver_id",
)

BILLS = FeedSpec(
    source_system="bill_payments",
    payment_type="bill_payment",
    table="bill_feed",
    columns=("payment_id", "user_id", "biller_code", "biller_name", "pay_amount", "currency_code",
             "payment_date", "payment_status", "bill_category", "account_number"),
    source_id="payment_id",
    customer="user_id",
    amount="pay_amount",
    currency="currency_code",
    time="payment_date",
    time_format="day_first",
    status="payment_status",
    status_words=BILL_STATUS_WORDS,
    method="bill_category",
    metadata=("account_number",),
    counterparty_id="biller_code",
    counterparty_name="biller_name",
)


def declared_feed(source_system: str, payment_type: str, *, source_id: str, customer: str, amount: str, time: str, status: str,
                  status_words: dict[str, str], method: str, currency: str | None = None, fixed_currency: str | None = None,
                  time_format: str = "iso", metadata: tuple[str, ...] = (), counterparty_id: str | None = None,
                  counterparty_name: str | None = None) -> FeedSpec:
    """A feed described by its user. Its files need the columns named here, in any order, and may have more."""
    if (currency is None) == (fixed_currency is None):
        raise ValueError("declare either the column of the currency or one currency for all payments")
    named = [source_id, customer, counterparty_id, counterparty_name, amount, currency, time, status, method, *metadata]
    return FeedSpec(source_system=source_system, payment_type=payment_type, table=source_system,
                    columns=tuple(dict.fromkeys(c for c in named if c)), source_id=source_id, customer=customer, amount=amount,
                    currency=currency, fixed_currency=fixed_currency, time=time, time_format=time_format, status=status,
                    status_words=status_words, method=method, metadata=metadata, counterparty_id=counterparty_id,
                    counterparty_name=counterparty_name)


FEEDS: tuple[FeedSpec, ...] = (CARDS, TRANSFERS, BILLS)
FEEDS_BY_SYSTEM = {f.source_system: f for f in FEEDS}


# Null marker for CSV reads: an unquoted empty cell reads as null, a quoted "" as ''.
CSV_READ_NULL = "\u0000"


class MissingFeedColumns(ValueError):
    """A feed lacks a column its specification needs; raised before anything is written."""


def check_columns(df: DataFrame, spec: FeedSpec) -> None:
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise MissingFeedColumns(f"feed {spec.source_system!r} is missing columns {missing}")


def read_feed_table(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    """Read a landed feed stored as a Parquet table ``<tables_dir>/<table>.parquet``; columns bind by name."""
    ensure_utc(spark)
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{spec.table}.parquet")
    check_columns(df, spec)
    return df


def read_feed_csv(spark: SparkSession, path: str, spec: FeedSpec, multi_line: bool = True) -> DataFrame:
    """Read headed CSV feed files as strings, binding columns by header name.

    The header of the files names the columns, so a reordered file layout still binds correctly; a file whose
    header disagrees with the first file's is refused (``enforceSchema=false``) rather than bound by position.
    ``multi_line`` keeps quoted newlines intact; it makes each file one task, so turn it off for large
    files known to have none. An empty cell reads as null and a quoted empty string as ''.
    """
    ensure_utc(spark)
    reader = spark.read.options(header=True, escape='"', multiLine=multi_line, enforceSchema=False,
                                mode="FAILFAST")
    header = reader.csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    df = reader.schema(schema).options(nullValue=CSV_READ_NULL, emptyValue="").csv(path)
    check_columns(df, spec)
    return df


def _first_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and ``header``, its first line, for every file below ``path``. A file's beginning is read by one task, in order."""
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    return (lines.where("_metadata.file_block_start = 0").groupBy(F.col("_metadata.file_path").alias("file"))
            .agg(F.first("value").alias("header")))


def read_declared_feed(spark: SparkSession, path: str, spec: FeedSpec, multi_line: bool = True) -> DataFrame:
    """Read all headed CSV files below ``path`` as strings, each bound by its own header.

    Files whose headers are alike are read together, so there is one scan per order of columns, not per file. A file that lacks a
    declared column stops the read before any row is used. Columns that aren't declared are left out, and an empty cell
    reads as ''. Names of columns may not contain line breaks. The driver holds the list of files, as Spark itself does.
    """
    ensure_utc(spark)
    layouts = _first_lines(spark, path).groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    if not layouts:
        raise FileNotFoundError(f"no files of feed {spec.source_system!r} below {path}")
    parts = []
    for layout in sorted(layouts, key=lambda row: row["header"]):
        header = next(csv.reader([layout["header"].removeprefix("\ufeff")]))
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        rows = (spark.read.schema(schema).options(header=True, escape='"', multiLine=multi_line, mode="FAILFAST", nullValue=CSV_READ_NULL,
                                                  emptyValue="").csv(sorted(map(unquote, layout["files"]))))
        check_columns(rows, spec)
        parts.append(rows.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in spec.columns]))
    return reduce(DataFrame.unionAll, parts)
