"""Column expressions that parse feed and record text into canonical values.

Every parser returns Columns only, so the work stays inside whole-stage code generation: no Python runs per
row. Each parser gives the parsed value (null when it fails) and boolean failure Columns that the contract
rules turn into error codes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import AMOUNT_INTEGER_DIGITS, AMOUNT_SCALE, AMOUNT_TYPE

# A numeral: optional sign, digits, optional '.' and digits, optional exponent. ASCII digits only; Java's
# '$' would accept a trailing newline, so the end is anchored with \z.
NUMERAL_PATTERN = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"

# ISO 8601 as accepted: yyyy-MM-dd, optionally 'T' or ' ' and HH:mm[:ss[.fff|.ffffff]], optionally followed
# by 'Z' or an offset +HH:MM / -HH:MM of less than a day. A time without a zone is read as UTC. Year 0000 does not exist.
ISO_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.(?:[0-9]{6}|[0-9]{3}))?)?(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?)?\z"
)

# Epoch milliseconds: optional minus sign and digits.
EPOCH_MS_PATTERN = r"^-?[0-9]+\z"

# Day-first bill dates: d/M/yyyy H:m, one or two digits for day, month, hour and minute.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{1,2}\z"
DAY_FIRST_FORMAT = "d/M/yyyy H:m"

# Exactly three Unicode letters.
CURRENCY_PATTERN = r"^\p{L}{3}\z"

# Instants representable for years 1 to 9999, in epoch milliseconds.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


@dataclass(frozen=True)
class ParsedAmount:
    """An amount text judged against the contract: value and the failing rules."""

    value: Column        # decimal(18,4); null whenever any amount rule fails
    not_numeral: Column  # amount_type
    negative: Column     # amount_negative
    inexact: Column      # amount_precision: more than 4 decimals or 14 integer digits


def parse_amount(text: Column) -> ParsedAmount:
    """Parse an amount text exactly.

    One regular-expression match checks the shape; the rest uses plain string functions. The scale and
    integer digits the value needs follow from its digits and exponent, so ``1.23456e2`` (123.456) is exact
    while ``1e-30`` is not, without any rounding cast deciding it. A null text yields nulls throughout.
    """
    is_numeral = text.rlike(NUMERAL_PATTERN)
    low = F.lower(text)
    has_exp = F.instr(low, "e") > 0
    mantissa = F.when(has_exp, F.substring_index(low, "e", 1)).otherwise(low)
    exp_text = F.when(has_exp, F.substring_index(low, "e", -1)).otherwise(F.lit("0"))
    first = F.substring(mantissa, 1, 1)
    signed = first.isin("+", "-")
    body = F.when(signed, F.substring(mantissa, 2, 1 << 30)).otherwise(mantissa)
    has_dot = F.instr(body, ".") > 0
    int_part = F.substring_index(body, ".", 1)
    frac_part = F.when(has_dot, F.substring_index(body, ".", -1)).otherwise(F.lit(""))
    digits = F.concat(int_part, frac_part)
    without_trailing = F.rtrim(digits, F.lit("0"))
    significant = F.ltrim(without_trailing, F.lit("0"))
    is_zero = significant == F.lit("")
    trailing_zeros = F.length(digits) - F.length(without_trailing)
    # Exponents longer than nine digits cannot describe an amount that fits; they stay null (out of range).
    unsigned_exp = F.when(F.substring(exp_text, 1, 1).isin("+", "-"), F.substring(exp_text, 2, 1 << 30))
    exp_digits = F.ltrim(unsigned_exp.otherwise(exp_text), F.lit("0"))
    exponent = F.when(F.length(exp_digits) <= 9, exp_text.try_cast(T.LongType()))
    # value = significant * 10^shift
    shift = exponent - F.length(frac_part) + trailing_zeros
    scale_needed = F.greatest(F.lit(0), -shift)
    integer_digits = F.greatest(F.lit(0), F.length(significant) + shift)
    # greatest() skips nulls, so an exponent out of range must be ruled out explicitly.
    fits = exponent.isNotNull() & (scale_needed <= AMOUNT_SCALE) & (integer_digits <= AMOUNT_INTEGER_DIGITS)
    exact = is_zero | F.coalesce(fits, F.lit(False))
    negative = is_numeral & (first == "-") & ~is_zero
    inexact = is_numeral & ~exact
    value = F.when(is_numeral & exact & ~negative,
                   F.when(is_zero, F.lit(0).cast(AMOUNT_TYPE)).otherwise(text.try_cast(AMOUNT_TYPE)))
    return ParsedAmount(value=value, not_numeral=~is_numeral, negative=negative, inexact=inexact)


AMOUNT_FLAGS = ("value", "not_numeral", "negative", "inexact")


def with_amount(df: DataFrame, text: str, prefix: str) -> DataFrame:
    """Add the parse of amount text column ``text`` as ``<prefix>value``, ``<prefix>not_numeral``,
    ``<prefix>negative`` and ``<prefix>inexact``.

    Same rules as ``parse_amount``, computed in stages of named columns: each stage refers to the previous
    one by name, so the expression trees stay small and the whole projection compiles into one
    code-generated stage (a single nested expression would be duplicated many times over).
    """
    p = prefix
    steps = [
        {"num": F.col(text).rlike(NUMERAL_PATTERN), "low": F.expr(f"lower({text})")},
        {"mant": F.expr(f"if(instr({p}low, 'e') > 0, substring_index({p}low, 'e', 1), {p}low)"),
         "exp": F.expr(f"if(instr({p}low, 'e') > 0, substring_index({p}low, 'e', -1), '0')")},
        {"sign": F.expr(f"substring({p}mant, 1, 1)"),
         "body": F.expr(f"if(substring({p}mant, 1, 1) in ('+', '-'), substring({p}mant, 2), {p}mant)"),
         "e": F.expr(f"if(length(trim(LEADING '0' FROM if(substring({p}exp, 1, 1) in ('+', '-'), "
                     f"substring({p}exp, 2), {p}exp))) <= 9, try_cast({p}exp AS BIGINT), NULL)")},
        {"frac": F.expr(f"if(instr({p}body, '.') > 0, substring_index({p}body, '.', -1), '')"),
         "digits": F.expr(f"replace({p}body, '.', '')")},
        {"trimmed": F.expr(f"trim(TRAILING '0' FROM {p}digits)")},
        {"sig_len": F.expr(f"length(trim(LEADING '0' FROM {p}trimmed))"),
         "shift": F.expr(f"{p}e - length({p}frac) + length({p}digits) - length({p}trimmed)")},
        {"zero": F.expr(f"{p}sig_len = 0"),
         "fits": F.expr(f"{p}e IS NOT NULL AND greatest(0, -{p}shift) <= {AMOUNT_SCALE} "
                        f"AND greatest(0, {p}sig_len + {p}shift) <= {AMOUNT_INTEGER_DIGITS}")},
        {"negative": F.expr(f"{p}num AND {p}sign = '-' AND NOT {p}zero"),
         "inexact": F.expr(f"{p}num AND NOT ({p}zero OR coalesce({p}fits, false))"),
         "not_numeral": F.expr(f"NOT {p}num")},
        {"value": F.expr(f"CASE WHEN {p}num AND NOT {p}negative AND NOT {p}inexact THEN "
                         f"CASE WHEN {p}zero THEN CAST(0 AS DECIMAL(18,4)) ELSE try_cast({text} AS DECIMAL(18,4)) END "
                         f"END")},
    ]
    scratch = []
    for step in steps:
        df = df.withColumns({prefix + k: v for k, v in step.items()})
        scratch += [prefix + k for k in step if k not in AMOUNT_FLAGS]
    return df.drop(*scratch)


def parse_iso_timestamp(text: Column) -> Column:
    """ISO 8601 text to a UTC instant; null when the shape or the date is invalid.

    The shape is checked once. Spark's timestamp cast then converts the local time as UTC (the session zone is pinned to that),
    and the offset is taken off afterwards, since the cast knows none beyond 18 hours. The cast needs seconds before a 'Z'.
    """
    offset = (F.length(text) > 16) & F.substring(text, -6, 1).isin("+", "-")
    local = F.when(offset, F.substring(text, F.lit(1), F.length(text) - 6)).otherwise(text)
    local = F.when(F.substring(text, 17, 1) == "Z", F.concat(F.substring(text, 1, 16), F.lit(":00Z"))).otherwise(local)
    instant = F.when(text.rlike(ISO_PATTERN), local.try_cast(T.TimestampType()))
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(text, -2, 2).try_cast("int")
    ahead = F.when(F.substring(text, -6, 1) == "+", minutes).otherwise(-minutes).cast("long")
    return F.when(offset, F.timestamp_micros(F.unix_micros(instant) - ahead * 60_000_000)).otherwise(instant)


def timestamp_or_parse_iso(col: Column, data_type: T.DataType) -> Column:
    """Pass typed timestamps through; parse text as ISO 8601."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return col.cast(T.TimestampType())
    return parse_iso_timestamp(col)


def parse_epoch_millis(text: Column) -> Column:
    """Epoch-millisecond text to a UTC instant, kept to the millisecond, for years 1 to 9999."""
    millis = F.when(text.rlike(EPOCH_MS_PATTERN), text.try_cast(T.LongType()))
    in_range = (millis >= MIN_EPOCH_MS) & (millis <= MAX_EPOCH_MS)
    return F.when(in_range, F.timestamp_millis(millis))


def parse_day_first(text: Column) -> Column:
    """Day-first ``d/M/yyyy H:m`` text, read as UTC; impossible dates and times give null."""
    return F.when(text.rlike(DAY_FIRST_PATTERN), F.try_to_timestamp(text, F.lit(DAY_FIRST_FORMAT)))


TIME_PARSERS = {
    "iso": parse_iso_timestamp,
    "epoch_ms": parse_epoch_millis,
    "day_first": parse_day_first,
}


def upper_currency(text: Column) -> Column:
    """Currency as stored: upper-cased, never trimmed."""
    return F.upper(text)


def currency_is_shaped(upper_text: Column) -> Column:
    """True when the (upper-cased) currency is exactly three Unicode letters."""
    return F.coalesce(upper_text.rlike(CURRENCY_PATTERN), F.lit(False))


def map_words(col: Column, mapping: dict[str, str]) -> Column:
    """Exact-case lookup of a word in a small literal vocabulary; null for any other word."""
    pairs = []
    for source, target in mapping.items():
        pairs.extend([F.lit(source), F.lit(target)])
    return F.try_element_at(F.create_map(*pairs), col)


def codes(*rules: tuple[str, Column]) -> Column:
    """The codes of every failing rule as a sorted, distinct array (empty when all pass).

    Rules are ordered by code up front and joined with ``concat_ws`` (which skips the passing ones), so no
    higher-order array function is involved and the projection stays in whole-stage code generation.
    """
    merged: dict[str, Column] = {}
    for code, cond in rules:
        broken = F.coalesce(cond, F.lit(False))
        merged[code] = merged[code] | broken if code in merged else broken
    if not merged:
        return F.array().cast("array<string>")
    joined = F.concat_ws(",", *[F.when(merged[code], F.lit(code)) for code in sorted(merged)])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))
