"""Narrowing of decoded quote values to the stored snapshot types.

All expressions are built-in Spark SQL functions, so they stay inside
whole-stage code generation. Rounding is half away from zero, which is what
``round`` does on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandwatch.schemas import CENTS

# Largest magnitude a DECIMAL(18,2) column holds is just below 10^16.
CENTS_LIMIT = 10**16
BIGINT_MIN = -(2**63)
BIGINT_MAX = 2**63 - 1
INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# ISO-8601 date 'T' time to the second, up to six fraction digits, optional zone.
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)
_LOCAL_PART = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)"
_OFFSET_PART = r"([+-])(\d{2}):(\d{2})\z"


def round_cents(value: Column) -> Column:
    """Round to two places, half away from zero; still the wide decimal."""
    return F.round(value, 2)


def cents_overflow(value: Column) -> Column:
    """True when the rounded value does not fit DECIMAL(18,2)."""
    # A narrow literal type keeps the comparison exact at two places.
    return F.abs(round_cents(value)) >= F.lit(CENTS_LIMIT).cast("decimal(17,0)")


def to_cents(value: Column) -> Column:
    """Stored two-place value; NULL stays NULL and overflow gives NULL."""
    return round_cents(value).try_cast(CENTS)


def round_whole(value: Column) -> Column:
    return F.round(value, 0)


def whole_overflow(value: Column, low: int, high: int) -> Column:
    rounded = round_whole(value)
    return (rounded < F.lit(low)) | (rounded > F.lit(high))


def to_bigint(value: Column) -> Column:
    return round_whole(value).try_cast("bigint")


def to_int(value: Column) -> Column:
    return round_whole(value).try_cast("int")


def is_iso_instant(text: Column) -> Column:
    """Shape check for quote times; '', 'junk' and a bare year fail."""
    return F.coalesce(text.rlike(ISO_INSTANT_PATTERN), F.lit(False))


def iso_instant_utc(text: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ of an ISO-8601 instant.

    The local part is read without a zone and the offset is subtracted
    explicitly, so the result does not depend on the session time zone. Text
    without a zone is taken as UTC. Impossible dates give NULL.
    """
    local = F.regexp_extract(text, _LOCAL_PART, 1).try_cast("timestamp_ntz")
    sign = F.regexp_extract(text, _OFFSET_PART, 1)
    hours = F.regexp_extract(text, _OFFSET_PART, 2)
    minutes = F.regexp_extract(text, _OFFSET_PART, 3)
    offset = F.when(
        sign != F.lit(""),
        F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
        * (hours.cast("int") * 60 + minutes.cast("int")),
    ).otherwise(F.lit(0))
    return F.when(is_iso_instant(text), local - F.make_dt_interval(mins=offset))
