"""Validate decoded quotes and conform them to the snapshot schema.

Every decoded element gets exactly one outcome: a reject reason, or a staged
row with its daily key, load date, rounded measures and parsed quote time.
Both come from one projection, so validation and staging cannot disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.coercion import (
    BIGINT_MAX,
    BIGINT_MIN,
    INT_MAX,
    INT_MIN,
    cents_overflow,
    iso_instant_utc,
    to_bigint,
    to_cents,
    to_int,
    whole_overflow,
)
from bandwatch.schemas import TWO_PLACE_MEASURES

SYMBOL_WIDTH = 10
NAME_WIDTH = 50
IMAGE_WIDTH = 255


def daily_key(symbol: Column, run_date: Column) -> Column:
    """``<symbol>_<yyyy-MM-dd>`` of the load date; case is kept."""
    return F.concat(symbol, F.lit("_"), F.date_format(run_date, "yyyy-MM-dd"))


def reject_reason(records: DataFrame) -> Column:
    """First failing check: no_symbol, width, timestamp, overflow; else NULL.

    Widths count Unicode code points. NULL measures are not failures, unless
    a column ``too_large`` says that the number did not fit.
    """
    width = (
        (F.length("symbol") > SYMBOL_WIDTH)
        | (F.length("name") > NAME_WIDTH)
        | (F.length("image") > IMAGE_WIDTH)
    )
    overflow = F.coalesce(F.col("too_large"), F.lit(False)) if "too_large" in records.columns else F.lit(False)
    for m in TWO_PLACE_MEASURES:
        overflow = overflow | F.coalesce(cents_overflow(F.col(m)), F.lit(False))
    for m in ("market_cap", "total_volume"):
        overflow = overflow | F.coalesce(whole_overflow(F.col(m), BIGINT_MIN, BIGINT_MAX), F.lit(False))
    overflow = overflow | F.coalesce(
        whole_overflow(F.col("market_cap_rank"), INT_MIN, INT_MAX), F.lit(False)
    )
    return (
        F.when(F.col("symbol").isNull(), F.lit("no_symbol"))
        .when(F.coalesce(width, F.lit(False)), F.lit("width"))
        .when(iso_instant_utc(F.col("last_updated")).isNull(), F.lit("timestamp"))
        .when(overflow, F.lit("overflow"))
    )


def with_reject_reason(records: DataFrame) -> DataFrame:
    return records.withColumn("reason", reject_reason(records))


def quote_rejects(records: DataFrame) -> DataFrame:
    """Decoded quotes that cannot be stored, with one reason each."""
    return (
        with_reject_reason(records)
        .filter(F.col("reason").isNotNull())
        .select("fetch_seq", "pos", "coin_id", "symbol", "reason")
    )


def conform(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Snapshot columns plus fetch_seq, pos and coin_id for valid rows only.

    Expects rows already filtered to valid ones (see stage_batch).
    """
    cols = [
        daily_key(F.col("symbol"), F.col("run_date")).alias("id"),
        F.col("symbol"),
        F.col("name"),
        F.col("image").alias("image_url"),
        to_cents(F.col("current_price")).alias("current_price"),
        to_bigint(F.col("market_cap")).alias("market_cap"),
        to_int(F.col("market_cap_rank")).alias("market_cap_rank"),
        to_bigint(F.col("total_volume")).alias("total_volume"),
        to_cents(F.col("high_24h")).alias("high_24h"),
        to_cents(F.col("low_24h")).alias("low_24h"),
        to_cents(F.col("price_change_24h")).alias("price_change_24h"),
        to_cents(F.col("price_change_percentage_24h")).alias("price_change_percentage_24h"),
        iso_instant_utc(F.col("last_updated")).alias("last_updated"),
        F.col("run_date").alias("inserted_at"),
        F.col("fetch_seq"),
        F.col("pos"),
        F.col("coin_id"),
    ]
    return records.select(*cols, *carry)


def stage_batch(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Conform every valid decoded quote; repeats are kept."""
    valid = with_reject_reason(records).filter(F.col("reason").isNull())
    return conform(valid, carry)
