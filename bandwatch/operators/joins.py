"""Join strategies with explicit size checks.

A side is broadcast only after its row count is known to be under a bound.
Beyond the bound the join shuffles, and the many-to-one rule lookup salts
its keys so that one very popular ticker is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast side of this many rows of a few narrow columns stays well
# under executor memory.
MAX_BROADCAST_ROWS = 2_000_000
# Number of salt values a hot join key is spread over in the shuffled path.
SALT_BUCKETS = 32


def row_bound(df: DataFrame, rows: int | None = None) -> int:
    """Row count of ``df`` unless a caller already knows an upper bound."""
    return df.count() if rows is None else rows


def small_or_none(df: DataFrame, rows: int | None = None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """``broadcast(df)`` when its row count is within ``max_rows``, else None."""
    return F.broadcast(df) if row_bound(df, rows) <= max_rows else None


def semi_by_keys(big: DataFrame, keys: DataFrame, on: str, keys_rows: int | None = None, how: str = "left_semi") -> DataFrame:
    """Filter ``big`` by membership of ``on`` in ``keys`` (semi or anti).

    The key set is broadcast when small, so the big side is filtered in place
    without moving; otherwise both sides shuffle on the key.
    """
    distinct_keys = keys.select(on).distinct()
    small = small_or_none(distinct_keys, keys_rows)
    return big.join(small if small is not None else distinct_keys, on, how)


def salted_left_join(big: DataFrame, small: DataFrame, on: str, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Left join of ``big`` to ``small`` (unique on ``on``) with salted keys.

    Each big row takes a salt from a hash of all its columns (deterministic,
    so a recomputed task routes rows the same way); each small row is copied
    once per salt. A key holding a third of the big side lands in ``buckets``
    tasks instead of one.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(buckets))
    left = big.withColumn("_salt", salt)
    right = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return left.join(right, [on, "_salt"], "left").drop("_salt")


def lookup(big: DataFrame, small: DataFrame, on: str, small_rows: int | None = None) -> DataFrame:
    """Many-to-one left lookup of ``small`` (unique on ``on``) into ``big``."""
    b = small_or_none(small, small_rows)
    if b is not None:
        return big.join(b, on, "left")
    return salted_left_join(big, small, on)
