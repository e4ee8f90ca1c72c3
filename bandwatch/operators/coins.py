"""Coins as the provider knows them: versions of their names, and price bars.

Both work on all landed quotes. A coin that is on almost every page is split by
ranges of fetches or by quote time, and only the few rows left per range meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of fetches in which a coin's quotes are compared at first.
FETCH_RANGES = 256

_NAMES = ("symbol", "name", "image")


def _numbered_runs(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with the number ``_run`` of the run of equal names that each is in."""
    w = Window.partitionBy(*group).orderBy(*order)
    names = F.struct(*_NAMES)
    starts = F.when(names.eqNullSafe(F.lag(names).over(w)), 0).otherwise(1)
    return rows.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(w).cast("int"))


def fetch_width(pages: DataFrame, ranges: int = FETCH_RANGES) -> int:
    """Width of equal ranges of fetch_seq that cover all ``pages``."""
    low, high = pages.agg(F.min("fetch_seq"), F.max("fetch_seq")).first()
    return 1 if low is None else (high - low) // ranges + 1


def coin_versions(records: DataFrame, width: int) -> DataFrame:
    """Runs of successive quotes in which a coin keeps its ticker, name and logo.

    Runs are found within ranges of ``width`` in fetch_seq, then joined where one
    ends as the next begins, so a coin with very many quotes is spread over many tasks.
    """
    quotes = records.filter(F.col("coin_id").isNotNull()).withColumn("_range", F.expr(f"fetch_seq div {int(width)}"))
    runs = _numbered_runs(quotes, ["coin_id", "_range"], ["fetch_seq", "pos"]).groupBy("coin_id", "_range", "_run", *_NAMES).agg(
        F.min("fetch_seq").alias("first_seq"), F.max("fetch_seq").alias("last_seq"),
        F.min_by("run_date", "fetch_seq").alias("first_date"), F.count(F.lit(1)).alias("quotes"),
    )
    joined = _numbered_runs(runs.withColumnRenamed("_run", "_part"), ["coin_id"], ["_range", "_part"]).groupBy("coin_id", F.col("_run").alias("version"), *_NAMES).agg(
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"),
        F.min_by("first_date", F.struct("_range", "_part")).alias("first_date"), F.sum("quotes").alias("quotes"),
    )
    latest = F.lead("version").over(Window.partitionBy("coin_id").orderBy("version")).isNull()
    return joined.withColumn("is_current", latest)


def daily_bars(staged: DataFrame) -> DataFrame:
    """Open, high, low and close of each coin and day of its quote time.

    ``staged`` has the unrounded price in ``exact_price``. Quotes of one time are
    reduced to the last fetched one first.
    """
    usable = staged.filter(F.col("coin_id").isNotNull() & F.col("exact_price").isNotNull())
    last_fetched = F.max_by(F.struct("exact_price", "symbol"), F.struct("fetch_seq", -F.col("pos"))).alias("_q")
    once = usable.groupBy("coin_id", "last_updated").agg(last_fetched)
    price = F.col("_q.exact_price")
    return once.groupBy("coin_id", F.to_date("last_updated").alias("quote_date")).agg(
        F.max_by(F.col("_q.symbol"), "last_updated").alias("symbol"), F.min_by(price, "last_updated").alias("open"), F.max(price).alias("high"),
        F.min(price).alias("low"), F.max_by(price, "last_updated").alias("close"), F.count(F.lit(1)).alias("quotes"),
    )
