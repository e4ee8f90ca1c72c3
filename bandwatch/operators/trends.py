"""Day-over-day views: top-ten turnover and breach streaks.

Both work on one row per ticker and load date at most, so any per-ticker
window holds at most one row per day, however popular the ticker is. The
list of load dates is small (one row per calendar day): it is the only input
ordered in a single partition, and the only one broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.operators.ranking import top_per_day


def _day_links(days: DataFrame) -> DataFrame:
    """Each load date with the previous and next load date of ``days``."""
    w = Window.orderBy("inserted_at")
    return days.select(
        "inserted_at",
        F.lag("inserted_at").over(w).alias("previous_date"),
        F.lead("inserted_at").over(w).alias("next_date"),
    )


def top_ten_turnover(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Tickers that entered or left the daily top n between consecutive load
    dates. inserted_at is the later date; previous_date the earlier one.

    The history is ranked once. Every stored date has a first-ranked row, so
    the dates come from the ranked rows too. Each top row votes "here" for
    its own date and "before" for the next date; a ticker here but not
    before entered, before but not here left. No self-join, so the ranked
    rows are computed once.
    """
    ranked = top_per_day(snapshots, n).select("inserted_at", "symbol")
    links = F.broadcast(_day_links(ranked.select("inserted_at").distinct()))
    top = ranked.filter(F.col("symbol").isNotNull()).distinct().join(links, "inserted_at")
    here = top.select(F.col("inserted_at").alias("day"), "symbol", F.lit(1).alias("_here"), F.lit(0).alias("_before"))
    before = top.filter(F.col("next_date").isNotNull()).select(
        F.col("next_date").alias("day"), "symbol", F.lit(0).alias("_here"), F.lit(1).alias("_before")
    )
    votes = here.unionByName(before).groupBy("day", "symbol").agg(
        F.max("_here").alias("_here"), F.max("_before").alias("_before")
    )
    change = (
        F.when((F.col("_here") == 1) & (F.col("_before") == 0), F.lit("entered"))
        .when((F.col("_here") == 0) & (F.col("_before") == 1), F.lit("left"))
    )
    return (
        votes.join(links.withColumnRenamed("inserted_at", "day"), "day")
        .filter(change.isNotNull() & F.col("previous_date").isNotNull())
        .select(F.col("day").alias("inserted_at"), "symbol", change.alias("change"), "previous_date")
    )


def breach_streaks(evaluations: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days on which a ticker had a stored
    snapshot outside its band (gaps and islands over breach days)."""
    days = (
        evaluations.filter(F.col("status").isin("below", "above") & F.col("symbol").isNotNull())
        .select("symbol", "inserted_at")
        .distinct()
    )
    w = Window.partitionBy("symbol").orderBy("inserted_at")
    islands = days.withColumn("_island", F.date_sub("inserted_at", F.row_number().over(w)))
    return islands.groupBy("symbol", "_island").agg(
        F.min("inserted_at").alias("first_date"),
        F.max("inserted_at").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
    ).drop("_island")
