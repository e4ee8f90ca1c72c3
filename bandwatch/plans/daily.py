"""Whole daily chain and catch-up of many run dates.

``daily_run`` loads one run date and then runs the alert pass on the table it
left. ``full_backfill`` loads every landed run date in ascending order,
recording each finished step in a progress table so that a stopped backfill
resumes at the first unfinished date. A finished date for which more pages
have landed since is loaded again.

Because every daily key embeds its run date, loads of different run dates
replace disjoint keys. Several consecutive dates can therefore be loaded as
one step (``dates_per_step``) with the same final table as one date at a time,
at a fraction of the table scans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bandwatch.plans.alerting import alert_pass
from bandwatch.plans.load import ingest_upsert
from bandwatch.plans.storage import new_work_dir
from bandwatch.sources.tables import read_snapshots

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("pages", T.LongType()),
        T.StructField("last_fetch", T.LongType()),
    ]
)


@dataclass(frozen=True)
class DailyPaths:
    """Where the daily chain keeps its tables."""

    table: str
    outbox: str
    audit: str
    quarantine: str


def daily_run(
    spark: SparkSession,
    pages: DataFrame,
    alert_rules: DataFrame,
    run_date: dt.date,
    sender: str,
    recipient: str,
    paths: DailyPaths,
    mode: str = "lenient",
) -> DataFrame:
    """Load run_date, upsert, check every stored row up to it, queue alerts.

    Rejects are quarantined before any write (strict mode writes nothing when
    there are any). A batch with no rows still runs the alert step. Returns
    the outbox rows of run_date.
    """
    work = new_work_dir(spark, "daily")
    ingest_upsert(spark, pages, paths.table, run_date, mode, paths.quarantine, f"{work}/load")
    table = read_snapshots(spark, paths.table)
    return alert_pass(
        spark, table, alert_rules, run_date, sender, recipient, paths.outbox, paths.audit, f"{work}/alerts"
    )


def landed_run_dates(pages: DataFrame) -> dict[dt.date, tuple[int, int]]:
    """Number of pages and highest fetch_seq of each run date, in date order."""
    per_date = pages.where("run_date IS NOT NULL").groupBy("run_date").agg(F.count("*"), F.max("fetch_seq"))
    return {day: (n, last) for day, n, last in sorted(per_date.collect())}


def finished_dates(spark: SparkSession, progress_path: str) -> set[tuple[dt.date, int, int]]:
    """Each finished run date with the pages that it had when it was loaded."""
    spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("append").parquet(progress_path)
    return {(r.run_date, r.pages, r.last_fetch) for r in spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path).collect()}


def full_backfill(
    spark: SparkSession,
    pages: DataFrame,
    table_path: str,
    progress_path: str,
    quarantine_path: str | None = None,
    dates_per_step: int = 1,
    stop_after_steps: int | None = None,
) -> list[dt.date]:
    """Catch up every run date of ``pages`` in ascending order.

    Each step loads the next ``dates_per_step`` unfinished dates on top of the
    table the previous step left, then records them as finished. Returns the
    dates loaded by this call. ``stop_after_steps`` ends the call early (the
    next call resumes where it stopped).
    """
    if dates_per_step < 1:
        raise ValueError("dates_per_step must be at least 1")
    done = finished_dates(spark, progress_path)
    landed = landed_run_dates(pages)
    todo = [d for d, state in landed.items() if (d, *state) not in done]
    loaded: list[dt.date] = []
    work = new_work_dir(spark, "backfill")
    for step, start in enumerate(range(0, len(todo), dates_per_step)):
        if stop_after_steps is not None and step >= stop_after_steps:
            break
        chunk = todo[start : start + dates_per_step]
        ingest_upsert(spark, pages, table_path, chunk, "lenient", quarantine_path, f"{work}/step-{step}")
        spark.createDataFrame([(d, step, *landed[d]) for d in chunk], PROGRESS_SCHEMA).write.mode("append").parquet(
            progress_path
        )
        loaded.extend(chunk)
    return loaded

