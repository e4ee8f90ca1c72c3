"""Readers for the three input tables, always with declared schemas.

A folder of tables holds ``market_pages.parquet`` (landed API pages),
``market_history.parquet`` (the snapshot table) and ``alert_rules.parquet``
(per-ticker bands). Any of the paths may be a single file or a directory of
Parquet files, including a table partitioned by ``inserted_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bandwatch.schemas import ALERT_RULE_SCHEMA, PAGE_SCHEMA, SNAPSHOT_SCHEMA

PAGES = "market_pages.parquet"
HISTORY = "market_history.parquet"
ALERT_RULES = "alert_rules.parquet"
DRAFT_RULES = "alert_rules_draft.parquet"
DELIVERIES = "delivery_log.parquet"
TRIAL_PAGES = "trial_pages.parquet"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


PAGE_FORMATS = ("parquet", "json")


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed API responses (the market-page source).

    ``fmt`` is 'parquet' or 'json' (JSON lines, one response per line with
    the page columns as keys); the declared page schema is used either way.
    """
    if fmt not in PAGE_FORMATS:
        raise ValueError(f"fmt must be one of {PAGE_FORMATS}")
    return spark.read.schema(PAGE_SCHEMA).format(fmt).load(path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot table: all columns of all days, unordered."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def read_alert_rules(spark: SparkSession, path: str) -> DataFrame:
    """Alert bands as landed: ticker and JSON band text."""
    return spark.read.schema(ALERT_RULE_SCHEMA).parquet(path)
