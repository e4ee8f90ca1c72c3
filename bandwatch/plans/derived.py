"""Tables derived from the stored history and the landed quotes.

Every job replaces what it wrote before with the same rows, so a rerun changes
nothing. Results are staged first: a job may read the table that it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.operators.history import split_copies
from bandwatch.plans.storage import materialize, overwrite_partitions
from bandwatch.schemas import PARTITION_COLUMN, SNAPSHOT_COLUMNS

TICKER_BUCKETS = 64


def repair_history(snapshots: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write ``table`` with one row per daily key and the surplus rows to
    ``quarantine``, and return the repaired table.

    Surplus rows go to a folder named after their content. Running the repair
    again on the same history rewrites that folder; running it on the repaired
    table finds no surplus and leaves the quarantine alone. Surplus is stored
    before the table is replaced, so no row is lost if the job is cut off.
    """
    spark = snapshots.sparkSession
    kept, surplus = (materialize(part, name) for part, name in zip(split_copies(snapshots), ("kept", "surplus")))
    content = surplus.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*SNAPSHOT_COLUMNS).cast("decimal(38,0)"))).first()
    if content[0]:
        surplus.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/surplus={content[0]}_{int(content[1]) % (1 << 64):016x}")
    dates = [r[0] for r in snapshots.select(PARTITION_COLUMN).distinct().collect()]
    overwrite_partitions(kept, table, PARTITION_COLUMN, dates)
    return spark.read.schema(snapshots.schema).parquet(table).select(*SNAPSHOT_COLUMNS)


def replace_table(rows: DataFrame, table: str, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` as the whole table at ``table`` and return it as stored."""
    staged = materialize(rows, "derived")
    if partition_by:
        staged = staged.repartition(partition_by)
    writer = staged.write.mode("overwrite")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(table)
    return rows.sparkSession.read.schema(rows.schema).parquet(table).select(*rows.columns)


def replace_ticker_table(spark: SparkSession, rows: DataFrame, name: str, path: str, buckets: int = TICKER_BUCKETS) -> DataFrame:
    """Write ``rows`` bucketed and sorted by ticker as the catalog table ``name``.

    A filter on one ticker reads one bucket, and windows and joins per ticker
    need no shuffle.
    """
    rows.repartition(buckets, "symbol").write.mode("overwrite").option("path", path).bucketBy(buckets, "symbol").sortBy("symbol", PARTITION_COLUMN).saveAsTable(name)
    return spark.table(name)
