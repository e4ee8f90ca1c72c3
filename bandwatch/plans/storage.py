"""Table storage helpers: work folders, staging, partition-scoped overwrites.

Work folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so staged copies survive the loss of any
executor. Staging a DataFrame writes it and reads it back, cutting its
lineage; later steps then read the staged files instead of recomputing.

Plain Parquet has no transactions. Writes here replace whole partitions from
staged data, so a failed step can simply be run again.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bandwatch.functions.text import key_date

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: A task that writes to several partitions sorts its rows; it gets about so many.
TASK_ROWS = 100_000


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Only a local-mode session without the setting gets a folder of its own,
    which is then recorded on the session.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="bandwatch-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job."""
    return f"{work_root(spark)}/bandwatch/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder
    and return the written copy, for a result one plan reads several times.

    One pass: a reliable checkpoint of an uncached plan would compute it
    twice, and a local checkpoint would be lost with its executor.
    """
    return stage(df, new_work_dir(df.sparkSession, name))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the written copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of its Hadoop file system (any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its Hadoop file system (any scheme)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_column: str) -> None:
    """Create an empty partitioned Parquet table at ``path`` if absent.

    An existing table is left untouched.
    """
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(partition_column).parquet(path)


# For each load date of a snapshot table, the dates that keys of its rows name
# instead of it (NULL: none), and a digest of the partition's files. Kept beside
# the data; Spark's readers skip folders whose name starts with '_'.
KEY_INDEX = "_cross_date_keys"
KEY_INDEX_SCHEMA = T.StructType(
    [T.StructField("id_date", T.DateType()), T.StructField("inserted_at", T.DateType()), T.StructField("files", T.LongType())]
)


def _partition_files(spark: SparkSession, table: str) -> DataFrame:
    """One row per load date: a digest of its files' names, sizes and times.
    File contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table).select("path", "modificationTime", "length")
    day = F.regexp_extract("path", "/inserted_at=([0-9-]{10})/", 1).try_cast("date")
    return files.select(day.alias("inserted_at"), F.xxhash64("path", "modificationTime", "length").alias("file")).where("inserted_at IS NOT NULL").groupBy("inserted_at").agg(F.bit_xor("file").alias("files"))


def cross_date_keys(spark: SparkSession, table: str, snapshots: DataFrame) -> DataFrame:
    """Pairs (id_date, inserted_at) of rows filed under another date than
    their key names.

    A batch for date D can only replace rows in partition D or in partitions
    listed here for D, so a load reads those partitions instead of the whole
    table. The pairs are kept between loads. Partitions whose files changed
    since, whoever wrote them, are scanned again for ``id, inserted_at``.
    """
    path = f"{table.rstrip('/')}/{KEY_INDEX}"
    now = materialize(_partition_files(spark, table), "partition-files")
    if path_exists(spark, path) and "files" in spark.read.parquet(path).columns:
        known = spark.read.schema(KEY_INDEX_SCHEMA).parquet(path)
    else:
        known = spark.createDataFrame([], KEY_INDEX_SCHEMA)
    changed = [r[0] for r in now.join(known, ["inserted_at", "files"], "left_anti").select("inserted_at").collect()]
    if changed:
        named = key_date(F.col("id"))
        scanned = snapshots.where(F.col("inserted_at").isin(changed)).select(F.when(named != F.col("inserted_at"), named).alias("id_date"), "inserted_at").distinct()
        fresh = now.where(F.col("inserted_at").isin(changed)).join(scanned, "inserted_at", "left")
        kept = known.join(now, ["inserted_at", "files"], "left_semi")
        columns = KEY_INDEX_SCHEMA.fieldNames()
        known = materialize(kept.select(columns).unionByName(fresh.select(columns)), "cross-date-keys")
        known.coalesce(1).write.mode("overwrite").parquet(path)
    return known.where("id_date IS NOT NULL").select("id_date", "inserted_at")


def partition_path(table: str, column: str, value: dt.date) -> str:
    return f"{table.rstrip('/')}/{column}={value.isoformat()}"


def _in_short_tasks(df: DataFrame, column: str) -> DataFrame:
    """``df``, dealt by ranges of ``column`` if one task could get too many rows.

    A file of repetitive rows is small, so tasks of equal bytes may hold any number.
    """
    rows = df.count()
    if rows <= TASK_ROWS:
        return df
    return df.repartitionByRange(rows // TASK_ROWS + 1, column, F.xxhash64(*df.columns))


def overwrite_partitions(
    df: DataFrame, table: str, column: str, values: list[dt.date], present: list[dt.date] | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Replace exactly the partitions ``values`` of ``table`` with ``df``.

    Partitions with rows are replaced in one dynamic-overwrite job; listed
    partitions without rows that already exist are overwritten with an empty
    file, so stale rows there disappear too. Partitions not listed are never
    touched. ``finish`` makes the written rows from those of ``df``, after
    these were dealt to tasks.
    """
    spark = df.sparkSession
    if present is None and len(values) == 1:
        # One partition: overwrite its folder directly, rows or none.
        only = finish(df.filter(df[column] == values[0])).drop(column)
        only.write.mode("overwrite").parquet(partition_path(table, column, values[0]))
        return
    if present is None:
        present = [r[0] for r in df.select(column).distinct().collect()]
    present_set = set(present)
    if present_set:
        (
            finish(_in_short_tasks(df.filter(df[column].isin(list(present_set))), column))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(table)
        )
    empty_schema = T.StructType([f for f in finish(df).schema.fields if f.name != column])
    for value in values:
        target = partition_path(table, column, value)
        # Only an existing partition can hold stale rows to clear.
        if value not in present_set and path_exists(spark, target):
            spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(target)
