"""Remote SQL warehouse connector: parallel bulk export and range-split import.

Export writes the snapshot table through Spark's JDBC writer: the table is
created with the warehouse column types if absent, each partition opens one
connection and inserts in batches, so there is no per-row round trip. The
copy is bulk, not an upsert; the merge stays in Spark.

Import reads the table back in parallel ranges of a numeric or date column.
The ranges are explicit WHERE clauses that together cover every row exactly
once whatever bounds are chosen: the first range also takes everything
below it and NULL split values, the last everything above it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from bandwatch.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

# Warehouse column types of the snapshot table, in table order.
WAREHOUSE_COLUMN_TYPES = (
    "id VARCHAR(50), symbol VARCHAR(10), name VARCHAR(50), image_url VARCHAR(255), "
    "current_price DECIMAL(18,2), market_cap BIGINT, market_cap_rank INT, total_volume BIGINT, "
    "high_24h DECIMAL(18,2), low_24h DECIMAL(18,2), price_change_24h DECIMAL(18,2), "
    "price_change_percentage_24h DECIMAL(18,2), last_updated TIMESTAMP, inserted_at DATE"
)


@dataclass(frozen=True)
class Warehouse:
    """JDBC connection settings: URL plus driver properties (user, password, driver)."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)


def export_snapshots(
    snapshots: DataFrame,
    warehouse: Warehouse,
    table: str,
    connections: int | None = None,
    batch_size: int = 10_000,
) -> None:
    """Replace the warehouse table's rows with all snapshots, repeats included.

    ``connections`` bounds the number of parallel writers (partitions).
    """
    rows = snapshots.select(*SNAPSHOT_COLUMNS)
    if connections:
        rows = rows.repartition(connections)
    (
        rows.write.format("jdbc")
        .option("url", warehouse.url)
        .option("dbtable", table)
        .option("createTableColumnTypes", WAREHOUSE_COLUMN_TYPES)
        .option("batchsize", str(batch_size))
        .options(**warehouse.properties)
        .option("truncate", "true")  # keeps the table's own definition
        .mode("overwrite")
        .save()
    )


def _literal(value: int | dt.date) -> str:
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    return str(int(value))


def _cuts(lower: int | dt.date, upper: int | dt.date, ranges: int) -> list[int | dt.date]:
    """ranges - 1 increasing cut points strictly inside (lower, upper]."""
    if isinstance(lower, dt.date):
        lo, hi = lower.toordinal(), upper.toordinal()
        return [dt.date.fromordinal(c) for c in _cuts(lo, hi, ranges)]
    lo, hi = int(lower), int(upper)
    span = hi - lo
    count = max(1, min(ranges, span)) if span > 0 else 1
    cuts = sorted({lo + (span * i) // count for i in range(1, count)})
    return [c for c in cuts if lo < c <= hi]


def split_predicates(column: str, lower: int | dt.date, upper: int | dt.date, ranges: int) -> list[str]:
    """WHERE clauses that put every row in exactly one range.

    Bounds only shape the ranges: rows outside them fall into the first or
    last range, NULLs into the first. Swapped bounds are put in order.
    """
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    if lower > upper:
        lower, upper = upper, lower
    cuts = _cuts(lower, upper, ranges)
    if not cuts:
        return ["1 = 1"]
    quoted = f'"{column}"'
    clauses = [f"{quoted} < {_literal(cuts[0])} OR {quoted} IS NULL"]
    for low, high in zip(cuts, cuts[1:]):
        clauses.append(f"{quoted} >= {_literal(low)} AND {quoted} < {_literal(high)}")
    clauses.append(f"{quoted} >= {_literal(cuts[-1])}")
    return clauses


def split_bounds(spark: SparkSession, warehouse: Warehouse, table: str, column: str):
    """Least and greatest split value, computed by the warehouse."""
    query = f'(SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}) bounds'
    row = spark.read.jdbc(warehouse.url, query, properties=warehouse.properties).first()
    return row[0], row[1]


def import_snapshots(
    spark: SparkSession,
    warehouse: Warehouse,
    table: str,
    split_column: str,
    ranges: int,
    lower: int | dt.date | None = None,
    upper: int | dt.date | None = None,
) -> DataFrame:
    """Read the warehouse snapshot table in ``ranges`` parallel range queries.

    Without bounds, the warehouse's own least and greatest split values are
    used. Every row is read exactly once, rows with a NULL split value too.
    """
    if lower is None or upper is None:
        lo, hi = split_bounds(spark, warehouse, table, split_column)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None or upper is None:
        predicates = ["1 = 1"]
    else:
        if isinstance(lower, dt.datetime):
            lower, upper = lower.date(), upper.date()
        predicates = split_predicates(split_column, lower, upper, ranges)
    df = spark.read.jdbc(warehouse.url, table, predicates=predicates, properties=warehouse.properties)
    renamed = df.toDF(*[c.lower() for c in df.columns])
    return renamed.select(*[renamed[f.name].cast(f.dataType).alias(f.name) for f in SNAPSHOT_SCHEMA.fields])
