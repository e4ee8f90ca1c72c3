"""Readers of the text tables, and a column filled by Arrow batches in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def all_but(docs: DataFrame, name: str = "") -> Column:
    """The columns of ``docs`` other than ``name`` as one struct, so that they
    can't clash with columns added on the way."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != name.lower()))


def whole_texts(column: pa.Array) -> pa.Array:
    """The texts with null as empty text, in one buffer that starts at byte 0."""
    return pa.concat_arrays([pc.fill_null(column.cast(pa.large_string()), "")])


def text_slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``limit`` bytes of text, so that a task's
    memory follows the longest text and not the batch size."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def add_column(
    docs: DataFrame, name: str, kind: str, start: Callable[[], Callable[[pa.RecordBatch], list | pa.Array]], text: str = "text", slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """``docs`` with column ``name`` of the SQL type ``kind``, filled in tasks.

    ``start`` runs once per task and returns the function that turns a batch
    into the new column's values; a batch has about ``slice_bytes`` of text. A
    column that already has the name is replaced; all others pass through
    unchanged. No shuffle.
    """
    added = T.StructField(name, T._parse_datatype_string(kind))
    kept = [f for f in docs.schema if f.name.lower() != name.lower()]
    arrow = to_arrow_type(added.dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = start()
        for batch in batches:
            for part in text_slices(batch, text, slice_bytes):
                out = values(part)
                out = out.cast(arrow) if isinstance(out, pa.Array) else pa.array(out, arrow)
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), out], [*(f.name for f in kept), name])

    return docs.mapInArrow(run, T.StructType([*kept, added]))
