"""Assign documents to shards of bounded size by extendible hashing.

A directory maps hash prefixes to shards. It starts as one bucket; only a
bucket above the byte limit splits on the next bit of the hash. Bytes are
summed per hash range first, so the directory grows out of small counts and
documents are read once to size them and once to place them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwatch.llm.tables import all_but, read_table
from bandwatch.plans.storage import materialize

SHARD_BYTES = 32 << 20
_BITS = 63
#: Hash ranges per expected shard: a range above the limit is then an exception.
_FINER_BITS = 7


def _prefix(hashed: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits of a 63-bit hash."""
    drop = (F.lit(_BITS) - depth) if isinstance(depth, Column) else F.lit(_BITS - depth)
    return F.call_function("shiftright", hashed, drop.cast("int"))


def _split(cells: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """Directory entries (depth, prefix) for cells of ``high`` bits (hashed,
    bytes): the shortest prefixes of at least ``low`` bits that fit.

    Each cell adds its bytes to all prefixes above it, level by level, which
    gives the same directory as splitting one bucket after another. A cell
    that doesn't fit at ``high`` bits gets no entry.
    """
    levels = cells.select("hashed", "bytes", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
    levels = levels.withColumn("prefix", _prefix(F.col("hashed"), F.col("depth")))
    buckets = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"))
    fits = buckets.where(F.col("bytes") <= limit).select("depth", "prefix")
    parents = buckets.where((F.col("bytes") > limit) & (F.col("depth") < high)).select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
    roots = fits.where(F.col("depth") == low)
    return fits.join(parents, ["depth", "prefix"]).unionByName(roots)


def assign_shards(
    docs: DataFrame, limit: int = SHARD_BYTES, text: str = "text", doc_id: str = "doc_id", into: str = "shard"
) -> DataFrame:
    """``docs`` with the name of each document's shard in column ``into``.

    A name is the bits of the hash prefix (``all`` for the empty prefix).
    UTF-8 bytes of the texts in a shard sum to ``limit`` at most. Null texts
    have no bytes. A document above the limit is a shard of its own. Rows that
    repeat both id and text can't be told apart by a hash; where they alone
    exceed the limit, their shard overflows into numbered parts that fit.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    hashed = F.xxhash64(F.col(doc_id), F.col(text)).bitwiseAND(F.lit((1 << _BITS) - 1))
    docs = docs.select(all_but(docs, into).alias("_doc"), F.struct(hashed.alias("hashed"), size.alias("bytes")).alias("_own"))
    sizes = materialize(docs.select("_own.*"), "sizes")
    total = sizes.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    depth = min(_BITS, max(1, -(-total // limit)).bit_length() + _FINER_BITS)

    first = _prefix(F.col("hashed"), depth)
    ranges = materialize(sizes.groupBy(first.alias("cell")).agg(F.sum("bytes").alias("bytes")), "ranges")
    cells = ranges.withColumn("hashed", F.col("cell") * F.lit(1 << (_BITS - depth)))
    directory = _split(cells, 0, depth, limit)
    heavy = ranges.where(F.col("bytes") > limit).select("cell")
    inner = sizes.join(heavy, first == F.col("cell"), "left_semi").groupBy("hashed").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    inner = materialize(inner, "inner")
    directory = directory.unionByName(_split(inner, depth + 1, _BITS, limit)) if depth < _BITS else directory
    whole = inner.where(F.col("bytes") > limit).select(F.lit(_BITS).alias("depth"), F.col("hashed").alias("prefix"))
    directory = materialize(directory.unionByName(whole).distinct(), "directory")

    # every cell finds its entry by the entry's prefix; deeper entries are looked up by the whole hash
    wide = directory.where(F.col("depth") <= depth).select("depth", "prefix")
    covered = cells.select("cell", "hashed", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth"))
    covered = covered.withColumn("prefix", _prefix(F.col("hashed"), F.col("depth"))).join(wide, ["depth", "prefix"]).select("cell", F.col("depth").alias("_depth"))
    deep = inner.select("hashed", "bytes", "n", F.explode(F.sequence(F.lit(min(depth + 1, _BITS)), F.lit(_BITS))).alias("depth"))
    deep = deep.withColumn("prefix", _prefix(F.col("hashed"), F.col("depth"))).join(directory.where(F.col("depth") > depth), ["depth", "prefix"])
    rows = F.when((F.col("bytes") > limit) & (F.col("n") > 1), F.greatest(F.lit(1), F.lit(limit) * F.col("n") / F.col("bytes")).cast("long"))
    deep = materialize(deep.select(F.col("hashed").alias("_hashed"), F.col("depth").alias("_deep"), rows.alias("_rows")), "deep")

    own = F.col("_own")
    placed = docs.join(materialize(covered.withColumnRenamed("cell", "_cell"), "cells"), _prefix(own.hashed, depth) == F.col("_cell"), "left")
    if deep.isEmpty():
        return placed.select("_doc.*", _name(own.hashed, F.col("_depth")).alias(into))
    placed = placed.join(deep, own.hashed == F.col("_hashed"), "left")
    name = _name(own.hashed, F.coalesce("_depth", "_deep"))
    if deep.where(F.col("_rows").isNotNull()).isEmpty():
        return placed.select("_doc.*", name.alias(into))
    return _overflow(placed.withColumn("_name", name), into)


def _name(hashed: Column, depth: Column) -> Column:
    bits = F.lpad(F.bin(hashed), _BITS, "0")
    return F.when(depth == 0, F.lit("all")).otherwise(F.substring(bits, F.lit(1), depth.cast("int")))


def _overflow(placed: DataFrame, into: str) -> DataFrame:
    """Number the rows of each repeated document within a task's share, and
    start a new part of the shard whenever one is full."""
    placed = placed.withColumn("_part", F.spark_partition_id())
    order = F.row_number().over(Window.partitionBy("_hashed", "_part").orderBy(F.lit(1))) - 1
    repeated = placed.where(F.col("_rows").isNotNull()).withColumn("_order", order)
    part = F.concat_ws("-", "_name", F.col("_part").cast("string"), F.floor(F.col("_order") / F.col("_rows")).cast("string"))
    both = repeated.select("_doc", part.alias("_shard")).unionByName(placed.where(F.col("_rows").isNull()).select("_doc", F.col("_name").alias("_shard")))
    return both.select("_doc.*", F.col("_shard").alias(into))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with the bytes of its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return assign_shards(docs).select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
