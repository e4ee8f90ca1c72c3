"""JSON types of the keys that quote objects carry, and the days they change.

Before a load switches to another version of the provider's API, its trial pages
show which values would no longer be read: a number sent as text, say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.functions.jsontext import is_numeric_variant_type, only_value
from bandwatch.schemas import MEASURES, USED_QUOTE_KEYS


def json_type(value: Column) -> Column:
    """string, number, boolean, object or array; NULL for JSON null."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", F.lit("string"))
        .when(is_numeric_variant_type(kind), F.lit("number"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
    )


def _type_to_load(key: Column) -> Column:
    """The JSON type that the load reads from a key; NULL for keys it ignores."""
    return F.when(key.isin(MEASURES), F.lit("number")).when(key.isin(USED_QUOTE_KEYS), F.lit("string"))


def key_types(pages: DataFrame) -> DataFrame:
    """How many values of each JSON type every key has on each run_date.

    ``pages`` should hold each fetch_seq once. Only whole arrays of objects from
    pages with status 200 count.
    """
    objects = F.when(F.col("status_code") == 200, only_value(F.col("body"), "array<map<string,variant>>"))
    usable = F.transform(F.array(objects), lambda all_: F.when(~F.exists(all_, lambda o: o.isNull()), all_))[0]
    # Outer explodes keep the decoding out of filters, which would repeat it.
    each = pages.select("run_date", F.explode_outer(usable).alias("_object"))
    values = each.select("run_date", F.explode_outer("_object").alias("json_key", "_value"))
    typed = values.select("json_key", "run_date", json_type(F.col("_value")).alias("json_type"))
    counts = typed.groupBy("json_key", "run_date", "json_type").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("json_type").isNotNull())


def format_changes(pages: DataFrame) -> DataFrame:
    """Keys and days whose JSON types differ from the latest earlier day on which
    the key had a value, with how many values the load could not read that day.

    Values are counted by type before days are compared, so the window holds one
    row per key and calendar day.
    """
    wanted = _type_to_load(F.col("json_key"))
    days = key_types(pages).groupBy("json_key", "run_date").agg(
        F.array_sort(F.collect_set("json_type")).alias("new_types"),
        F.coalesce(F.sum(F.when(F.col("json_type") != wanted, F.col("n"))), F.lit(0)).alias("off_type"),
    )
    before = F.lag("new_types").over(Window.partitionBy("json_key").orderBy("run_date"))
    return days.withColumn("old_types", before).filter(F.col("old_types") != F.col("new_types")).select(
        "json_key", "run_date", "old_types", "new_types", "off_type"
    )
