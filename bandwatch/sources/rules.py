"""Alert-band source: parse per-ticker JSON bands into a typed rule table.

A band is usable when it is a JSON object whose 'min' and 'max' are both JSON
numbers. The JSON type of each bound is read as a variant, so a quoted "0.1"
is not taken for a number; the value itself is read with the exact decimal
reader, so -1.0e-01 and -0.100000 both give -0.1. Other keys are skipped,
repeated ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bandwatch.functions.jsontext import JSON_OPTIONS, is_numeric_variant_type, only_value
from bandwatch.schemas import BAND_DECIMAL

_BOUNDS = "struct<min: decimal(38,18), max: decimal(38,18)>"

# A band document: a watch list (accepted, not used) and a ticker -> band map.
# Each band is kept as its JSON text, so it is checked like a band table row.
BAND_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("symbols", T.ArrayType(T.StringType())),
        T.StructField("thresholds", T.MapType(T.StringType(), T.StringType())),
    ]
)


def read_band_documents(spark: SparkSession, path: str) -> DataFrame:
    """(symbol, band) rows from JSON band documents, one document per file.

    The result has the shape of the band table, so read_rules and
    rule_problems apply to it unchanged.
    """
    docs = spark.read.option("multiLine", "true").schema(BAND_DOCUMENT_SCHEMA).json(path)
    return docs.select(F.explode("thresholds").alias("symbol", "band"))


def band_checks(alert_rules: DataFrame) -> DataFrame:
    """symbol, band, min_pct, max_pct, problem and usable for every rule row.

    problem is the first of 'bad_json', 'missing_bound', 'not_numeric' and
    'inverted' that applies, else NULL. Inverted bands stay usable.
    """
    parsed = alert_rules.select(
        "symbol",
        "band",
        only_value(F.col("band"), "struct<min: variant, max: variant>").alias("_v"),
        F.from_json("band", _BOUNDS, JSON_OPTIONS).alias("_x"),
    )
    is_object = F.col("_v").isNotNull()
    min_v, max_v = F.col("_v.min"), F.col("_v.max")
    min_t = F.schema_of_variant(min_v)
    max_t = F.schema_of_variant(max_v)
    missing = min_v.isNull() | max_v.isNull() | (min_t == "VOID") | (max_t == "VOID")
    numeric = is_numeric_variant_type(min_t) & is_numeric_variant_type(max_t)
    wide_min = F.col("_x.min")
    wide_max = F.col("_x.max")
    min_pct = wide_min.try_cast(BAND_DECIMAL)
    max_pct = wide_max.try_cast(BAND_DECIMAL)
    problem = (
        F.when(~is_object, F.lit("bad_json"))
        .when(missing, F.lit("missing_bound"))
        .when(~numeric | min_pct.isNull() | max_pct.isNull(), F.lit("not_numeric"))
        .when(wide_min > wide_max, F.lit("inverted"))
    )
    return parsed.select(
        "symbol",
        "band",
        min_pct.alias("min_pct"),
        max_pct.alias("max_pct"),
        problem.alias("problem"),
    ).withColumn(
        "usable", F.coalesce(F.col("problem") == "inverted", F.col("problem").isNull())
    )


def read_rules(alert_rules: DataFrame) -> DataFrame:
    """Typed rules (symbol, min_pct, max_pct) for bands with both bounds.

    Symbols are kept exactly as stored; inverted bands are kept as they are.
    """
    return band_checks(alert_rules).filter("usable").select("symbol", "min_pct", "max_pct")


def rule_problems(alert_rules: DataFrame) -> DataFrame:
    """Bands that are unusable or inverted, with the first problem found."""
    return (
        band_checks(alert_rules)
        .filter(F.col("problem").isNotNull())
        .select("symbol", "band", "problem")
    )
