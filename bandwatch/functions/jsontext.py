"""Decoding of JSON text held in string columns.

Pages and bands are decoded with declared schemas. Numbers are read as exact
decimals straight from their JSON text (Jackson's decimal reader), never
through a binary float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON: NaN and Infinity are not numbers, single quotes quote nothing.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

KEY_MAP_ARRAY = T.ArrayType(T.MapType(T.StringType(), T.StringType()))

# Variant type names that stand for JSON numbers.
_NUMERIC_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


# Text can only close the enclosing array and go on with keys of its own if it
# has a bracket, a comma and a quote in a row.
_FURTHER_KEY = r'\]\s*,\s*"'


def _enclosing(text: Column) -> Column:
    return F.concat(F.lit('{"all":['), text, F.lit('],"end":1}'))


def only_value(text: Column, kind: str) -> Column:
    """Decode JSON text as ``kind``; NULL unless it is exactly one valid value.

    The decoder stops at the end of the first value and ignores what follows.
    Inside an enclosing object, text after the value breaks the object, is a
    further element of ``all``, or adds keys to the object.
    """
    decoded = F.from_json(_enclosing(text), f"all array<{kind}>, end int", JSON_OPTIONS)
    own_keys = F.when(text.rlike(_FURTHER_KEY), F.json_object_keys(_enclosing(text)) == F.array(F.lit("all"), F.lit("end"))).otherwise(True)
    return F.transform(F.array(decoded), lambda d: F.when((d["end"] == 1) & (F.size(d["all"]) == 1) & own_keys, d["all"][0]))[0]


def key_map_array(body: Column) -> Column:
    """Decode a page body as an array of key -> raw value maps."""
    return F.from_json(body, KEY_MAP_ARRAY, JSON_OPTIONS)


def is_numeric_variant_type(type_name: Column) -> Column:
    return type_name.isin(*_NUMERIC_VARIANT_TYPES) | type_name.startswith("DECIMAL")
