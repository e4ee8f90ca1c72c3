"""Declared schemas for every table the jobs read or write.

Nothing is inferred: landed pages, quote objects, the snapshot table, alert
rules and the alert outputs all have explicit Spark types here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Wide, exact decimal used for numbers decoded from quote JSON before they are
# narrowed to the stored types.
WIDE_DECIMAL = T.DecimalType(38, 18)
CENTS = T.DecimalType(18, 2)
BAND_DECIMAL = T.DecimalType(18, 6)

# One landed API response per row.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_seq", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("request", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("per_page", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Measures decoded from a quote object, in table order.
TWO_PLACE_MEASURES = [
    "current_price",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
]
MEASURES = [
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
]

# The fields of one quote object that the load reads. Unknown keys are ignored.
QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("image", T.StringType()),
    ]
    + [T.StructField(m, WIDE_DECIMAL) for m in MEASURES]
    + [T.StructField("last_updated", T.StringType())]
)

# JSON keys of a quote object that the load reads.
USED_QUOTE_KEYS = [f.name for f in QUOTE_SCHEMA.fields]

# Raw decoded quote: one row per array element of an accepted page.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("fetch_seq", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("image", T.StringType()),
    ]
    + [T.StructField(m, WIDE_DECIMAL) for m in MEASURES]
    + [T.StructField("last_updated", T.StringType())]
)

# The daily snapshot table, in table order. Partitioned by inserted_at.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("current_price", CENTS),
        T.StructField("market_cap", T.LongType()),
        T.StructField("market_cap_rank", T.IntegerType()),
        T.StructField("total_volume", T.LongType()),
        T.StructField("high_24h", CENTS),
        T.StructField("low_24h", CENTS),
        T.StructField("price_change_24h", CENTS),
        T.StructField("price_change_percentage_24h", CENTS),
        T.StructField("last_updated", T.TimestampNTZType()),
        T.StructField("inserted_at", T.DateType()),
    ]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]
PARTITION_COLUMN = "inserted_at"

# Column widths of the warehouse table; longer text cannot be stored.
TEXT_WIDTHS = {"id": 50, "symbol": 10, "name": 50, "image_url": 255}

# Staged rows carry these helper columns until one winner per key is chosen.
STAGED_SCHEMA = T.StructType(
    SNAPSHOT_SCHEMA.fields
    + [
        T.StructField("fetch_seq", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("coin_id", T.StringType()),
    ]
)

# Alert bands as landed: a ticker and a JSON object text.
ALERT_RULE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("band", T.StringType())]
)

# Typed rule table, unique on symbol.
RULE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("min_pct", BAND_DECIMAL),
        T.StructField("max_pct", BAND_DECIMAL),
    ]
)

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("id", T.StringType()),
        T.StructField("from_email", T.StringType()),
        T.StructField("to_email", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("html_body", T.StringType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("price_change_percentage_24h", CENTS),
        T.StructField("line", T.StringType()),
    ]
)

# Page and quote rejects kept aside by the daily load, with their reason.
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("level", T.StringType()),
        T.StructField("fetch_seq", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)
