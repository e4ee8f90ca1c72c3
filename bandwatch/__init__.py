"""bandwatch: market snapshots and threshold alerts on Spark.

Landed market-data pages are decoded, the largest coins of each page are
conformed to a typed daily snapshot table and upserted one row per ticker per
day, and every stored snapshot is checked against its ticker's alert band.
Everything is built from DataFrame operations and runs as batch jobs or
incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
