"""The paths taken beyond the broadcast bounds give the same rows as the
broadcast paths: salted rule lookup, shuffled key filters, page copies."""

import datetime as dt

from pyspark.sql import functions as F

from bandwatch.operators.joins import lookup, semi_by_keys
from bandwatch.sources.pages import distinct_pages
from builders import page_row, pages_df, quote
from compare import as_multiset

D = dt.date(2024, 3, 5)


def rows(df):
    return as_multiset([tuple(r) for r in df.collect()], df.columns)


def test_salted_lookup_equals_broadcast_lookup(spark):
    # one hot key holding most rows, a few cold ones, and keys without a match
    big = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [("cold", 1), ("cold", 1), (None, 2), ("none", 3)], "symbol string, v int"
    )
    small = spark.createDataFrame([("hot", 1.5), ("cold", 2.5)], "symbol string, w double")
    broadcast = lookup(big, small, "symbol", small_rows=2)
    salted = lookup(big, small, "symbol", small_rows=10**12)
    assert "BroadcastHashJoin" not in salted._jdf.queryExecution().executedPlan().toString()
    assert rows(salted) == rows(broadcast)
    assert salted.count() == big.count()


def test_shuffled_key_filters_equal_broadcast_ones(spark):
    big = spark.createDataFrame([(f"k{i % 7}", i) for i in range(50)], "id string, v int")
    keys = spark.createDataFrame([("k1",), ("k3",), ("k3",), ("zz",)], "id string")
    for how in ("left_semi", "left_anti"):
        assert rows(semi_by_keys(big, keys, "id", 1, how)) == rows(semi_by_keys(big, keys, "id", 10**12, how))


def test_page_copies_dropped_on_every_path(spark):
    landed = [page_row(i, D, [quote(f"c{i}", f"t{i}", i)]) for i in range(12)]
    landed += [landed[3], landed[3], landed[7]]
    many = pages_df(spark, landed).repartition(8)
    assert many.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    counted = distinct_pages(many)
    shuffled = distinct_pages(many, max_broadcast_copies=0)
    spread = distinct_pages(pages_df(spark, landed).coalesce(1))
    for result in (counted, shuffled, spread):
        assert sorted(r.fetch_seq for r in result.select("fetch_seq").collect()) == list(range(12))
    assert rows(counted.select("fetch_seq", "body")) == rows(spread.select("fetch_seq", "body"))
    assert counted.filter(F.col("fetch_seq") == 3).count() == 1
