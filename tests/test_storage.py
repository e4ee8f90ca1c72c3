import datetime as dt

from pyspark.sql import functions as F

from bandwatch.plans import storage


def test_no_task_sorts_a_whole_table_of_repetitive_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "TASK_ROWS", 100, raising=False)
    days = [dt.date(2024, 3, day) for day in (1, 2, 3)]
    day = F.when(F.col("id") < 900, F.lit(days[0])).otherwise(F.lit(days[1]))
    rows = spark.range(1000).coalesce(1).select("id", F.lit("the same text").alias("text"), day.alias("run_date"))
    storage.overwrite_partitions(rows, f"{scratch}/table", "run_date", days)
    stored = spark.read.parquet(f"{scratch}/table")
    assert sorted(map(tuple, stored.select("id", "text", "run_date").collect())) == sorted(map(tuple, rows.collect()))
    assert stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 300
