import datetime as dt

from bandwatch.functions.coercion import ISO_INSTANT_PATTERN


def test_quote_times_end_with_a_real_offset(spark):
    texts = ["2024-03-01T00:00:00Z", "2024-03-01T00:00:00+05:30", "2024-03-01T00:00:00Z\n", "2024-03-01T00:00:00+99:99", "2024-03-01T00:00:00-03:60"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.t for r in rows.where(rows.t.rlike(ISO_INSTANT_PATTERN)).collect()] == texts[:2]
