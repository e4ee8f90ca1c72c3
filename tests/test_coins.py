"""Versions and price bars of made-up coins."""

import datetime as dt
from decimal import Decimal

import pytest

from bandwatch import jobs
from bandwatch.operators import coins
from bandwatch.operators.conform import stage_batch
from bandwatch.plans.derived import replace_table
from bandwatch.sources.pages import records_to_rows
from builders import page_row, pages_df, quote

DAY = dt.date(2024, 3, 5)


def records(spark, pages):
    return records_to_rows(pages_df(spark, [page_row(seq, DAY + dt.timedelta(days=seq // 10), quotes) for seq, quotes in pages]))


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_a_return_to_old_names_is_a_new_version(spark, width):
    a, old, nameless = quote("x", "aaa", 1), quote("x", "bbb", 1), quote("x", None, 1, name=None)
    pages = [(1, [a, a]), (2, [a]), (4, [old, a]), (5, [a]), (7, [nameless]), (8, [nameless, quote("y", "aaa", 1)]), (11, [quote("x", "AAA", 1)]), (12, [quote(None, "aaa", 1)])]
    got = coins.coin_versions(records(spark, pages), width).orderBy("coin_id", "version").collect()
    assert [(r.coin_id, r.version, r.symbol, r.first_seq, r.last_seq, r.quotes, r.is_current) for r in got] == [
        ("x", 1, "aaa", 1, 2, 3, False), ("x", 2, "bbb", 4, 4, 1, False), ("x", 3, "aaa", 4, 5, 2, False),
        ("x", 4, None, 7, 8, 2, False), ("x", 5, "AAA", 11, 11, 1, True), ("y", 1, "aaa", 8, 8, 1, True),
    ]
    assert got[4].first_date == DAY + dt.timedelta(days=1)


def test_bars_keep_every_digit_and_count_each_time_once(spark, scratch):
    at = lambda hour, price, **more: quote("x", more.pop("symbol", "aaa"), 1, price=price, last_updated=f"2024-03-05T{hour:02}:00:00Z", **more)
    pages = [
        (1, [at(3, 0.123456789), at(3, 7.0)]),  # same time: the first on the page counts
        (2, [at(1, 5.0), at(9, 0.000000012, symbol="bbb")]),
        (3, [at(1, 4.0)]),  # same time, fetched later: counts
        (12, [at(2, 3.0)]),  # landed a day later, belongs to its quote day
        (13, [at(5, None), quote("x", "aaa", 1, price=2.0, last_updated="2024-03-06T01:00:00+02:00")]),
    ]
    staged = stage_batch(records(spark, pages).selectExpr("*", "current_price AS exact_price"), carry=("exact_price",))
    bars = coins.daily_bars(staged)
    for _ in range(2):
        (bar,) = replace_table(bars, f"{scratch}/bars", "quote_date").collect()
        assert (bar.coin_id, bar.quote_date, bar.symbol, bar.quotes) == ("x", DAY, "aaa", 5)
        assert (bar.open, bar.high, bar.low, bar.close) == tuple(map(Decimal, ("4.000000000000000000", "4.000000000000000000", "0.000000012000000000", "2.000000000000000000")))


def test_versions_cover_all_quotes(spark, odd_tables):
    versions = jobs.coin_versions(spark, odd_tables)
    named = jobs.records_to_rows(spark, odd_tables).where("coin_id IS NOT NULL").count()
    assert versions.selectExpr("sum(quotes)").first()[0] == named
    assert versions.where("is_current").count() == versions.select("coin_id").distinct().count()
