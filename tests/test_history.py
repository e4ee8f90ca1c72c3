"""Hand-made histories with ties, gaps, NULLs and repeated rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from bandwatch.operators import history
from bandwatch.plans.derived import repair_history, replace_ticker_table
from bandwatch.schemas import SNAPSHOT_COLUMNS
from builders import snapshot, snapshots_df

D = lambda day, month=3: dt.date(2024, month, day)


def changed(row, **values):
    return tuple(values.get(c, v) for c, v in zip(SNAPSHOT_COLUMNS, row))


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def copies():
    btc = snapshot("btc", D(1), "1.50")
    return [
        btc, btc, btc,  # stored three times
        changed(btc, market_cap=None), changed(btc, last_updated=None),
        changed(snapshot("btc", D(1)), inserted_at=D(2), current_price=None),  # filed a day late: wins, kept with its NULL
        snapshot("BTC", D(1)), snapshot("btc ", D(1)),  # other keys
        snapshot("eth", D(1), "0.10", name="Å"), snapshot("eth", D(1), "0.10", name="Z"),  # tie broken by code point
        changed(snapshot("eth", D(1), "0.10", name="Å"), symbol=None, id="None_2024-03-01"),
    ]


def test_split_keeps_one_whole_row_per_key_and_loses_none(spark, monkeypatch):
    monkeypatch.setattr(history, "PORTION", 2)
    kept, surplus = history.split_copies(snapshots_df(spark, copies()).repartition(3))
    by_id = {r.id: r for r in kept.collect()}
    assert len(by_id) == kept.count() == 5
    assert by_id["btc_2024-03-01"].inserted_at == D(2) and by_id["btc_2024-03-01"].current_price is None
    assert by_id["eth_2024-03-01"].name == "Å"
    assert rows_of(kept) + rows_of(surplus) == Counter(copies())


def test_repair_twice_changes_neither_table(spark, scratch):
    table, quarantine = f"{scratch}/table", f"{scratch}/quarantine"
    repaired = repair_history(snapshots_df(spark, copies()), table, quarantine)
    surplus = lambda: rows_of(spark.read.parquet(quarantine).select(*SNAPSHOT_COLUMNS))
    first, aside = rows_of(repaired), surplus()
    assert first + aside == Counter(copies())
    for again in (lambda: snapshots_df(spark, copies()), lambda: spark.read.parquet(table).select(*SNAPSHOT_COLUMNS)):
        assert rows_of(repair_history(again(), table, quarantine)) == first
        assert surplus() == aside


def test_gaps_count_days_without_any_run(spark):
    rows = [snapshot("a", D(d)) for d in (1, 1, 2, 6, 7)] + [snapshot("b", D(d)) for d in (2, 4)] + [snapshot("c", D(3))]
    rows.append(changed(snapshot("x", D(5)), symbol=None))
    assert sorted(map(tuple, history.missed_days(snapshots_df(spark, rows)).collect())) == [("a", D(3), D(5), 3, 0), ("b", D(3), D(3), 1, 0)]
    fewer = [r for r in rows if r[-1] not in (D(3), D(4))]
    assert sorted(map(tuple, history.missed_days(snapshots_df(spark, fewer)).collect())) == [("a", D(3), D(5), 3, 2)]
    assert history.missed_days(snapshots_df(spark, [])).collect() == []


def test_change_is_taken_between_successive_days_only(spark):
    price = lambda symbol, day, value, pct=None: changed(snapshot(symbol, day, pct), current_price=None if value is None else Decimal(value))
    rows = [
        price("a", D(1), "2.00"), price("a", D(2), "3.00", "49.00"), price("a", D(4), "6.00"), price("a", D(5), None), price("a", D(6), "1.00"),
        price("b", D(28, 2), "0.00"), price("b", D(29, 2), "1.00"), price("b", D(1), "3.00"),
        changed(price("a", D(2), "9.00"), last_updated=dt.datetime(2024, 3, 1)),  # an older quote of the same day
    ]
    got = sorted(map(tuple, history.change_check(snapshots_df(spark, rows)).collect()))
    assert got == [("a", D(2), Decimal("3.00"), Decimal("2.00"), 50.0, Decimal("49.00")), ("b", D(1), Decimal("3.00"), Decimal("1.00"), 200.0, None)]


def test_trends_use_calendar_days(spark):
    rows = [changed(snapshot("a", day, pct), current_price=Decimal(p)) for day, p, pct in ((D(1), "4.00", "0.10"), (D(2), "2.00", "0.10"), (D(8), "6.00", None), (D(9), "1.00", "0.30"))]
    got = {r.inserted_at: r for r in history.ticker_trends(snapshots_df(spark, rows)).collect()}
    assert [got[D(d)].avg_price_7d for d in (1, 2, 8, 9)] == [4.0, 3.0, 4.0, 3.5]
    assert [got[D(d)].volatility_30d for d in (1, 2, 8)] == [None, 0.0, 0.0]
    assert got[D(9)].volatility_30d == pytest.approx(0.11547005383792516)
    assert [got[D(d)].peak_price for d in (1, 2, 8, 9)] == [Decimal("4.00"), Decimal("4.00"), Decimal("6.00"), Decimal("6.00")]


def test_a_window_over_the_ticker_table_needs_no_shuffle(spark, scratch):
    rows = history.ticker_trends(snapshots_df(spark, [snapshot(s, D(d)) for s in "abc" for d in (1, 2, 3)]))
    stored = replace_ticker_table(spark, rows, "tickers_in_test", f"{scratch}/tickers", buckets=4)
    ranked = stored.selectExpr("*", "lag(current_price) OVER (PARTITION BY symbol ORDER BY inserted_at) AS before")
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange" not in plan
    assert stored.where("symbol = 'b'").count() == 3


def test_index_follows_the_members_of_the_day_before(spark):
    coin = lambda symbol, day, price, cap: changed(snapshot(symbol, day), current_price=Decimal(price), market_cap=cap)
    rows = [coin("a", D(1), "10.00", 300), coin("b", D(1), "10.00", 100), coin("z", D(1), "10.00", 0), coin("a", D(3), "20.00", 1), coin("b", D(3), "10.00", 1), coin("c", D(4), "5.00", 9)]
    got = [tuple(r) for r in history.market_index(snapshots_df(spark, rows)).orderBy("inserted_at").collect()]
    assert [(day, round(value, 9), used) for day, value, used in got] == [(D(1), 100.0, 0), (D(3), 175.0, 2), (D(4), 175.0, 0)]
