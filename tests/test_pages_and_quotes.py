"""Page gate, decoding, validation and conforming of quotes."""

import datetime as dt
from decimal import Decimal

import pytest

from bandwatch.operators.conform import quote_rejects, stage_batch
from bandwatch.sources.pages import distinct_pages, page_rejects, payload_key_census, records_to_rows
from builders import page_row, pages_df, quote

D = dt.date(2024, 3, 5)


def reasons(spark, rows):
    return {r.fetch_seq: r.reason for r in page_rejects(pages_df(spark, rows)).collect()}


def test_gate_reasons(spark):
    ok = [quote("a", "abc", 10)]
    rows = [
        page_row(1, D, ok),
        page_row(2, D, ok, status=429),
        page_row(3, D, body="[]"),
        page_row(4, D, body="junk"),
        page_row(5, D, body='{"error": 1}'),
        page_row(6, D, body=""),
        page_row(7, D, body='[{"id": "a", "symbol": "abc"'),
        page_row(8, D, body='[{"id": "a", "current_price": NaN}]'),
        page_row(9, D, body="[1, 2]"),
        page_row(10, D, body="[null]"),
        page_row(11, D, body='  [ {"id": "a", "symbol": "abc"} ]\n'),
        page_row(12, D, status=502, body="<html>bad gateway</html>"),
        (13, D, dt.datetime(2024, 3, 5, 1), "req", 1, 10, 200, None),
    ]
    assert reasons(spark, rows) == {
        2: "status", 4: "body", 5: "body", 6: "body", 7: "body", 8: "body",
        9: "body", 10: "body", 12: "status", 13: "body",
    }


def test_decoding_keeps_exact_values(spark):
    body = (
        '[{"id": "a", "symbol": "Abc", "name": " Ünïcode 名 ", "image": "x", "current_price": 1.5e-05,'
        ' "market_cap": 9007199254740993, "market_cap_rank": null, "roi": {"x": 1},'
        ' "last_updated": "2024-03-05T10:00:00Z"}, {"id": "b"}]'
    )
    rows = records_to_rows(pages_df(spark, [page_row(1, D, body=body)])).orderBy("pos").collect()
    first, second = rows
    assert first.pos == 0 and first.coin_id == "a" and first.symbol == "Abc"
    assert first.name == " Ünïcode 名 "
    assert first.current_price == Decimal("0.000015")
    assert first.market_cap == Decimal("9007199254740993")
    assert first.market_cap_rank is None and first.total_volume is None
    assert second.pos == 1 and second.symbol is None


def test_copies_of_a_page_count_once(spark):
    rows = [page_row(1, D, [quote("a", "abc", 10)])] * 3 + [page_row(2, D, [quote("b", "bcd", 5)])]
    pages = distinct_pages(pages_df(spark, rows))
    assert sorted(r.fetch_seq for r in pages.collect()) == [1, 2]
    assert records_to_rows(pages).count() == 2


def staged_one(spark, numbers=None, **fields):
    q = quote("a", fields.pop("symbol", "abc"), 10, **fields)
    records = records_to_rows(pages_df(spark, [page_row(1, D, [q], numbers=numbers)]))
    staged = stage_batch(records).collect()
    rejected = quote_rejects(records).collect()
    assert len(staged) + len(rejected) == 1
    return (staged[0] if staged else None), (rejected[0].reason if rejected else None)


@pytest.mark.parametrize(
    "raw, stored",
    [(1.005, Decimal("1.01")), (0.00002, Decimal("0.00")), (-0.105, Decimal("-0.11")), (0.104, Decimal("0.10"))],
)
def test_two_place_rounding_is_half_away_from_zero(spark, raw, stored):
    row, reason = staged_one(spark, price=raw, pct=raw)
    assert reason is None
    assert row.current_price == stored and row.price_change_percentage_24h == stored


def test_whole_numbers_round_and_ids_keep_case(spark):
    row, _ = staged_one(spark, symbol="ABc", total_volume=12.5, rank=2.5)
    assert row.total_volume == 13 and row.market_cap_rank == 3
    assert row.id == "ABc_2024-03-05" and row.inserted_at == D


def test_overflowing_price_is_rejected(spark):
    assert staged_one(spark, price=1e16)[1] == "overflow"
    row, reason = staged_one(spark, price="P", numbers={"P": "9999999999999999.99"})
    assert reason is None and row.current_price == Decimal("9999999999999999.99")
    assert staged_one(spark, price="P", numbers={"P": "9999999999999999.995"})[1] == "overflow"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-04-01T23:30:00.123Z", dt.datetime(2024, 4, 1, 23, 30, 0, 123000)),
        ("2024-04-01T23:30:00-03:00", dt.datetime(2024, 4, 2, 2, 30)),
        ("2024-04-01T23:30:00+05:30", dt.datetime(2024, 4, 1, 18, 0)),
        ("2024-04-01T23:30:00", dt.datetime(2024, 4, 1, 23, 30)),
        ("2024-04-01T23:30:00.123456+00:00", dt.datetime(2024, 4, 1, 23, 30, 0, 123456)),
    ],
)
def test_quote_times_become_utc(spark, text, expected):
    row, reason = staged_one(spark, last_updated=text)
    assert reason is None and row.last_updated == expected


@pytest.mark.parametrize("text", [None, "", "junk", "2024", "2024-02-30T00:00:00Z", "2024-04-01 23:30:00Z",
                                  "2024-04-01T23:30:00.1234567Z"])
def test_bad_quote_times_are_rejected(spark, text):
    assert staged_one(spark, last_updated=text)[1] == "timestamp"


def test_symbol_and_text_widths(spark):
    assert staged_one(spark, symbol="abcdefghij")[1] is None
    assert staged_one(spark, symbol="abcdefghijk")[1] == "width"
    assert staged_one(spark, symbol=None)[1] == "no_symbol"
    assert staged_one(spark, name="😀" * 50)[1] is None
    assert staged_one(spark, name="😀" * 51)[1] == "width"
    assert staged_one(spark, image="x" * 256)[1] == "width"


def test_key_census_counts_nulls(spark):
    body = '[{"id": "a", "roi": null, "extra": 1}, {"id": null, "roi": {"t": 1}}]'
    rows = {r.json_key: (r.objects, r.nulls, r.used) for r in payload_key_census(pages_df(spark, [page_row(1, D, body=body)])).collect()}
    assert rows == {"id": (2, 1, True), "roi": (2, 1, False), "extra": (1, 0, False)}


def test_mistyped_field_keeps_the_page(spark):
    body = ('[{"id": "a", "symbol": "abc", "current_price": true, "market_cap": [1, 2],'
            ' "total_volume": {"usd": 1}, "high_24h": 2.5, "last_updated": "2024-03-05T10:00:00Z"}]')
    pages = pages_df(spark, [page_row(1, D, body=body)])
    assert page_rejects(pages).count() == 0
    (row,) = records_to_rows(pages).collect()
    assert row.current_price is None and row.market_cap is None and row.total_volume is None
    assert row.symbol == "abc" and row.last_updated == "2024-03-05T10:00:00Z"


def test_json_lines_landing_reads_like_parquet(spark, scratch, tiny_tables):
    from bandwatch.sources.tables import read_pages

    pages = read_pages(spark, f"{tiny_tables}/market_pages.parquet")
    pages.write.json(f"{scratch}/pages-json")
    as_json = read_pages(spark, f"{scratch}/pages-json", "json")
    assert as_json.schema == pages.schema
    key = ["fetch_seq", "pos"]
    parquet_rows = sorted(tuple(r) for r in records_to_rows(distinct_pages(pages)).orderBy(key).collect())
    json_rows = sorted(tuple(r) for r in records_to_rows(distinct_pages(as_json)).orderBy(key).collect())
    assert parquet_rows == json_rows and len(json_rows) > 0
