"""Small hand-made inputs. Every coin, ticker, page and band here is made up
for the tests."""

from __future__ import annotations

import datetime as dt
import json

from bandwatch.schemas import ALERT_RULE_SCHEMA, PAGE_SCHEMA, SNAPSHOT_SCHEMA


def quote(coin: str, symbol: str | None, market_cap, pct=0.0, *, rank=1, price=1.0,
          last_updated="2024-03-05T10:00:00Z", **extra) -> dict:
    q = {
        "id": coin, "symbol": symbol, "name": f"Coin {coin}", "image": f"https://img.invalid/{coin}.png",
        "current_price": price, "market_cap": market_cap, "market_cap_rank": rank,
        "total_volume": 1000, "high_24h": price, "low_24h": price, "price_change_24h": 0.01,
        "price_change_percentage_24h": pct, "last_updated": last_updated,
    }
    q.update(extra)
    return q


def page_row(fetch_seq: int, run_date: dt.date, quotes=None, *, status=200, body=None,
             fetched_at: dt.datetime | None = None, page=1, per_page=100, numbers=None):
    """A landed page row. ``numbers`` maps string placeholders in the quotes
    to exact JSON number text, for values a Python float cannot hold."""
    text = body if body is not None else json.dumps(quotes if quotes is not None else [])
    for placeholder, number in (numbers or {}).items():
        text = text.replace(json.dumps(placeholder), number)
    fetched = fetched_at or dt.datetime.combine(run_date, dt.time(12, 0))
    request = f"vs_currency=usd&order=market_cap_desc&per_page={per_page}&page={page}&sparkline=false"
    return (fetch_seq, run_date, fetched, request, page, per_page, status, text)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def rules_df(spark, rows):
    return spark.createDataFrame(rows, ALERT_RULE_SCHEMA)


def snapshot(symbol, day: dt.date, pct=None, *, id=None, market_cap=100, rank=1, name=None,
             last_updated=None, inserted_at=None):
    from decimal import Decimal

    return (
        id or f"{symbol}_{day.isoformat()}", symbol, name or f"Coin {symbol}", "https://img.invalid/x.png",
        Decimal("1.00"), market_cap, rank, 10, Decimal("1.00"), Decimal("1.00"), Decimal("0.00"),
        None if pct is None else Decimal(str(pct)),
        last_updated or dt.datetime.combine(day, dt.time(9, 0)), inserted_at or day,
    )


def snapshots_df(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
