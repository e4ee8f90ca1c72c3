"""Type drift, overwritten breaches, undelivered alerts and filled days, on
hand-made rows and against plain Python on the given trial pages."""

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pytest

from bandwatch import jobs
from bandwatch.operators.conform import stage_batch
from bandwatch.operators.evaluate import overwritten_breaches
from bandwatch.schemas import MEASURES
from bandwatch.sources.drift import format_changes
from bandwatch.sources.pages import checkable_rows
from builders import page_row, pages_df, quote, rules_df

D = lambda day: dt.date(2024, 3, day)
TEXTS = ("id", "symbol", "name", "image", "last_updated")
TYPES = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array"}


def expected_changes(pages):
    values = defaultdict(list)
    for page in {p.fetch_seq: p for p in pages}.values():
        try:
            body = json.loads(page.body) if page.status_code == 200 else None
        except (TypeError, ValueError):
            body = None
        if isinstance(body, list) and all(isinstance(o, dict) for o in body):
            for key, value in (item for o in body for item in o.items()):
                if value is not None:
                    values[key, page.run_date].append(TYPES[type(value)])
    out, last = set(), {}
    for key, day in sorted(values):
        found = values[key, day]
        wanted = "string" if key in TEXTS else "number" if key in MEASURES else None
        new = tuple(sorted(set(found)))
        if last.get(key, new) != new:
            out.add((key, day, last[key], new, sum(wanted is not None and t != wanted for t in found)))
        last[key] = new
    return out


def changes(df):
    rows = [(r.json_key, r.run_date, tuple(r.old_types), tuple(r.new_types), r.off_type) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("tables", ["tiny_tables", "odd_tables"])
def test_type_changes_of_the_trial_pages(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = expected_changes(spark.read.parquet(f"{folder}/trial_pages.parquet").collect())
    assert expected and changes(jobs.format_changes(spark, folder)) == expected


def test_type_changes_skip_absent_days_and_nulls(spark):
    bodies = [
        (1, '[{"id": "a", "current_price": 1, "x": true, "roi": null}]'),
        (2, '[{"id": "a", "current_price": null}, {"ID": 1}]'),
        (3, '[{"id": "a", "current_price": "1.5", "x": {"k": 1}, "roi": [1]}, {"current_price": 2e400}, {"current_price": "2"}]'),
        (4, '[{"id": 7}, 5]'),
        (5, '[{"id": 7}],"x":[{"id": 8}]'),
    ]
    pages = pages_df(spark, [page_row(n, D(n), body=b) for n, b in bodies] + [page_row(9, D(6), body='[{"id": 1}]', status=500)])
    assert changes(format_changes(pages)) == {
        ("current_price", D(3), ("number",), ("number", "string"), 2), ("x", D(3), ("boolean",), ("object",), 0),
    }
    assert changes(format_changes(pages_df(spark, []))) == set()


def test_a_breach_that_a_later_quote_replaced(spark):
    pages = pages_df(spark, [
        page_row(1, D(5), [quote("a", "abc", 9, 5.0), quote("a2", "abc", 8, -3.0), quote("b", "bcd", 7, 5.0), quote("c", "cde", 6, 5.0), quote("n", "nob", 5, 9.0)]),
        page_row(2, D(5), [quote("a", "abc", 9, 4.0), quote("b", "bcd", 7, None), quote("c", "cde", 6, 0.5), quote("n", "nob", 5, 0.0)]),
        page_row(3, D(5), [quote("a", "abc", 9, 1.0), quote("c", "cde", 6, 2.0)]),
    ])
    rules = rules_df(spark, [(s, '{"min": -1, "max": 1}') for s in ("abc", "bcd", "cde")])
    got = {r.id: tuple(r)[1:] for r in overwritten_breaches(stage_batch(checkable_rows(pages)), rules).collect()}
    assert got == {
        "abc_2024-03-05": ("abc", D(5), "within", Decimal("1.00"), 1, 2, Decimal("-3.00"), Decimal("5.00"), 2),
        "bcd_2024-03-05": ("bcd", D(5), "no_value", None, 0, 1, Decimal("5.00"), Decimal("5.00"), 1),
    }
