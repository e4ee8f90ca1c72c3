"""Range split of the warehouse import: every row in exactly one range.

The clauses are checked by evaluating them over a small in-process table of
split values, NULL and out-of-bounds values included."""

import datetime as dt

import duckdb
import pytest

from bandwatch.sources.warehouse import WAREHOUSE_COLUMN_TYPES, split_predicates
from bandwatch.schemas import SNAPSHOT_COLUMNS


def hits(values, clauses, sql_type):
    con = duckdb.connect()
    con.execute(f'CREATE TABLE t ("v" {sql_type})')
    con.executemany("INSERT INTO t VALUES (?)", [(v,) for v in values])
    per_row = {}
    for i, clause in enumerate(clauses):
        for (v,) in con.execute(f"SELECT v FROM t WHERE {clause}").fetchall():
            per_row.setdefault(v, []).append(i)
    return per_row


@pytest.mark.parametrize("lower, upper, ranges", [(0, 100, 4), (100, 0, 3), (5, 5, 8), (0, 3, 10), (-50, 50, 1)])
def test_numeric_ranges_cover_each_row_once(lower, upper, ranges):
    values = [None, -1000, -50, 0, 1, 3, 5, 49, 50, 99, 100, 101, 10**12]
    clauses = split_predicates("v", lower, upper, ranges)
    assert len(clauses) <= max(ranges, 1)
    per_row = hits(values, clauses, "BIGINT")
    assert sorted(per_row, key=lambda v: (v is not None, v)) == sorted(values, key=lambda v: (v is not None, v))
    assert all(len(r) == 1 for r in per_row.values())


def test_date_ranges_cover_each_row_once():
    days = [dt.date(2024, 1, 20) + dt.timedelta(days=i) for i in range(0, 60, 3)] + [None, dt.date(2023, 1, 1)]
    clauses = split_predicates("v", dt.date(2024, 1, 20), dt.date(2024, 3, 7), 6)
    per_row = hits(days, clauses, "DATE")
    assert len(per_row) == len(days) and all(len(r) == 1 for r in per_row.values())


def test_column_types_follow_table_order():
    assert [c.split()[0] for c in WAREHOUSE_COLUMN_TYPES.split(", ")] == SNAPSHOT_COLUMNS
