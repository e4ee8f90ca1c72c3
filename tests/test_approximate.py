"""Approximate monitoring queries stay within their stated error, checked
against exact answers computed by brute force over the same rows."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from bandwatch import jobs
from bandwatch.operators.conform import stage_batch
from bandwatch.sources.pages import distinct_pages, records_to_rows


def rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return below >= (q - 0.01) * n - 1e-9 and above >= (1 - q - 0.01) * n - 1e-9


def staged_rows(spark, folder):
    return stage_batch(records_to_rows(distinct_pages(jobs._pages(spark, folder)))).collect()


def test_distinct_symbols_within_five_percent(spark, odd_tables):
    exact = defaultdict(set)
    for r in staged_rows(spark, odd_tables):
        if r.symbol is not None:
            exact[r.inserted_at].add(r.symbol)
    approx = {r.run_date: r.approx_symbols for r in jobs.approx_distinct_symbols(spark, odd_tables).collect()}
    assert set(approx) == set(exact)
    for day, symbols in exact.items():
        assert abs(approx[day] - len(symbols)) <= 0.05 * len(symbols)


def test_percentiles_within_rank_error(spark, odd_tables):
    values = defaultdict(list)
    for r in staged_rows(spark, odd_tables):
        if r.price_change_percentage_24h is not None:
            values[r.inserted_at].append(float(r.price_change_percentage_24h))
    out = jobs.pct_change_percentiles(spark, odd_tables).collect()
    assert {r.run_date for r in out} == set(values)
    for r in out:
        vals = values[r.run_date]
        assert r.n == len(vals)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert rank_ok(vals, v, q)


def test_band_suggestions_within_rank_error(spark, odd_tables):
    history = jobs._history(spark, odd_tables)
    values = defaultdict(list)
    for r in history.filter(F.col("symbol").isNotNull() & F.col("price_change_percentage_24h").isNotNull()).collect():
        values[r.symbol].append(float(r.price_change_percentage_24h))
    rules = {r.symbol: (r.min_pct, r.max_pct) for r in jobs.read_rules(spark, odd_tables).collect()}
    out = jobs.band_suggestions(spark, odd_tables).collect()
    assert {r.symbol for r in out} == {s for s, v in values.items() if len(v) >= 20}
    for r in out:
        vals = values[r.symbol]
        assert r.n == len(vals)
        assert rank_ok(vals, r.suggested_min, 0.025) and rank_ok(vals, r.suggested_max, 0.975)
        assert (r.current_min, r.current_max) == rules.get(r.symbol, (None, None))
        assert not math.isnan(r.suggested_min)
