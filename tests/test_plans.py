"""Physical plans: built-in expressions only, filters pushed to the scan,
broadcast rule lookup, partial top-N before the shuffle, map-side dedup."""

import datetime as dt

from bandwatch import jobs
from bandwatch.operators.evaluate import evaluate

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_job_plan(spark, tiny_tables):
    for name in ["evaluate_snapshots", "records_to_rows", "stage_batch", "latest_per_key", "payload_key_census",
                 "duplicate_ids", "case_clashes", "top_per_day", "update_matched", "band_suggestions"]:
        text = plan(getattr(jobs, name)(spark, tiny_tables))
        assert not any(node in text for node in PYTHON_NODES), name


def test_rule_lookup_is_a_broadcast_join(spark, tiny_tables):
    text = plan(evaluate(jobs._history(spark, tiny_tables), jobs._rules(spark, tiny_tables)))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_top_per_day_limits_before_the_shuffle(spark, tiny_tables):
    text = plan(jobs.top_per_day(spark, tiny_tables))
    assert "WindowGroupLimit" in text


def test_last_fetch_wins_aggregates_map_side(spark, tiny_tables):
    text = plan(jobs.latest_per_key(spark, tiny_tables))
    assert "partial_min_by" in text


def test_history_scans_read_only_needed_columns(spark, tiny_tables):
    text = plan(jobs.stale_quotes(spark, tiny_tables))
    assert "ReadSchema: struct<id:string,last_updated:timestamp_ntz,inserted_at:date>" in text
