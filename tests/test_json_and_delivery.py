"""Strict page and band decoding, rule edits and deliveries, on rows made up for the tests."""

import datetime as dt

from bandwatch.operators.evaluate import outbox_delivery, rule_changes
from bandwatch.sources.pages import page_rejects, records_to_rows
from bandwatch.sources.rules import band_checks

DAY = dt.date(2024, 3, 1)
GOOD = '{"id": "a", "symbol": "aa", "current_price": 1.5}'


def test_only_valid_arrays_of_objects_are_decoded(spark):
    accepted = {f"[{GOOD}]": 1, "[]": 0, '[{"id": "a", "tags": [1], "symbol": "b"}]': 1, f" [{GOOD}, {GOOD}] ": 2, '[{"id": "a", "current_price": "text"}]': 1}
    rejected = [f"[{GOOD}] junk ]", "[] []", f"[{GOOD}]]", f"[{GOOD}],[{GOOD}]", "[{'id': 'a'}]", f"[{GOOD}", GOOD, "junk", "", None, "[1]", "[null]", "5", f"[{GOOD}]]}} ]", f'[{GOOD}]],"x":[[{GOOD}]', f'[{GOOD}] ] , "all":[[{GOOD}]']
    bodies = [*accepted, *rejected]
    pages = spark.createDataFrame([(i, DAY, "q", 200, b) for i, b in enumerate(bodies)], "fetch_seq long, run_date date, request string, status_code int, body string")
    assert sorted(r.fetch_seq for r in page_rejects(pages).collect()) == list(range(len(accepted), len(bodies)))
    rows = records_to_rows(pages)
    assert sorted(r.fetch_seq for r in rows.collect()) == [i for i, n in enumerate(accepted.values()) for _ in range(n)]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_bands_with_text_after_them_or_repeated_keys(spark):
    bands = {
        '{"min": -1, "max": 2}': None, '{"min": -1, "max": 2} junk': "bad_json", '{"min": -1, "max": 2}, {}': "bad_json", "[1]": "bad_json", "": "bad_json", '{"min":-1,"max":2}],"x":[{}': "bad_json",
        '{"note": 1, "note": 2, "max": 2, "min": -1.0e-01}': None, '{"min": "1", "max": 2}': "not_numeric", '{"min": null, "max": 2}': "missing_bound", "{}": "missing_bound",
    }
    got = band_checks(spark.createDataFrame([(b, b) for b in bands], "symbol string, band string")).collect()
    assert {r.band: r.problem for r in got} == bands


def test_rule_changes_lists_rows_whose_status_differs(spark):
    snapshots = spark.createDataFrame([("a", "a", DAY, 3.0), ("a", "a", DAY, 3.0), ("b", "b", DAY, 3.0), ("c", "c", DAY, None), ("n", None, DAY, 1.0)], "id string, symbol string, inserted_at date, price_change_percentage_24h double")
    snapshots = snapshots.withColumn("price_change_percentage_24h", snapshots.price_change_percentage_24h.cast("decimal(18,2)"))
    rules = lambda **bands: spark.createDataFrame([(s, f'{{"min": -1, "max": {top}}}') for s, top in bands.items()], "symbol string, band string")
    got = rule_changes(snapshots, rules(a="2", b="5"), rules(a="4", b="5.0", c="1")).collect()
    assert sorted((r.id, r.old_status, r.new_status, r.old_max_pct, r.new_max_pct) for r in got if r.id == "a") == [("a", "above", "within", 2, 4)] * 2
    assert [(r.id, r.old_status, r.new_status, r.old_min_pct) for r in got if r.id != "a"] == [("c", "no_rule", "no_value", None)]


def test_outbox_delivery_counts_messages_and_sends(spark):
    later = DAY + dt.timedelta(1)
    alerts = spark.createDataFrame([("a", DAY, "above"), ("a", DAY, "above"), ("b", later, "below"), ("c", DAY, "within")], "id string, inserted_at date, status string")
    calls = [(DAY, "a", 200), (DAY, "A", 204), (DAY, None, 200), (DAY, None, 500), (later, "a", 200), (later, "a", 299), (later, "b", None)]
    got = outbox_delivery(alerts, spark.createDataFrame(calls, "run_date date, message_id string, status_code int")).collect()
    assert {tuple(r) for r in got} == {
        (DAY, "a", "never_sent", 2, 1, 0), (DAY, "A", "not_queued", 0, 1, 0), (DAY, None, "not_queued", 0, 1, 1), (later, "b", "never_sent", 1, 0, 1),
    }
