"""Band parsing, the band test and the alert message text."""

import datetime as dt
from decimal import Decimal

import pytest

from bandwatch.operators.evaluate import evaluate, missing_rules, threshold_alerts, unused_rules
from bandwatch.sources.rules import band_checks, read_rules
from builders import rules_df, snapshot, snapshots_df

D = dt.date(2024, 3, 5)


def test_band_number_forms_and_problems(spark):
    rows = [
        ("a", '{"min": -0.1, "max": 0.1}'),
        ("b", '{"max": 1.0e-01,\n "min": -1.0e-01, "note": "x"}'),
        ("c", '{"min": -0.100000, "max": 0.10}'),
        ("d", '{"min": -5}'),
        ("e", '{"min": null, "max": 1}'),
        ("f", '{"min": "-0.1", "max": 0.1}'),
        ("g", "junk"),
        ("h", "[1, 2]"),
        ("i", '{"min": 1, "max": -1}'),
        ("j", '{"min": 0.3, "max": 0.3}'),
        ("k", '{"min": true, "max": 1}'),
    ]
    checks = {r.symbol: (r.min_pct, r.max_pct, r.problem, r.usable) for r in band_checks(rules_df(spark, rows)).collect()}
    tenth = Decimal("0.100000")
    assert checks["a"][:3] == (-tenth, tenth, None)
    assert checks["b"][:3] == (-tenth, tenth, None)
    assert checks["c"][:3] == (-tenth, tenth, None)
    assert checks["d"][2:] == ("missing_bound", False)
    assert checks["e"][2:] == ("missing_bound", False)
    assert checks["f"][2:] == ("not_numeric", False)
    assert checks["g"][2:] == ("bad_json", False)
    assert checks["h"][2:] == ("bad_json", False)
    assert checks["i"][2:] == ("inverted", True)
    assert checks["j"][2:] == (None, True)
    assert checks["k"][2:] == ("not_numeric", False)
    assert {r.symbol for r in read_rules(rules_df(spark, rows)).collect()} == {"a", "b", "c", "i", "j"}


@pytest.mark.parametrize(
    "pct, band, status",
    [
        ("0.10", '{"min": -0.10, "max": 0.10}', "within"),
        ("-0.10", '{"min": -0.10, "max": 0.10}', "within"),
        ("0.11", '{"min": -0.10, "max": 0.10}', "above"),
        ("-0.11", '{"min": -0.10, "max": 0.10}', "below"),
        ("5.00", '{"min": -0.10, "max": 0.10}', "above"),
        ("0.30", '{"min": -0.3, "max": 0.3}', "within"),
        ("0.00", '{"min": 1, "max": -1}', "below"),
        (None, '{"min": -0.10, "max": 0.10}', "no_value"),
        ("5.00", '{"min": null, "max": null}', "no_rule"),
    ],
)
def test_band_status(spark, pct, band, status):
    snaps = snapshots_df(spark, [snapshot("abc", D, pct)])
    rows = evaluate(snaps, rules_df(spark, [("abc", band)])).collect()
    assert [r.status for r in rows] == [status]


def test_lookup_is_exact_on_symbol(spark):
    snaps = snapshots_df(spark, [snapshot("abc", D, "1.00"), snapshot("ABC", D, "1.00"),
                                 snapshot("abc ", D, "1.00"), snapshot(None, D, "1.00", id="None_2024-03-05")])
    rules = rules_df(spark, [("abc", '{"min": -0.1, "max": 0.1}'), ("ABC", '{"min": -5, "max": 5}')])
    status = {r.symbol: r.status for r in evaluate(snaps, rules).collect()}
    assert status == {"abc": "above", "ABC": "within", "abc ": "no_rule", None: "no_rule"}


def test_repeated_rows_alert_repeatedly(spark):
    snaps = snapshots_df(spark, [snapshot("abc", D, "1.00")] * 3)
    rules = rules_df(spark, [("abc", '{"min": -0.1, "max": 0.1}')])
    assert threshold_alerts(evaluate(snaps, rules)).count() == 3


def test_missing_and_unused_rules(spark):
    snaps = snapshots_df(spark, [snapshot("abc", D, "1.00"), snapshot("bcd", D, "1.00"),
                                 snapshot("bcd", D + dt.timedelta(days=1), "1.00"),
                                 snapshot(None, D, "1.00", id="None_2024-03-05")])
    rules = rules_df(spark, [("abc", '{"min": -1, "max": 1}'), ("bcd", '{"min": -1}'), ("zzz", '{"min": -1, "max": 1}'),
                             ("abc ", "junk")])
    missing = {r.symbol: (r.rows, r.first_date, r.last_date, r.has_bad_rule)
               for r in missing_rules(evaluate(snaps, rules), rules).collect()}
    assert missing == {"bcd": (2, D, D + dt.timedelta(days=1), True), None: (1, D, D, False)}
    unused = {r.symbol: r.usable for r in unused_rules(rules, snaps).collect()}
    assert unused == {"zzz": True, "abc ": False}


def test_band_documents_read_like_the_band_table(spark, scratch):
    from bandwatch.sources.rules import read_band_documents

    # a made-up band document in the config-file layout
    doc = """{
        "symbols": ["aaa", "bbb", "ccc"],
        "thresholds": {
            "aaa": {"min": -0.10, "max": 0.10},
            "bbb": {"min": -2.5e-01, "max": 5},
            "ccc": {"min": -0.1}
        }
    }"""
    with open(f"{scratch}/bands.json", "w") as fh:
        fh.write(doc)
    rows = read_band_documents(spark, f"{scratch}/bands.json")
    rules = {r.symbol: (r.min_pct, r.max_pct) for r in read_rules(rows).collect()}
    assert rules == {"aaa": (Decimal("-0.100000"), Decimal("0.100000")),
                     "bbb": (Decimal("-0.250000"), Decimal("5.000000"))}
    assert {r.symbol: r.problem for r in band_checks(rows).collect()}["ccc"] == "missing_bound"
