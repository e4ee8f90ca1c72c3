# All credentials below are made up for these tests.
from bandwatch.llm.secrets import base_spans, find_secrets

KEY = "AKIA" + "Q7" * 8
BARE = "wJ4rX9tUqFEMI7K7MDENGbPx"


def kinds(text, spark, documents):
    return [(s.kind, text[s.start : s.end]) for s in find_secrets(documents([(1, text)])).first().secrets]


def test_base_matches_are_leftmost_and_drop_short_values():
    found = lambda t: [(s.kind, t[s.start : s.end]) for s in base_spans(t)]
    assert found('Api_Key": "abc123=x" é') == [("assign", 'Api_Key": "abc123=x')]
    assert found("secret=token: abcdefgh") == []  # the short value takes the second name with it
    assert found("toKen = 12345 paſſword=abcdefgh") == []
    assert found("AKIA" + "B" * 15 + " " + KEY) == [("access", KEY)]
    assert found("x" + "0a" * 12 + "g " + "f" * 23) == [("hex", "0a" * 12)]


def test_weak_parts_need_their_complement(spark, documents):
    assert kinds(f"see {BARE} and https://db.example.invalid/x", spark, documents) == []
    assert kinds("user=alice https://db.example.invalid", spark, documents) == []
    assert kinds(f"é user=alice then {BARE} at https://db.example.invalid/x", spark, documents) == [
        ("identifier", "user=alice"), ("bare", BARE), ("endpoint", "https://db.example.invalid/x"),
    ]
    assert kinds(f"{KEY} {BARE}", spark, documents) == [("access", KEY), ("bare", BARE)]
    assert kinds("login: bob password=hunter22", spark, documents) == [("identifier", "login: bob"), ("assign", "password=hunter22")]


def test_links_end_with_the_paragraph_and_the_reach(spark, documents):
    assert kinds(f"{KEY}\n \n{BARE}", spark, documents) == [("access", KEY)]
    assert kinds(f"{KEY} {'a ' * 150} {BARE}", spark, documents) == [("access", KEY)]


def test_odd_rows(spark, documents):
    rows = [(1, None), (1, ""), (2, ("user=bob " + BARE + " ") * 3000)]
    got = find_secrets(documents(rows).withColumnRenamed("lang", "secrets")).collect()
    assert sorted(len(r.secrets) for r in got) == [0, 0, 6000]
    assert find_secrets(documents([])).count() == 0
