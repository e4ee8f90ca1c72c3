"""All turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from bandwatch.llm import conversations as chat

SCHEMA = "conv_id long, turn int, role string, text string, place string, cost int"


def every_repair(turns, most_inserts=2):
    """Cost and letters of all edits that give a sound conversation."""
    for letters in itertools.product("DKR", repeat=len(turns)):
        if any(l != "D" and t == "x" for l, t in zip(letters, turns)):
            continue
        cost = sum({"D": 2, "K": 0, "R": 1}[l] + (5 if l != "D" and t.isupper() else 0) for l, t in zip(letters, turns))
        roles = [{"D": "", "K": t.lower(), "R": "?"}[l] for l, t in zip(letters, turns)]
        for inserts in range(most_inserts + 1):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), inserts):
                mixed = "".join("?" * places.count(i) + role for i, role in enumerate(roles + [""]))
                start = 1 if mixed.startswith("s") else 0
                rest = mixed[start:]
                if (rest or not start) and len(rest) % 2 == 0 and all(c in ("?", "ua"[i % 2]) for i, c in enumerate(rest)):
                    yield cost + 5 * inserts, "".join("I" * places.count(i) + l for i, l in enumerate([*letters, ""]))


def test_edits_are_the_cheapest_of_all():
    pick = random.Random(1)
    for _ in range(150):
        turns = "".join(pick.choice("uuaasoxUASO") for _ in range(pick.randint(0, 5)))
        assert chat.cheapest_edits(turns) == min(every_repair(turns)), turns


def report(spark, rows, ids=()):
    turns = spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA).repartition(3)
    asked = spark.createDataFrame([(i,) for i in {r[0] for r in rows} | set(ids)], "conv_id long")
    return {r.conv_id: r for r in chat.repair_report(turns, asked).collect()}


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 1, "user", "Hi!"), (2, 4, "assistant", "Yes, and"), (2, 5, "assistant", " \t"),
        (3, None, None, "Who?"), (3, 7, "assistant", None),
        (4, 2, "user", "Hm."), (4, 2, "user", "Hm."), (4, 3, "user", "Well?"),
    ]
    got = report(spark, rows, ids=[9])
    values = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256)
    assert values(got[1]) == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello."))
    assert values(got[2]) == (2, 1, 1, 1, 2, 8, "DDDD", digest())
    assert values(got[3]) == (0, 1, 0, 0, 1, 4, "DD", digest())
    assert values(got[4]) == (0, 0, 1, 0, 2, 3, "KDR", digest("user:Hm.", "assistant:Well?"))
    assert values(got[9]) == (0, 0, 0, 0, 0, 0, "", digest())


@pytest.mark.parametrize("segment", [3, 16])
def test_long_conversations_are_solved_in_segments(spark, monkeypatch, segment):
    monkeypatch.setattr(chat, "SEGMENT_TURNS", segment)
    pick = random.Random(segment)
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}
    codes = {c: "".join(pick.choice("uuuaaasoUA") for _ in range(30)) for c in range(6)}
    rows = [(c, i, roles[t.lower()], f"Turn {i}" + ("" if t.isupper() else ".")) for c, turns in codes.items() for i, t in enumerate(turns)]
    for c, row in report(spark, rows).items():
        assert (row.cost, row.audit) == chat.cheapest_edits(codes[c])


def test_repaired_turns_are_sound(spark):
    rows = [(c, i, r, f"{i}.", "", 0) for c in range(40) for i, r in enumerate(random.Random(c).choices(["user", "assistant", "system"], k=c % 9))]
    turns = spark.createDataFrame(rows, SCHEMA)
    repaired = chat.repaired_turns(turns, chat.repair_plans(turns)).orderBy("conv_id", "step").collect()
    for _, steps in itertools.groupby(repaired, lambda r: r.conv_id):
        steps = list(steps)
        assert [s.step for s in steps] == list(range(1, len(steps) + 1))
        assert re.fullmatch("s?(ua)+", "".join(s.role[0] for s in steps))


def test_no_conversations(spark):
    assert report(spark, []) == {}
