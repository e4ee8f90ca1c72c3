import random

from bandwatch.llm.licenses import TEMPLATES, align, find_licenses


def common(a, b):
    """Length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
    return row[-1]


def test_alignment_rises_and_is_near_the_longest():
    rng = random.Random(6)
    for _ in range(200):
        template = rng.sample(range(100), 20)
        text = [w for w in template if rng.random() > 0.2]
        text.insert(rng.randrange(len(text)), 200)
        pairs = align(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
        assert len(pairs) == common(text, template)
    assert align([], [1]) == [] and align([1, 1], [2, 2]) == []


def test_notices_are_found_whole_edited_and_repeated(spark, documents):
    mit = TEMPLATES["MIT text"].replace("hereby granted", "granted").replace("Software", "SOFTWARE", 2)
    rows = [
        (1, "Prose é. " + TEMPLATES["MIT"] + " More prose."), (2, "words " * 50 + mit), (3, (TEMPLATES["GPL"] + "\n") * 40),
        (4, "the license under the work of the version under the apache"), (5, None), (6, ""), (7, "Licensed under the Apache License, Version 2.0.\nfoo"),
    ]
    got = {r.doc_id: r for r in find_licenses(documents(rows).withColumnRenamed("lang", "notices")).collect()}
    names = {i: [n.license for n in r.notices] for i, r in got.items()}
    assert names == {1: ["MIT"], 2: ["MIT text"], 3: ["GPL"] * 40, 4: [], 5: [], 6: [], 7: ["Apache-2.0"]}
    notice = got[1].notices[0]
    assert got[1].text[notice.start : notice.end] == "Released under the MIT License" and notice.coverage == 1.0
    assert 0.9 < got[2].notices[0].coverage < 1.0
    assert find_licenses(documents([])).count() == 0
