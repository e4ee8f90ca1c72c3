import random
import re
from collections import Counter, defaultdict

from bandwatch.llm import phrases


def plain_collocations(rows, frequent, listed):
    """Counts every phrase in dictionaries."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: n for p, n in f.items() if len(p) > 1 and n >= frequent}
        inner = {p[i : i + k] for p, n in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * n >= 80 * f[p[i : i + k]]}
        scored = []
        for p, a in found.items():
            if p not in inner:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:listed], 1)]
    return sorted(out)


def found(spark, rows, frequent, listed=2000):
    docs = spark.createDataFrame([(i, text, lang, 0) for i, (lang, text) in enumerate(rows)], "phrase long, text string, lang string, words int").repartition(3)
    return sorted(map(tuple, phrases.collocations(docs, frequent, listed).collect()))


def test_matches_a_plain_count(spark):
    pick = random.Random(4)
    names = ["new", "york", "Times", "été", "sea", "of", "the", "red"]
    texts = ["".join(pick.choice(names) + pick.choice([" "] * 6 + ["\t", ", ", ".", "\n"]) for _ in range(pick.randint(0, 60))) for _ in range(120)]
    rows = [(pick.choice(["en", "fr", None]), t) for t in texts]
    rows += [("en", None), ("fr", ""), ("en", " ,. \n"), (None, "one"), ("en", "The red sea, the RED sea " * 400)] + [("und", "new york times " * 3)] * 40
    for frequent in (5, 30):
        assert found(spark, rows, frequent) == plain_collocations(rows, frequent, 2000)
    assert found(spark, rows, 5, 3) == plain_collocations(rows, 5, 3)


def test_phrases_that_the_sample_missed_are_counted(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PROPOSED", 10**9)
    rows = [("en", f"a{i} one two three four b{i}") for i in range(40)]
    assert [r[2] for r in found(spark, rows, 30)] == ["one two three four"]
    assert found(spark, rows, 30) == plain_collocations(rows, 30, 2000)


def test_no_documents_and_no_frequent_phrase(spark):
    assert found(spark, [("en", "one two")], 30) == []
    empty = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(empty).collect() == []
