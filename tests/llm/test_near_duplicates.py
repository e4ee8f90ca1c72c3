import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from bandwatch.llm import near_duplicates
from bandwatch.llm.near_duplicates import bag_signatures, connected, drop_near_duplicates, duplicate_classes, similarities
from bandwatch.llm.tables import whole_texts


def shingles(text):
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_equal_slots_estimate_the_weighted_similarity():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 9, 60), rng.integers(0, 9, 60)
    errors = []
    for trial in range(40):
        items = (np.arange(60) + 1000 * trial).astype(np.uint64)
        rows = bag_signatures(np.repeat([0, 1], [a.sum(), b.sum()]), np.concatenate([np.repeat(items, a), np.repeat(items, b)]), 2, 256)
        errors.append((rows[0] == rows[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.015


def test_similarities_equal_brute_force():
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 30))) for _ in range(200)]
    a, b = texts[:100], texts[100:]
    got = similarities(whole_texts(pa.array(a)), whole_texts(pa.array(b)))
    assert np.allclose(got, [jaccard(x, y) for x, y in zip(a, b)])


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {100: 90, 95: 90}


def test_classes_equal_brute_force(spark, documents):
    rng = random.Random(3)
    rows, n = [], 0
    for family in range(30):
        base = " ".join(f"w{rng.randrange(500)}" for _ in range(rng.choice([8, 60, 200])))
        for _ in range(rng.randint(1, 6)):
            rows.append((n := n + 1, edited(rng, base, rng.randint(0, 3))))
    rows += [(900, None), (901, ""), (902, "short text"), (903, "short text"), (904, rows[3][1] * 300), (None, rows[0][1]), (None, "nameless")]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][1] or "") == (rows[j][1] or "") or jaccard(rows[i][1] or "", rows[j][1] or "") >= 0.8:
                parent[find(i)] = find(j)
    want = {}
    for i, (_, text) in enumerate(rows):
        want[text or ""] = min((r[0] for j, r in enumerate(rows) if find(j) == find(i) and r[0] is not None), default=None)
    docs = documents(rows).withColumnRenamed("lang", "key")
    text_of = {hashlib.md5((t or "").encode()).digest(): t or "" for _, t in rows}
    got = {text_of[bytes(r.key)]: r.class_id for r in duplicate_classes(docs).collect()}
    assert got == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted(c or 0 for c in set(want.values()))


def test_copies_that_are_near_their_original_only(documents):
    rng, rows, want = random.Random(4), [], {}
    for family in range(60):
        base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        for copy in range(7):  # each copy has three words of its own, far from the others' changes
            words = list(base)
            for i in range(3 if copy else 0):
                words[10 + copy * 9 + i * 62] = f"new{rng.randrange(10**6)}"
            rows.append((family * 10 + (7 - copy), " ".join(words)))
            want[rows[-1][0]] = family * 10 + 1
    assert jaccard(rows[0][1], rows[1][1]) >= 0.8 > jaccard(rows[1][1], rows[2][1])
    assert {r.first_id: r.class_id for r in duplicate_classes(documents(rows)).collect()} == want


def test_near_pairs_inside_a_large_boilerplate_family(documents):
    rng = random.Random(5)
    boilerplate = [f"b{i}" for i in range(150)]
    bodies = [boilerplate + [f"w{rng.randrange(10**6)}" for _ in range(30)] for _ in range(600)]
    rows = [(i, " ".join(words)) for i, words in enumerate(bodies)]
    rows += [(1000 + i, " ".join(bodies[i][:-3] + ["x", "y", f"z{i}"])) for i in range(0, 600, 50)]
    assert jaccard(rows[0][1], rows[1][1]) < 0.8 <= jaccard(rows[0][1], rows[600][1])
    assert {r.first_id: r.class_id for r in duplicate_classes(documents(rows)).collect()} == {i: i % 1000 for i, _ in rows}


def test_repeated_rows_leave_one_and_empty_tables_none(documents):
    kept = drop_near_duplicates(documents([(5, "a b c d e f")] * 7 + [(5, "other words"), (6, "other words")]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(5, "a b c d e f"), (5, "other words")]
    assert drop_near_duplicates(documents([])).count() == 0


def test_a_small_family_is_compared_in_one_group(documents, monkeypatch):
    written, write = {}, near_duplicates.materialize
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 8000)
    monkeypatch.setattr(near_duplicates, "materialize", lambda df, name: written.setdefault(name, []).append(write(df, name)) or written[name][-1])
    rng = random.Random(6)
    rows = []
    for family in range(40):  # three texts each, all a little less alike than near duplicates
        base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        for copy in range(3):
            words = list(base)
            for i in range(3):
                words[10 + copy * 9 + i * 62] = f"new{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(words)))
    assert 0.7 < jaccard(rows[0][1], rows[1][1]) < 0.8
    assert all(r.first_id == r.class_id for r in duplicate_classes(documents(rows)).collect())
    groups = written["reach"][0].collect()
    keys = [bytes(key) for group in groups for key in group["keys"]]
    assert len(groups) > 5 and len(keys) > 50 and len(keys) == len(set(keys))


def test_rows_without_duplicates_stay_in_their_partition(documents):
    rng = random.Random(7)
    rows = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(20))) for i in range(60)]
    docs = documents(rows + [(100 + i, rows[i][1]) for i in range(5)]).repartitionByRange(4, "doc_id")
    place = lambda table: {r.doc_id: r.place for r in table.select("doc_id", F.spark_partition_id().alias("place")).collect()}
    before, after = place(docs), place(drop_near_duplicates(docs))
    assert sorted(after) == list(range(60)) and len(set(before.values())) == 4
    assert [after[i] for i in range(5, 60)] == [before[i] for i in range(5, 60)]
