import itertools
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from bandwatch.llm.mixing import fit_budget, mix_sources, numbered


def test_budget_fit_is_as_near_as_any_subset():
    rng = random.Random(1)
    for _ in range(60):
        sizes = rng.sample(range(1, 60), 4)
        counts = [rng.randint(1, 3) for _ in sizes]
        budget = rng.randint(0, sum(s * n for s, n in zip(sizes, counts)))
        taken = fit_budget(np.array(sizes), np.array(counts), budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        sums = {sum(s * k for s, k in zip(sizes, ks)) for ks in itertools.product(*(range(n + 1) for n in counts))}
        assert abs(int((taken * sizes).sum()) - budget) == min(abs(s - budget) for s in sums)


def water_level(sizes, weights):
    """Targets by resharing the excess among the sources that are not full."""
    target, open_, left = {}, set(sizes), sum(sizes.values())
    while True:
        share = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / share > 3 * sizes[s]}
        if not over:
            return target | {s: left * weights[s] / share for s in open_}
        for s in over:
            target[s] = 3 * sizes[s]
            left -= target[s]
        open_ -= over


def test_sources_come_near_their_targets(documents):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["b", "a", "é", None, "a", "a", "a"])) for i in range(600)]
    rows += [(700 + i, "same text here", "a") for i in range(300)] + [(1, None, "tiny"), (2, "one two", "tiny"), (3, "", "void")]
    docs = documents(rows).withColumnRenamed("lang", "size")
    got = mix_sources(docs).select("doc_id", "source", "size", "mix").collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert 0 <= r.mix.copies <= 3
        sizes[r.source] += r.mix["size"]
        taken[r.source] += r.mix["size"] * r.mix.copies
        target[r.source] = r.mix.target
    names = sorted(sizes, key=lambda s: (s is None, s))
    want = water_level(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)})
    for s in names:
        assert abs(target[s] - want[s]) < 1e-6
        assert abs(taken[s] - target[s]) <= (1 if s != "tiny" else 2)
    again = mix_sources(docs.repartition(5)).select("doc_id", "text", "mix").collect()
    assert {(r.doc_id, r.mix) for r in again} == {(r.doc_id, r.mix) for r in got}


def test_no_documents(documents):
    assert mix_sources(documents([])).count() == 0
    only = mix_sources(documents([(1, None), (2, "")])).collect()
    assert [r.mix["size"] for r in only] == [0, 0]


def test_numbers_follow_the_order(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("x"))
    assert all(r.x == r.number for r in numbered(rows, F.col("x")).collect())
