import random
import re

import numpy as np

from bandwatch.llm.decontamination import FmIndex, find_benchmark_text, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(text, items):
    words = WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, body in items:
        own = WORD.findall((body or "").translate(LOWER))
        for i in range(max(1, len(own) - 12)) if own else ():
            window = own[i : i + 13]
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_suffixes_are_sorted_up_to_the_end_of_their_run():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 3, 400)
    symbols[-1] = 0
    text = symbols.tolist()
    keys = sorted(range(400), key=lambda i: (text[i : text.index(0, i)], i))
    assert suffix_order(symbols).tolist() == keys


def test_index_counts_and_locates_every_occurrence():
    rng = np.random.default_rng(4)
    symbols = rng.integers(0, 4, 500)
    symbols[-1] = 0
    index = FmIndex(symbols)
    for length in (1, 2, 3):
        phrases = np.array([[a, b, c] for a in (1, 2, 3) for b in (1, 2, 3) for c in (1, 2, 3)])
        low, high = index.search(phrases, np.full(len(phrases), length))
        for row, lo, hi in zip(phrases, low, high):
            want = [i for i in range(500 - length + 1) if symbols[i : i + length].tolist() == row[:length].tolist()]
            assert sorted(index.locate(np.arange(lo, hi)).tolist()) == want


def test_hits_equal_a_brute_force_search(spark, documents):
    rng = random.Random(5)
    vocabulary = ["Alpha", "beta", "gamma2", "délta", "ε"]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "."]) for _ in range(n))
    items = [(1, prose(20)), (2, prose(13)), (3, "beta beta délta"), (4, None), (5, "..."), (6, "unseen words"), (None, "ε ε ε ε"), (3, "alpha ε ε alpha")]
    rows = [(i, prose(rng.randint(0, 60))) for i in range(40)]
    rows += [(90, None), (91, ""), (92, "x " + items[0][1].upper() + " y"), (93, prose(30) + items[1][1] + " " + prose(1500)), (93, "repeated id")]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((i, *expected(t, [x for x in items if x[0] is not None]), expected(t, items)[1]) for i, t in rows)
    for size in (1 << 20, 40):  # one pass, several passes
        docs = documents(rows).withColumnRenamed("lang", "benchmark_hits")
        got = find_benchmark_text(docs, table, pass_bytes=size).collect()
        assert sorted((r.doc_id, r.benchmark_hits.n_words, r.benchmark_hits.n_hit, r.benchmark_hits["items"]) for r in got) == sorted((w[0], w[1], w[4], w[3]) for w in want)
        text = {r.text: r.benchmark_hits for r in got}
        for body, hits in text.items():
            assert sum(len(WORD.findall(body[s.start : s.end])) for s in hits.spans) == hits.n_hit


def test_few_texts_against_a_larger_vocabulary(spark, documents):
    rng = random.Random(6)
    items = [(i, " ".join(f"w{rng.randrange(4000)}" for _ in range(40))) for i in range(120)]
    rows = [(i, f"unseen {' '.join(items[i * 7][1].split()[5:25])} unseen") for i in range(12)]
    got = find_benchmark_text(documents(rows, 1), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.benchmark_hits.n_words, r.benchmark_hits.n_hit, r.benchmark_hits["items"]) for r in got) == [(i, *expected(t, items)) for i, t in rows]


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_text(documents([]), items).count() == 0
    assert find_benchmark_text(documents([(1, "some words")]), items).first().benchmark_hits.n_hit == 0
