import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from bandwatch.llm.fingerprints import REACH, _rank, _variates, document_fingerprints, likeness, signatures, with_successor


def terms(text):
    words = (text or "").split()
    return Counter(tuple(words[i : i + 3]) for i in range(len(words)))


def jaccard(a, b):
    a, b = terms(a), terms(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_equal_samples_estimate_the_weighted_similarity(spark):
    rng = random.Random(1)
    pairs = []
    for i in range(150):
        a = [rng.choice("abcdefghijklmnop") for _ in range(300)]
        b = [w if rng.random() > i / 900 else "z" for w in a] + rng.choices("qrst", k=i)
        pairs.append((i, " ".join(a * (1 + i % 3)), " ".join(b)))
    table = spark.createDataFrame(pairs, "id int, a string, b string").repartition("id")
    sign = lambda c: signatures(table, ["id"], {c: f"s{c}"})
    got = {r.id: r.near for r in sign("a").join(sign("b"), "id").select("id", likeness(F.col("sa"), F.col("sb")).alias("near")).collect()}
    errors = [got[i] - jaccard(a, b) for i, a, b in pairs]
    assert abs(sum(errors) / len(errors)) < 0.03
    assert max(map(abs, errors)) < 0.3


def test_terms_count_by_their_weight(spark):
    own = lambda side, i: " ".join(f"{side}{i}x{k}" for k in range(80))
    pairs = [(i, f"w{i} " * 1000 + own("a", i), f"w{i} " * 1000 + own("b", i)) for i in range(40)]
    table = spark.createDataFrame(pairs, "id int, a string, b string")
    sign = lambda c: signatures(table, ["id"], {c: f"s{c}"})
    near = [r.near for r in sign("a").join(sign("b"), "id").select(likeness(F.col("sa"), F.col("sb")).alias("near")).collect()]
    assert len(near) == 40 and abs(sum(near) / 40 - jaccard(*pairs[0][1:])) < 0.03


def test_few_ranks_are_worked_out(spark):
    terms = spark.range(20000).select(F.xxhash64("id").alias("_seed"), F.lit(0.0).alias("_log_weight"), F.lit(1.0).alias("_single"), F.lit(REACH / 1000).alias("_reach"))
    assert 0 < terms.select("*", *_variates(0)).select(_rank(0)).where("_rank_0 is not null").count() < 2000


def test_ranks_left_out_change_no_signature(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=5 * i) + ["x"] * (i % 4 * 50)), " ".join(rng.choices("abcdefgh", k=300))) for i in range(60)]
    table = spark.createDataFrame(rows, "id int, a string, b string")
    sign = lambda: {r.id: (r.sa, r.sb) for r in signatures(table, ["id"], {"a": "sa", "b": "sb"}).collect()}
    got = sign()
    monkeypatch.setattr("bandwatch.llm.fingerprints.REACH", 1e12)
    assert len(got) == 60 and got == sign()


def test_documents_and_their_edited_texts(spark, documents, scratch):
    rng = random.Random(2)
    rows = [(i * 37 % 1000, " ".join(rng.choices(["aé", "b", "cc", "ddd"], k=rng.randint(0, 40)))) for i in range(300)]
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, "one"), (5004, "one")]
    documents(rows, 3).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in document_fingerprints(spark, scratch).collect()}
    assert len(got) == len(rows)
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    for (i, text), (j, after) in zip(order, order[1:] + order[:1]):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if terms(text) == terms(after):
            assert got[i].fingerprint == got[j].fingerprint and got[i].near_next == 1
        if terms(edited) == terms(text):
            assert got[i].near_edited == 1 and got[i].edited_fingerprint == got[i].fingerprint
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1


def test_successors_over_many_ranges_and_odd_ids(documents, monkeypatch):
    monkeypatch.setattr("bandwatch.llm.fingerprints.RANGE_BYTES", 64)
    rows = [(i, f"text {i}") for i in range(0, 900, 3)] + [(600, "text 600 again")] * 2 + [(None, "no id")]
    got = with_successor(documents(rows)).where("copy = 0").collect()
    assert len({r.part for r in got}) > 5
    after = {(r.doc_id, r.text): r.next_text for r in got}
    assert after[None, "no id"] == "text 897" and after[0, "text 0"] == "no id" and after[897, "text 897"] == "text 894"
    assert sorted(r.next_text for r in got) == sorted(t for _, t in rows)
    assert with_successor(documents([])).count() == 0
