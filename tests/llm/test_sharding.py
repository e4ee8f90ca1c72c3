import random
from collections import defaultdict

from bandwatch.llm.sharding import assign_shards


def shards_of(docs, limit):
    rows = assign_shards(docs, limit=limit).select("doc_id", "text", "shard").collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(len((r.text or "").encode()))
    return rows, shards


def test_only_full_buckets_split(documents):
    rng = random.Random(1)
    rows = [(i, "é" * rng.randint(0, 60)) for i in range(500)] + [(900, None), (None, "no id"), (901, "z" * 5000)]
    got, shards = shards_of(documents(rows).withColumnRenamed("lang", "bytes"), 1000)
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted((i or 0, t or "") for i, t in rows)
    assert all(sum(sizes) <= 1000 or len([s for s in sizes if s]) == 1 for sizes in shards.values())
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name in names:  # the bucket that a shard was split from was too large
        inside = [s for other, sizes in shards.items() if other.startswith(name[:-1]) for s in sizes]
        assert sum(inside) > 1000


def test_repeated_rows_overflow_into_parts(documents):
    rows = [(7, "x" * 100)] * 50 + [(i, "y" * 90) for i in range(20)]
    got, shards = shards_of(documents(rows), 450)
    assert len(got) == 70
    assert max(sum(sizes) for sizes in shards.values()) <= 450


def test_small_inputs_are_one_shard(documents):
    assert assign_shards(documents([])).count() == 0
    assert {r.shard for r in assign_shards(documents([(1, "a"), (2, None)])).collect()} == {"all"}
