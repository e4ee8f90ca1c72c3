import random

from bandwatch.llm.substrings import remove_repeated_passages


def expected(rows):
    first = {}
    split = [(i if i is not None else 1 << 63, (t or "").split()) for i, t in rows]
    for doc, words in split:
        for i in range(len(words) - 12):
            key = tuple(words[i : i + 13])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for (i, _), (doc, words) in zip(rows, split):
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < doc for j in range(i, i + 13)}
        out.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out, key=str)


def test_kept_words_equal_brute_force(documents):
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choices(["a", "bé", "c\n", "dd", "e\t", "F"], k=n))
    passages = [prose(n) for n in (12, 13, 14, 20, 60)]
    rows = []
    for i in range(150):
        parts = [prose(rng.randint(0, 30)), rng.choice(passages), prose(rng.randint(0, 30)), rng.choice(passages)]
        rows.append((i * 31 % 150, " ".join(parts)))
    rows += [(7, passages[4]), (7, passages[4]), (None, passages[3]), (200, None), (201, ""), (202, "x " * 5000), (203, "x " * 40)]
    for size in (1 << 20, 2000):
        got = remove_repeated_passages(documents(rows, 3).withColumnRenamed("lang", "row"), block_bytes=size).collect()
        assert sorted(map(tuple, got), key=str) == expected(rows)


def test_copies_are_found_whatever_their_ids(documents):
    rows = [(i + far, " ".join(f"w{i}x{k}" for k in range(20))) for i in range(40) for far in (0, 987, 4181)]
    got = remove_repeated_passages(documents(rows + [(9000, rows[0][1])], 3)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == sorted([(i, 0 if i < 40 else 20) for i, _ in rows] + [(9000, 20)])
    pairs = [r for r in rows if not 987 <= r[0] < 1100]
    assert sorted(map(tuple, remove_repeated_passages(documents(pairs)).collect()), key=str) == expected(pairs)


def test_no_documents(documents):
    assert remove_repeated_passages(documents([])).count() == 0
