import math
import random
from collections import Counter, defaultdict
from zlib import crc32

from bandwatch.llm.language_model import held_out, score_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def followers(texts):
    out = defaultdict(Counter)
    for text in texts:
        data = b"\xff" * 4 + text.encode() + b"\xff"
        for i in range(4, len(data)):
            for order in range(5):
                out[data[i - order : i]][data[i]] += 1
    return out


def log10(text, seen):
    data, total = b"\xff" * 4 + text.encode() + b"\xff", 0.0
    for i in range(4, len(data)):
        ruled_out = set()
        for order in range(4, -1, -1):
            counts = {s: n for s, n in seen.get(data[i - order : i], {}).items() if s not in ruled_out}
            if not counts:
                continue
            space = sum(counts.values()) + len(counts)
            if data[i] in counts:
                total += math.log10(counts[data[i]] / space)
                break
            total += math.log10(len(counts) / space)
            ruled_out |= set(counts)
        else:
            total -= math.log10(256 - len(ruled_out))
    return total


def test_scores_equal_brute_force(documents):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["the", "The", "cat", "é", "sat\n", "on", "mats"], k=rng.randint(0, 30)))) for i in range(120)]
    rows += [(500, None), (501, ""), (None, "no id"), (3, "repeated id"), (510, "ünseen Ω bytes \x00"), (511, "x" * 3000)]
    kept_out = lambda i: i is not None and crc32(str(i).encode()) % 10 == 0
    train = [t or "" for i, t in rows if not kept_out(i)]
    seen, words = followers(train), Counter(w for t in train for w in [*t.translate(LOWER).split(), "\0end"])
    n, kinds = sum(words.values()), len(words)
    want = {}
    for i, t in rows:
        tokens = [*(t or "").translate(LOWER).split(), "\0end"]
        base = sum(math.log10((words[w] + 0.1) / (n + 0.1 * (kinds + 1))) for w in tokens)
        want.setdefault(str(i), []).append((kept_out(i), len(tokens), sum(words[w] > 0 for w in tokens), n, base, log10(t or "", seen)))
    for size in (1 << 20, 500):
        got = score_texts(documents(rows, 3).withColumnRenamed("lang", "score"), held_out(), block_bytes=size).collect()
        assert len(got) == len(rows)
        for r in got:
            assert any(w[:4] == tuple(r)[1:5] and abs(w[4] - r.base_score) < 1e-6 and abs(w[5] - r.score) < 1e-6 for w in want[str(r.doc_id)])


def test_no_documents(documents):
    assert score_texts(documents([]), held_out()).count() == 0
