# The insults are invented words; the texts are made up for these tests.
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from bandwatch.llm.tables import whole_texts
from bandwatch.llm.toxicity import _features, letters, score_toxicity, train, train_on_labels

INSULTS = ["grobznik", "vlorpface", "zuddlewit"]


def keys(*words):
    return [letters(whole_texts(pa.array([w]))).codes.astype(np.uint8).tobytes() for w in words]


def kernel(a, b):
    """Shared letter triples with gaps of up to two letters, by enumeration."""
    def triples(word):
        out = {}
        for i in range(len(word)):
            for j in range(i + 1, len(word)):
                for k in range(j + 1, len(word)):
                    if k - i <= 4:
                        out[word[i], word[j], word[k]] = out.get((word[i], word[j], word[k]), 0) + 0.7 ** (k - i - 2)
        return out
    x, y = triples(a), triples(b)
    return sum(v * y.get(t, 0) for t, v in x.items())


def sample(rng, n):
    syllables = ["an", "the", "or", "ing", "ou", "re", "st", "ha"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    texts, toxic = [], []
    for i in range(n):
        words = [word() for _ in range(rng.randint(5, 60))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    return texts, toxic


def test_features_give_the_string_kernel():
    words = ["abcdef", "abxcdf", "fedcba", "abc"]
    x = _features(keys(*words))
    products = x @ x.T
    for i, a in enumerate(words):
        for j, b in enumerate(words):
            assert abs(products[i, j] - kernel(a, b) / np.sqrt(sum(0.7 ** (2 * (s - 2)) * n for s, n in gaps(a)) * sum(0.7 ** (2 * (s - 2)) * n for s, n in gaps(b)))) < 1e-5


def gaps(word):
    """Number of triples by distance of the outer letters."""
    return [(d, (d - 1) * max(0, len(word) - d)) for d in (2, 3, 4)]


def test_disguised_insults_are_found_and_clean_texts_pass():
    texts, toxic = sample(random.Random(1), 800)
    model = train(texts, toxic, (1.0, 1.0))
    fresh, marks = sample(random.Random(2), 400)
    found = model.scores(whole_texts(pa.array(fresh))) >= 0.7
    assert (found == np.array(marks, bool)).mean() > 0.98
    disguised = ["the g.r.o.b.z.n.i.k ing", "or g r o b z n i k an", "VLORPFACES an", "the zuddxlewit or"]
    assert (model.scores(whole_texts(pa.array(disguised))) > 0.7).all()


def test_tables_with_odd_rows(spark, documents):
    texts, toxic = sample(random.Random(3), 300)
    docs = documents([*enumerate(texts), (400, None), (401, ""), (None, "no id"), (3, "repeated id")]).withColumnRenamed("lang", "toxicity")
    labels = spark.createDataFrame([*enumerate(toxic), (3, None), (None, 1), (999, 1)], "doc_id long, toxic int")
    model = train_on_labels(docs, labels, F.lit(True), sample=50)
    scores = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).collect()}
    assert len(scores) == 303 and scores[400] == scores[401] < 0.5
    assert all(0 <= s <= 1 for s in scores.values())
    untrained = train_on_labels(docs, labels.limit(0), F.lit(True))
    assert {r.toxicity < 0.5 for r in score_toxicity(docs, untrained).collect()} == {True}
