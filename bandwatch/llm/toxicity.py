"""Score texts for toxicity with a subsequence string kernel.

Two words are alike as far as they share letter triples, in order and with
gaps; longer gaps count less. So an insult is recognised with other endings,
inserted characters, dots or spaces between its letters. A support vector
machine over Nystroem landmark words learns from labelled texts which words
make a text toxic: in each round, the most toxic word of every toxic text
stands for it against all words of clean texts.

The kernel's features are triples over a small alphabet. The trained machine
therefore folds into one weight per triple, and a text is scored at the cost
of a few table lookups per letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.llm.tables import add_column, read_table, whole_texts
from bandwatch.llm.words import WHITESPACE, split_words

#: Labelled texts used for training, at most so many of each label.
SAMPLE_TEXTS = 3000
LANDMARKS = 400
REJECT_FROM = 0.7
#: Text scored at once: a task needs some 60 times as much memory.
SLICE_BYTES = 1 << 20

_DECAY = 0.7
_STEPS = [(1, 1), (1, 2), (2, 1), (1, 3), (3, 1), (2, 2)]
_NEGATIVES = 20000
_BLOCK = 2048
_SIZE = 32


def _alphabet() -> np.ndarray:
    """Bytes to letters from 1; 0 is skipped. Digits stand for the letters
    they resemble, and bytes of other scripts share the last few letters."""
    codes = np.zeros(256, np.int32)
    for i in range(26):
        codes[ord("a") + i] = codes[ord("A") + i] = i + 1
    for digit, letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}.items():
        codes[ord(digit)] = codes[ord(letter)]
    codes[0x80:0xC0] = 27 + np.arange(64) % 5
    return codes


_CODES = _alphabet()


@dataclass
class Letters:
    """Letters of all units; unit ``u`` is ``codes[first[u]:first[u + 1]]``
    and text ``d`` has the units ``units[d]`` to ``units[d + 1]``."""

    codes: np.ndarray
    first: np.ndarray
    units: np.ndarray


def letters(texts: pa.Array) -> Letters:
    """Units are words; single characters in a row, as in spaced-out words,
    are one unit."""
    words = split_words(texts, WHITESPACE, hashed=False)
    codes = _CODES[words.data]
    kept = np.concatenate([[0], np.cumsum(codes > 0)])
    single = words.end - words.start == 1
    begins = np.ones(len(single), bool)
    begins[1:] = ~(single[1:] & single[:-1])
    begins[words.first[:-1][words.counts > 0]] = True
    counts = np.concatenate([[0], np.cumsum(begins)])
    return Letters(codes[codes > 0], np.append(kept[words.start[begins]], kept[-1]), counts[words.first])


def _triples(x: Letters):
    """Position of the first letter, triple and weight, for each gap pattern."""
    end = np.repeat(x.first[1:], np.diff(x.first))
    for a, b in _STEPS:
        at = np.flatnonzero(np.arange(len(x.codes)) + a + b < end)
        yield at, (x.codes[at] * _SIZE + x.codes[at + a]) * _SIZE + x.codes[at + a + b], np.float32(_DECAY ** (a + b - 2))


def _per_unit(x: Letters, values: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[x.first[1:]] - sums[x.first[:-1]]


def unit_scores(x: Letters, table: np.ndarray, bias: float) -> np.ndarray:
    """The machine's output for every unit; units without a triple get the bias."""
    values, norm = np.zeros(len(x.codes)), np.zeros(len(x.codes))
    for at, triple, weight in _triples(x):
        values[at] += weight * table[triple]
        norm[at] += weight * weight
    return _per_unit(x, values) / np.sqrt(np.maximum(_per_unit(x, norm), 1e-9)) + bias


def _features(keys: list[bytes]) -> np.ndarray:
    """Kernel features of a few words, one row each."""
    x = _joined(keys)
    unit = np.repeat(np.arange(len(keys)), np.diff(x.first))
    out, norm = np.zeros((len(keys), _SIZE**3), np.float32), np.zeros(len(x.codes))
    for at, triple, weight in _triples(x):
        np.add.at(out, (unit[at], triple), weight)
        norm[at] += weight * weight
    out /= np.sqrt(np.maximum(_per_unit(x, norm), 1e-9))[:, None].astype(np.float32)
    return out


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps on its margin set."""
    w, before = np.zeros(x.shape[1]), None
    for _ in range(30):
        inside = y * (x @ w) < 1
        if before is not None and (inside == before).all():
            break
        square, target, rows = ridge * np.eye(x.shape[1]), np.zeros(x.shape[1]), np.flatnonzero(inside)
        for low in range(0, len(rows), _BLOCK):
            at = rows[low : low + _BLOCK]
            own = x[at] * cost[at, None]
            square, target = square + own.T @ x[at], target + own.T @ y[at]
        w, before = np.linalg.solve(square, target), inside
    return w


@dataclass
class Model:
    table: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the toxic label, from each text's most toxic unit."""
        x = letters(texts)
        return 1 / (1 + np.exp(-np.clip(self.slope * text_maximum(x, unit_scores(x, self.table, self.bias)) + self.offset, -30, 30)))


def text_maximum(x: Letters, scores: np.ndarray) -> np.ndarray:
    """The highest unit score of each text; -1 for a text without units."""
    out = np.full(len(x.units) - 1, -1.0)
    some = np.flatnonzero(np.diff(x.units))
    if len(some):
        out[some] = np.maximum(np.maximum.reduceat(scores, x.units[some]), -1.0)
    return out


def train(texts: list[str], toxic: list[int], shares: tuple[float, float], landmarks: int = LANDMARKS) -> Model:
    """Fit the machine. ``shares``: rows that a clean and a toxic text of the
    sample stand for. Without both labels every text scores 0."""
    y = np.array(toxic, bool)
    if not y.any() or y.all() or not any(t.strip() for t in texts):
        return Model(np.zeros(_SIZE**3), -1.0, 0.0, -30.0)
    keys, owner, word = _bags(texts)
    x, begins = _joined(keys), np.searchsorted(owner, np.arange(len(texts)))
    filled = np.flatnonzero(np.diff(np.append(begins, len(owner))))
    bad, good = (np.bincount(word[y[owner] == side], minlength=len(keys)) for side in (True, False))
    odds = np.log((bad + 0.1) / (y.sum() + 1)) - np.log((good + 0.5) / ((~y).sum() + 1))
    odds[[len(k) < 3 for k in keys]] = -9
    order = np.argsort(-(odds * np.sqrt(bad)), kind="stable")
    rng = np.random.default_rng(11)
    common = np.argsort(-good, kind="stable")
    clean = np.flatnonzero(good > 0)
    base = _features([keys[i] for i in dict.fromkeys([*order[: landmarks * 3 // 4].tolist(), *common[: landmarks // 4].tolist()])])
    values, vectors = np.linalg.eigh((base @ base.T).astype(np.float64))
    keep = values > 1e-4
    project = vectors[:, keep] / np.sqrt(values[keep])
    width = int(keep.sum())

    def mapped(ids: np.ndarray) -> np.ndarray:
        out = np.ones((len(ids), width + 1))  # the last column is the bias
        for low in range(0, len(ids), 200):
            out[low : low + 200, :width] = (_features([keys[i] for i in ids[low : low + 200]]) @ base.T) @ project
        return out

    negatives = rng.choice(clean, min(len(clean), _NEGATIVES), replace=False)
    best = _best(odds, owner, word)
    positives, weights = np.unique(best[y[filled]], return_counts=True)
    table, bias = np.zeros(_SIZE**3), 0.0
    for _ in range(3):
        features = mapped(np.concatenate([positives, negatives]))
        sides = np.concatenate([np.ones(len(positives)), -np.ones(len(negatives))])
        cost = np.concatenate([weights * 1.0, np.full(len(negatives), 0.5)])
        w = _fit_svm(features, sides, cost)
        del features
        per_landmark, bias = project @ w[:-1], float(w[-1])
        table = np.concatenate([per_landmark @ base[:, low : low + _BLOCK] for low in range(0, _SIZE**3, _BLOCK)])
        best = _best(unit_scores(x, table, bias), owner, word)
        positives, weights = np.unique(best[y[filled]], return_counts=True)
        hard = np.unique(best[~y[filled]])
        positives, weights = positives[(inside := good[positives] <= bad[positives])], weights[inside]
        negatives = np.union1d(negatives, hard)
    top = np.full(len(texts), -1.0)
    scores = unit_scores(x, table, bias)
    top[filled] = np.maximum(scores[_best(scores, owner, word)], -1.0)
    fit = np.stack([top, np.ones(len(top))], axis=1)
    slope, offset = _fit_logistic(fit, y, np.where(y, shares[1], shares[0]))
    return Model(table.astype(np.float32), bias, slope, offset)


def _bags(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct units of all texts, and the (text, unit) pairs by text."""
    seen: dict[bytes, int] = {}
    owners, words = [], []
    for number, text in enumerate(texts):
        x = letters(whole_texts(pa.array([text], pa.string())))
        raw, cuts = x.codes.astype(np.uint8).tobytes(), x.first.tolist()
        own = {seen.setdefault(raw[a:b], len(seen)) for a, b in zip(cuts, cuts[1:])}
        owners.append(np.full(len(own), number, np.int32))
        words.append(np.fromiter(own, np.int32, len(own)))
    return list(seen), np.concatenate(owners), np.concatenate(words)


def _joined(keys: list[bytes]) -> Letters:
    return Letters(np.frombuffer(b"".join(keys), np.uint8).astype(np.int32), np.cumsum([0, *map(len, keys)]), np.array([0]))


def _best(scores: np.ndarray, owner: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The highest scored unit of each text that has units."""
    order = np.lexsort((scores[word], owner))
    return word[order[np.append(np.flatnonzero(np.diff(owner)), len(owner) - 1)]]


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    w = np.zeros(x.shape[1])
    weight = weight / weight.sum() * len(y)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ ((p - y) * weight) + 1e-2 * w
        w -= np.linalg.solve((x * (p * (1 - p) * weight)[:, None]).T @ x + 1e-2 * np.eye(len(w)), slope)
    return float(w[0]), float(w[1])


def train_on_labels(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE_TEXTS) -> Model:
    """Train on at most ``sample`` texts of each toxic label among the labels
    where ``usable``; the choice follows a hash of the id. One task trains, so
    that the driver sees neither texts nor features."""
    rows = labels.where(usable & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    counts = {r.toxic: r["count"] for r in rows.where(F.col("toxic").isin(0, 1)).groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    picked = [rows.where(F.col("toxic") == side).orderBy(order, "doc_id").limit(sample) for side in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]).dropDuplicates(["doc_id"]))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id", "text").select("text", "toxic").limit(2 * sample)
    shares = tuple(counts.get(side, 0) / max(1, min(sample, counts.get(side, 0))) for side in (0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += (t or "" for t in batch.column("text").to_pylist())
            toxic += batch.column("toxic").to_pylist()
        model = train(texts, toxic, shares)
        yield pa.RecordBatch.from_pylist([{"weights": model.table.astype(np.float32).tobytes(), "bias": model.bias, "slope": model.slope, "shift": model.offset}])

    trained = texts.coalesce(1).mapInArrow(run, "weights binary, bias double, slope double, shift double").collect()
    return Model(np.frombuffer(trained[0].weights, np.float32), *trained[0][1:]) if trained else train([], [], shares)


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that a text is toxic in column ``into``,
    from the whole text alone. Null and wordless texts get a low, equal score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_column(docs, into, "double", lambda: lambda batch: pa.array(shared.value.scores(whole_texts(batch.column(text)))), text, SLICE_BYTES)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in three is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the documents kept from training marked."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_on_labels(docs, read_table(spark, folder, "labels"), ~held_out())
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= REJECT_FROM).cast("int").alias("predicted"))
