"""Benchmark decontamination with an FM-index per shard of training text.

Every task indexes its texts shard by shard: the runs of words that benchmark
items know are sorted by suffix, their Burrows-Wheeler transform goes into a
wavelet matrix, and all benchmark phrases are searched backwards at once.
Occurrences are located through sampled suffix positions and merged into spans
to remove. Documents are never shuffled. Benchmark phrases travel to the tasks
in passes of bounded size.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.llm.tables import add_column, read_table, whole_texts
from bandwatch.llm.words import PUNCTUATION, Words, split_words

WINDOW = 13
SHARD_WORDS = 1 << 20
#: Longer runs are cut with an overlap, which bounds the depth of the suffix sort.
RUN_WORDS = 500
SAMPLE_EVERY = 8
PASS_BYTES = 64 << 20

HITS = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: int, end: int>>>"


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions sorted by the symbols that follow, up to the next 0.

    A 0 ends a run; equal suffixes keep their order in the text. Ranks double
    their depth in each round, as in prefix doubling. They are dense from the
    start, since two ranks and a place share one 64-bit key.
    """
    n = len(symbols)
    bits = np.uint64(max(1, n.bit_length()))
    stop = np.flatnonzero(symbols == 0)
    left = stop[np.searchsorted(stop, np.arange(n))] - np.arange(n)
    rank, place = np.unique(symbols, return_inverse=True)[1].astype(np.uint64), np.arange(n, dtype=np.uint64)
    depth = 1
    while True:
        after = np.zeros(n, np.uint64)
        more = np.flatnonzero(left >= depth)
        after[more] = rank[more + depth]
        key = np.sort((((rank << bits) | after) << bits) | place)
        order = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        key >>= bits
        new = np.empty(n, np.uint64)
        new[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])]).astype(np.uint64)
        new[symbols == 0] = 0
        depth *= 2
        if depth > left.max() or int(new.max()) + len(stop) >= n:
            return order
        rank = new


class FmIndex:
    """Backward search over symbols from 1, in runs that each end with a 0."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        before = np.roll(symbols, 1)
        self.last = before[order]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(symbols))]).astype(np.int64)
        self.levels = []
        rest = self.last
        for shift in reversed(range(max(1, int(symbols.max()).bit_length()))):
            bit = (rest >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bit)]).astype(np.int64)
            self.levels.append((shift, len(rest) - int(ones[-1]), ones))
            rest = np.concatenate([rest[bit == 0], rest[bit == 1]])
        sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.sampled, self.sample_rank, self.samples = sampled, np.cumsum(sampled) - 1, order[sampled]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its row of the transform."""
        start = np.zeros_like(row)
        for shift, zeros, ones in self.levels:
            up = ((symbol >> shift) & 1).astype(bool)
            start = np.where(up, zeros + ones[start], start - ones[start])
            row = np.where(up, zeros + ones[row], row - ones[row])
        return row - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of rows whose suffixes begin with each phrase (rows of 0-padded symbols)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        known = (phrases < len(self.below) - 1).all(axis=1)
        high[~known] = 0
        for step in range(phrases.shape[1]):
            on = np.flatnonzero((lengths > step) & (low < high))
            if not len(on):
                break
            symbol = phrases[on, lengths[on] - 1 - step]
            low[on], high[on] = (self.below[symbol] + self.rank(symbol, x[on]) for x in (low, high))
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: step back to the next sampled one."""
        rows, steps, out = rows.copy(), 0, np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            done = self.sampled[rows[open_]]
            out[open_[done]] = self.samples[self.sample_rank[rows[open_[done]]]] + steps
            open_ = open_[~done]
            symbol = self.last[rows[open_]]
            rows[open_] = self.below[symbol] + self.rank(symbol, rows[open_])
            steps += 1
        return out


class Phrases:
    """Distinct windows of benchmark items as rows of symbols."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        words = split_words(whole_texts(pa.array([text for _, text in items], pa.string())), PUNCTUATION, fold=True)
        self.vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
        owners: dict[bytes, set[str]] = defaultdict(set)
        symbols = (symbols + 1).astype(np.int64)
        for (item, _), low, high in zip(items, words.first, words.first[1:]):
            for at in range(low, max(low + 1, high - window + 1)) if high > low else ():
                owners[symbols[at : min(at + window, high)].tobytes()].add(item)
        self.items = [sorted(x for x in owner if x is not None) for owner in owners.values()]
        self.lengths = np.array([len(x) // 8 for x in owners], np.int64)
        self.rows = np.zeros((len(owners), window), np.int64)
        for row, key in zip(self.rows, owners):
            row[: len(key) // 8] = np.frombuffer(key, np.int64)

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Word positions and phrase numbers of all occurrences in the texts."""
        found = [np.zeros((2, 0), np.int64)]
        if len(self.rows) and len(words.hashes):
            at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
            symbols = np.where(self.vocabulary[at] == words.hashes, at + 1, 0)
            for shard, origin in self._shards(symbols, words):
                index = FmIndex(shard)
                low, high = index.search(self.rows, self.lengths)
                phrase = np.repeat(np.arange(len(low)), high - low)
                rows = np.arange(len(phrase)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
                found.append(np.stack([origin[index.locate(rows)], phrase]))
        at, phrase = np.concatenate(found, axis=1)
        return at, phrase

    def _shards(self, symbols: np.ndarray, words: Words):
        """Runs of known words that can hold a phrase, each with a closing 0,
        in shards of bounded length; with the word position of every symbol."""
        least, overlap = int(self.lengths.min()), self.rows.shape[1] - 1
        known = np.concatenate([[False], symbols > 0, [False]])
        new = np.zeros(len(symbols) + 1, bool)
        new[words.first] = True
        start = np.flatnonzero(known[1:-1] & (~known[:-2] | new[:-1]))
        end = np.flatnonzero(known[1:-1] & (~known[2:] | new[1:])) + 1
        places, size = [], 0
        for low, high in zip(start[end - start >= least].tolist(), end[end - start >= least].tolist()):
            for cut in range(low, max(low + 1, high - overlap), RUN_WORDS - overlap):
                places.append(np.append(np.arange(cut, min(high, cut + RUN_WORDS)), -1))
                size += len(places[-1])
                if size >= SHARD_WORDS:
                    yield self._shard(symbols, places)
                    places, size = [], 0
        if places:
            yield self._shard(symbols, places)

    @staticmethod
    def _shard(symbols: np.ndarray, places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        origin = np.concatenate(places)
        return np.where(origin >= 0, symbols[origin], 0), origin


def _character_spans(text: str, data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Byte spans as code point spans."""
    if len(text) == len(data):
        return list(zip(starts.tolist(), ends.tolist()))
    points = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    return [(int(points[s]) - 1, int(points[e - 1])) for s, e in zip(starts, ends)]


def find_benchmark_text(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, into: str = "benchmark_hits", pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """``docs`` with a struct column ``into``: number of words, words inside an
    occurrence of a benchmark phrase, the items found and the spans to remove
    (code points, end exclusive).

    Words are runs of digits, letters and non-ASCII characters, A-Z read as
    a-z. A phrase is ``window`` consecutive words of an item; a shorter item is
    one phrase. Null or wordless texts and items have no phrases and no hits.
    Items with equal ids count once; an item without id still marks words.
    Items are searched in as many passes as ``pass_bytes`` of item text need.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("item"), F.coalesce(item_text, F.lit("")).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = total // pass_bytes + 1
    turn = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    for number in range(passes):
        phrases = spark.sparkContext.broadcast(Phrases([tuple(r) for r in items.where(turn == number).distinct().toLocalIterator()], window))

        def start(phrases=phrases, later=number > 0):
            return lambda batch: _hits(batch, text, into if later else None, phrases.value)

        docs = add_column(docs, into, HITS, start, text) if number == 0 else _next_pass(docs, into, start, text)
    return docs


def _next_pass(docs: DataFrame, into: str, start, text: str) -> DataFrame:
    """A further pass reads the hits so far from the column it then replaces."""
    merged = add_column(docs, into + "_merged", HITS, start, text)
    return merged.drop(into).withColumnRenamed(into + "_merged", into)


def _hits(batch: pa.RecordBatch, text: str, earlier: str | None, phrases: Phrases) -> list[dict]:
    texts = whole_texts(batch.column(text))
    words = split_words(texts, PUNCTUATION, fold=True)
    at, phrase = phrases.occurrences(words)
    at, phrase = at[order := np.argsort(at, kind="stable")], phrase[order]
    bounds = np.searchsorted(at, words.first)
    before = batch.column(earlier).to_pylist() if earlier else [None] * len(texts)
    out = [{"n_words": n, "n_hit": 0, "items": [], "spans": []} if old is None else old for n, old in zip(words.counts.tolist(), before)]
    for doc in np.flatnonzero(np.diff(bounds)).tolist():
        mine = slice(bounds[doc], bounds[doc + 1])
        low, high, base = words.first[doc], words.first[doc + 1], words.offsets[doc]
        change = np.zeros(high - low + 1, np.int64)
        np.add.at(change, at[mine] - low, 1)
        np.add.at(change, at[mine] - low + phrases.lengths[phrase[mine]], -1)
        hit = np.cumsum(change)[:-1] > 0
        body = texts[doc].as_py()
        raw = body.encode()
        start, end = words.start[low:high] - base, words.end[low:high] - base
        if out[doc]["spans"]:
            spans = _character_spans(body, raw, start, end)
            old = np.array([(s["start"], s["end"]) for s in out[doc]["spans"]])
            place = np.searchsorted(old[:, 0], [s for s, _ in spans], "right") - 1
            hit |= (place >= 0) & (np.array([e for _, e in spans]) <= old[place, 1])
        edge = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
        spans = _character_spans(body, raw, start[edge[::2]], end[edge[1::2] - 1])
        items = {x for p in np.unique(phrase[mine]).tolist() for x in phrases.items[p]} | set(out[doc]["items"])
        out[doc] = {"n_words": int(high - low), "n_hit": int(hit.sum()), "items": sorted(items), "spans": [{"start": s, "end": e} for s, e in spans]}
    return out


def contaminated(hits: str = "benchmark_hits"):
    """At least one word in twenty lies in benchmark text."""
    return (F.col(f"{hits}.n_hit") > 0) & (20 * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document: words hit, items found, verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, folder, "benchmark"))
    hits = F.col("benchmark_hits")
    return found.select(
        "doc_id", hits.n_words.alias("n_words"), hits.n_hit.alias("n_hit"), F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), hits.spans.alias("spans"),
    )
