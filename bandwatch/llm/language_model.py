"""Score texts with a language model: prediction by partial matching of bytes.

The model is a trie of byte contexts with the counts of what followed them in
the training texts. A byte is predicted in its longest known context. If it
never followed there, the model pays for an escape and tries the next shorter
context, without the bytes that the longer one has ruled out. A unigram score
of whole words stands beside it for comparison.

The trie is never in one place. Its contexts are dealt out by their last two
bytes, so each task holds a part of it that is complete but for the two
shortest contexts. Those have at most 65,536 counts, which every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.llm.tables import read_table, text_slices, whole_texts
from bandwatch.llm.words import mix, split_words

ORDER = 4
BLOCK_BYTES = 8 << 20
SLICE_BYTES = 1 << 20

#: A byte that UTF-8 never uses stands before and after each text.
_EDGE = 0xFF
_END = np.uint64(1)
_WORD = np.dtype([("hash", "u8"), ("n", "i8")])
_RUN = np.dtype([("run", "u8"), ("n", "u4")])
_SCORED = np.dtype([("run", "u8"), ("log10", "f8")])


def byte_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and end of text with the ``ORDER`` bytes before it, as one
    number; and where each text begins among them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    padded = np.full(len(data) + (ORDER + 1) * len(texts), _EDGE, np.uint8)
    padded[np.arange(len(data)) + (ORDER + 1) * text + ORDER] = data
    runs = np.zeros(len(padded) - ORDER, np.uint64)
    for i in range(ORDER + 1):
        runs = (runs << np.uint64(8)) | padded[i : len(runs) + i]
    first = offsets + np.arange(len(texts) + 1)
    keep = np.ones(len(runs), bool)
    for i in range(ORDER):  # runs that would end in the padding of the next text
        keep[(first[1:-1] + ORDER * np.arange(len(texts) - 1)) + i] = False
    return runs[keep], first


class Trie:
    """Context counts of every order: those of up to one byte from the corpus
    counts of byte ``pairs``, the others from the counts of the longest runs."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray):
        self.levels = []
        for order in range(ORDER + 1):
            source, weights = (runs, counts) if order > 1 else (pairs, pair_counts)
            keys, inverse = np.unique(source & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
            n = np.bincount(inverse, weights, len(keys))
            contexts, owner = np.unique(keys >> np.uint64(8), return_inverse=True)
            level = {"keys": keys, "n": n, "contexts": contexts, "total": np.bincount(owner, n, len(contexts)), "kinds": np.bincount(owner, minlength=len(contexts)).astype(float)}
            if order:  # what the next shorter context counts for bytes already ruled out here
                below = self.levels[-1]
                seen = below["n"][np.searchsorted(below["keys"], keys & np.uint64((1 << 8 * order) - 1))]
                level["ruled_out"] = np.bincount(owner, seen, len(contexts))
            self.levels.append(level)

    def log10(self, runs: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each run after the others."""
        out, open_ = np.zeros(len(runs)), np.ones(len(runs), bool)
        less, fewer = np.zeros(len(runs)), np.zeros(len(runs))
        for order in reversed(range(ORDER + 1)):
            level = self.levels[order]
            if not len(level["keys"]):
                continue
            key = runs & np.uint64((1 << 8 * (order + 1)) - 1)
            at = np.minimum(np.searchsorted(level["contexts"], key >> np.uint64(8)), len(level["contexts"]) - 1)
            known = open_ & (level["contexts"][at] == key >> np.uint64(8))
            place = np.minimum(np.searchsorted(level["keys"], key), len(level["keys"]) - 1)
            found = known & (level["keys"][place] == key)
            total, kinds = level["total"][at] - less, level["kinds"][at] - fewer
            space = np.maximum(total + kinds, 1)
            out[found] += np.log10(level["n"][place][found] / space[found])
            escape = known & ~found
            paid = escape & (kinds > 0)
            out[paid] += np.log10(kinds[paid] / space[paid])
            open_ &= ~found
            less[escape] = level["ruled_out"][at][escape] if order else 0
            fewer[escape] = level["kinds"][at][escape]
        out[open_] -= np.log10(256 - fewer[open_])
        return out


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in ten is kept from training; rows without id are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def byte_pairs(texts: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Counts of each byte after the one before it in all ``texts``; at most 65,536."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for part in text_slices(batch, text, SLICE_BYTES):
                runs = byte_runs(whole_texts(part.column(text)))[0]
                total += np.bincount((runs & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    table = texts.select(text).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    return table.column("pair").to_numpy().astype(np.uint64), table.column("n").to_numpy().astype(float)


def _block_runs(block: pa.Table) -> np.ndarray:
    """Distinct byte runs of a block with their training counts."""
    keys, counts = [], []
    for batch in block.to_batches():
        for part in text_slices(batch, "text", SLICE_BYTES):
            runs, first = byte_runs(whole_texts(part.column("text")))
            train = ~part.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            found, inverse = np.unique(runs, return_inverse=True)
            keys.append(found)
            counts.append(np.bincount(inverse, np.repeat(train, np.diff(first)), len(found)))
    found, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    out = np.empty(len(found), _RUN)
    out["run"], out["n"] = found, np.bincount(inverse, np.concatenate(counts), len(found))
    return out


def _tokens(texts: pa.Array):
    """Word hashes (A-Z as a-z) and the texts' word ranges."""
    words = split_words(texts, fold=True)
    return words, words.hashes | np.uint64(2)  # leaves 1 for the end of a text


COUNTED = "part int, block int, words binary, runs binary"
KNOWN = "part int, words binary, runs binary, tokens long, kinds long"


def _count_block(parts: int):
    """Distinct words and byte runs of a block with their training counts; words
    are dealt by hash, runs by the last two bytes of their context."""

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        words, hashes = _tokens(whole_texts(block.column("text").combine_chunks()))
        train = ~block.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        keys, inverse = np.unique(np.append(hashes, _END), return_inverse=True)
        found = np.empty(len(keys), _WORD)
        found["hash"], found["n"] = keys, np.bincount(inverse, np.append(train[words.text_of_word()], train.sum()), len(keys))
        runs = _block_runs(block)
        context = mix((runs["run"] >> np.uint64(8)) & np.uint64(0xFFFF))
        return pa.table({
            "part": pa.array(range(parts), pa.int32()), "block": pa.array([block.column("part")[0].as_py()] * parts, pa.int32()),
            "words": _dealt(found, keys, parts), "runs": _dealt(runs, context, parts),
        })

    return run


def _dealt(entries: np.ndarray, key: np.ndarray, parts: int) -> pa.Array:
    part = (key % np.uint64(parts)).astype(np.int64)
    entries = entries[np.argsort(part, kind="stable")]
    cuts = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
    return pa.array([entries[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())


def _joined(column: pa.ChunkedArray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The entries of all rows, and where each row begins among them."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind), np.cumsum([0, *(len(r) // kind.itemsize for r in rows)])


def _look_up(pairs):
    """Corpus counts of words and log probabilities of byte runs, for each block that has them."""

    def run(group: pa.Table) -> pa.Table:
        words, word_cuts = _joined(group.column("words"), _WORD)
        keys, inverse = np.unique(words["hash"], return_inverse=True)
        total = np.bincount(inverse, words["n"], len(keys)).astype(np.int64)
        words = words.copy()
        words["n"] = total[inverse]
        runs, run_cuts = _joined(group.column("runs"), _RUN)
        keys, inverse = np.unique(runs["run"], return_inverse=True)
        counts = np.bincount(inverse, runs["n"], len(keys))
        scored = np.empty(len(runs), _SCORED)
        scored["run"], scored["log10"] = runs["run"], Trie(keys[counts > 0], counts[counts > 0], *pairs.value).log10(keys)[inverse]
        cut = lambda entries, cuts: pa.array([entries[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
        return pa.table({
            "part": group.column("block"), "words": cut(words, word_cuts), "runs": cut(scored, run_cuts),
            "tokens": pa.array([int(total.sum())] * len(group), pa.int64()), "kinds": pa.array([int((total > 0).sum())] * len(group), pa.int64()),
        })

    return run


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
    known = _joined(counts.column("words"), _WORD)[0]
    known = known[np.argsort(known["hash"])]
    scored = _joined(counts.column("runs"), _SCORED)[0]
    scored = scored[np.argsort(scored["run"])]
    logs, keys = scored["log10"].copy(), scored["run"].copy()
    tokens, kinds = (sum(counts.column(c).to_pylist()) for c in ("tokens", "kinds"))
    out = {name: [] for name in ("n_tokens", "n_known", "base_score", "score")}
    ids = []
    for batch in block.combine_chunks().to_batches():
        for part in text_slices(batch, "text", SLICE_BYTES):
            texts = whole_texts(part.column("text"))
            words, hashes = _tokens(texts)
            sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[words.first])
            n = known["n"][np.searchsorted(known["hash"], np.append(hashes, _END))]
            out["n_tokens"].append(words.counts + 1)
            out["n_known"].append(sums(n[:-1] > 0) + (n[-1] > 0))
            out["base_score"].append(sums(np.log10(n[:-1] + 0.1)) + np.log10(n[-1] + 0.1) - (words.counts + 1) * np.log10(tokens + 0.1 * (kinds + 1)))
            runs, first = byte_runs(texts)
            out["score"].append(np.add.reduceat(logs[np.searchsorted(keys, runs)], first[:-1]))
            ids.append(part.select(["doc_id", "held_out"]))
    facts = pa.Table.from_batches(ids)
    columns = {name: pa.array(np.concatenate(values)) for name, values in out.items()}
    columns["train_tokens"] = pa.array([tokens] * len(facts), pa.int64())
    return pa.table({"doc_id": facts["doc_id"], "held_out": facts["held_out"]} | {c: columns[c] for c in ("n_tokens", "n_known", "train_tokens", "base_score", "score")})


def score_texts(docs: DataFrame, kept_out: Column, text: str = "text", doc_id: str = "doc_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Language-model scores of all texts, learned from those not ``kept_out``.

    ``score`` is the log10 probability of the text's bytes and its end.
    ``base_score`` sums smoothed unigram scores of its words and its end.
    Null counts as empty text; an empty text has one token, the end.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), kept_out.alias("held_out"))
    pairs = spark.sparkContext.broadcast(byte_pairs(docs.where(~F.col("held_out"))))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = int(size // block_bytes) + 1
    blocks = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))
    counted = blocks.groupBy("part").applyInArrow(_count_block(parts), COUNTED)
    known = counted.groupBy("part").applyInArrow(_look_up(pairs), KNOWN)
    return blocks.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(_score_block, SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model that has not seen one in ten."""
    return score_texts(read_table(spark, folder, "documents"), held_out())
