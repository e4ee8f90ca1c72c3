"""Remove passages that an earlier document already has, word for word.

Only windows at the positions of a difference cover are hashed at first: in
every seven words the positions 0, 1 and 3. For any two places these have a
common offset below seven, so two copies of a 13-word passage always share an
anchor of seven words at the same offset. Anchors found in one text only
rule out most of the text. The rest is extended to whole windows, whose first
document is then looked up exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.llm.tables import read_table, text_slices, whole_texts
from bandwatch.llm.words import split_words, window_hashes

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
BLOCK_BYTES = 16 << 20

#: Anchors are compared in 1024 groups; each marks the shared ones in its part of a 16 MB bitmap.
_GROUP_BITS, _MAP_BITS = 10, 27
_PLACE = np.dtype([("hash", "u8"), ("doc", "i8"), ("row", "i8"), ("at", "i8")])
_REMOVED = np.dtype([("row", "i8"), ("at", "i8")])


def dealt(group: np.ndarray, entries: np.ndarray) -> Iterator[tuple[int, bytes]]:
    order = np.argsort(group, kind="stable")
    group, entries = group[order], entries[order]
    cuts = np.flatnonzero(np.diff(group)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(group)]):
        if high > low:
            yield int(group[low]), entries[low:high].tobytes()


def packed(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([g for g, _ in rows], pa.int32()), pa.array([b for _, b in rows], pa.binary())], ["part", "entries"])


def _anchors(words) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows at cover positions of their text."""
    at, hashes = window_hashes(words, ANCHOR)
    place = (at - np.repeat(words.first[:-1], words.counts)[at]) % PERIOD
    chosen = np.isin(place, COVER)
    return at[chosen], hashes[chosen]


def _emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct anchors, by group. Two texts of a slice are enough
    to show that an anchor is shared, so more are left out."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(whole_texts(part.column("text")))
            at, hashes = _anchors(words)
            order = np.argsort(hashes, kind="stable")  # keeps the texts of equal anchors in order
            text, hashes = words.text_of_word()[at[order]], hashes[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            hashes = hashes[new]
            hashes = np.concatenate([hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]])
            if len(hashes):
                yield packed(list(dealt((hashes >> np.uint64(64 - _GROUP_BITS)).astype(np.int64), hashes)))


def _shared_anchors(group: pa.Table) -> pa.Table:
    """A piece of the bitmap with the anchors of two texts or more."""
    anchor = np.sort(np.frombuffer(b"".join(group.column("entries").to_pylist()), np.uint64))
    shared = anchor[1:][anchor[1:] == anchor[:-1]]
    bits = np.zeros(1 << (_MAP_BITS - _GROUP_BITS), bool)
    bits[((shared << np.uint64(_GROUP_BITS)) >> np.uint64(64 - _MAP_BITS + _GROUP_BITS)).astype(np.int64)] = True
    return pa.table({"part": pa.array([group.column("part")[0].as_py()], pa.int32()), "entries": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _emit_windows(bitmap, parts: int):
    """Windows around shared anchors, dealt by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = bitmap.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split_words(whole_texts(part.column("text")))
                at, hashes = _anchors(words)
                bit = (hashes >> np.uint64(64 - _MAP_BITS)).astype(np.int64)
                at = at[(shared[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1]
                near = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
                np.add.at(near, at + 1, -1)
                start, hashes = window_hashes(words, WINDOW)
                likely = np.cumsum(near)[start] > 0
                start, hashes = start[likely], hashes[likely]
                if len(start):
                    text = words.text_of_word()[start]
                    out = np.empty(len(start), _PLACE)
                    out["hash"], out["at"] = hashes, start - words.first[text]
                    out["doc"], out["row"] = (part.column(c).to_numpy(zero_copy_only=False)[text] for c in ("doc", "row"))
                    yield packed(list(dealt((hashes % np.uint64(parts)).astype(np.int64), out)))

    return run


def _repeated(parts: int):
    """Windows that start in a document with a smaller id, dealt by their row."""

    def run(group: pa.Table) -> pa.Table:
        places = np.frombuffer(b"".join(group.column("entries").to_pylist()), _PLACE)
        places = places[np.lexsort((places["doc"], places["hash"]))]
        new = np.concatenate([[True], places["hash"][1:] != places["hash"][:-1]])
        first = places["doc"][np.flatnonzero(new)][np.cumsum(new) - 1]
        later = places[places["doc"] > first]
        out = np.empty(len(later), _REMOVED)
        out["row"], out["at"] = later["row"], later["at"]
        return pa.Table.from_batches([packed(list(dealt(later["row"] % parts, out)))])

    return run


def _without_repeats(docs: pa.Table, removed: pa.Table) -> pa.Table:
    """The kept words of one block's documents."""
    spans = np.frombuffer(b"".join(removed.column("entries").to_pylist()), _REMOVED)
    spans = spans[np.argsort(spans["row"], kind="stable")]
    total, gone, kept = [], [], []
    for row, text in zip(docs.column("row").to_pylist(), docs.column("text").to_pylist()):
        words = (text or "").encode().split()
        at = spans["at"][np.searchsorted(spans["row"], row) : np.searchsorted(spans["row"], row, "right")]
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + WINDOW, -1)
        hit = np.cumsum(change)[:-1] > 0
        total.append(len(words))
        gone.append(int(hit.sum()))
        kept.append(b" ".join(w for w, h in zip(words, hit.tolist()) if not h).decode())
    return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(gone, pa.int64()), "kept": pa.array(kept, pa.string())})


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the ``kept`` words,
    joined by single spaces.

    A word goes if any 13 consecutive words around it also start in a document
    with a smaller id. Whitespace separates words. Null texts have none. Rows
    without id count as last; rows that share an id don't remove each other's
    words. Documents are shuffled once, in blocks of about ``block_bytes``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    docs = docs.withColumn("doc", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 63) - 1)))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = int(size // block_bytes) + 1
    entries = "part int, entries binary"
    shared = docs.select("text").mapInArrow(_emit_anchors, entries).groupBy("part").applyInArrow(_shared_anchors, entries)
    piece = 1 << (_MAP_BITS - _GROUP_BITS - 3)
    bitmap = np.zeros(1 << (_MAP_BITS - 3), np.uint8)
    for row in shared.toLocalIterator():
        bitmap[row.part * piece : (row.part + 1) * piece] = np.frombuffer(row["entries"], np.uint8)
    windows = docs.select("doc", "row", "text").mapInArrow(_emit_windows(spark.sparkContext.broadcast(bitmap), parts), entries)
    removed = windows.groupBy("part").applyInArrow(_repeated(parts), entries)
    blocks = docs.select("doc_id", "text", "row", (F.col("row") % parts).cast("int").alias("part"))
    return blocks.groupBy("part").cogroup(removed.groupBy("part")).applyInArrow(_without_repeats, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
