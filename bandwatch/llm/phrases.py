"""Mine the phrases of each language whose words belong together.

A phrase is a run of two to four words within a stretch of text that no
punctuation breaks. It can only be frequent if the phrases one word shorter at
its start and end are, so almost all runs need no count. A sample of the
documents proposes which phrases are frequent. One pass over all documents then
counts every phrase whose shorter parts were proposed: the proposals themselves
and their negative border, the shortest phrases that were not. If a phrase of
the border turns out to be frequent, longer ones may have been missed, and a
further pass counts those, until no pass finds another.

Counts are exact and phrases are known by 64-bit hashes. The set of proposals
travels as a bitmap of fixed size; a wrong bit only has a phrase counted that
need not be.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwatch.llm.tables import read_table, text_slices, whole_texts
from bandwatch.llm.words import Words, mix, split_words
from bandwatch.operators.joins import lookup
from bandwatch.plans.storage import materialize

MOST_WORDS = 4
FREQUENT = 30
#: A longer phrase with this share of a phrase's occurrences replaces it.
ABSORBED_PERCENT = 80
LISTED = 2000
#: One document in so many is sampled; two occurrences there propose a phrase.
SAMPLE_ONE_IN, PROPOSED = 16, 2
#: Size of the bitmap of proposals: 8 MB.
FILTER_BITS = 1 << 26

_SHARES = (1, 4, 16, 64, 256)
_STOPS = b".,;:!?\n\x0b\x0c\r"
_SLICE_BYTES = 2 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "phrase long, words int, n long"


def _language_codes(languages: list[str]) -> np.ndarray:
    codes = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in set(languages)}
    return np.array([codes[name] for name in languages], np.uint64)


def _split(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words, and for each word the number of its unbroken stretch of text."""
    words = split_words(texts, b" \t" + _STOPS, fold=True)
    stop = np.zeros(256, bool)
    stop[list(_STOPS)] = True
    stops = np.searchsorted(np.flatnonzero(stop[words.data]), words.start)
    return words, stops + words.text_of_word()


def _longer(words: Words, stretch: np.ndarray, language: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For 1, 2, ... words: first words and codes of all phrases. Codes are
    placed by first word, so a phrase's parts have its own and the next place."""
    codes = mix(words.hashes + language[words.text_of_word()])
    for length in range(1, MOST_WORDS + 1):
        if length > 1:
            codes = mix(codes[:-1] * _STEP + words.hashes[length - 1 :])
        yield length, np.flatnonzero(stretch[: len(codes)] == stretch[length - 1 :]), codes
        if len(codes) < 2:
            return


def _among(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes >> np.uint64(64 - FILTER_BITS.bit_length() + 1)
    return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The set of ``phrases`` as ``FILTER_BITS`` bits, whatever their number."""
    place = F.shiftrightunsigned("phrase", 64 - FILTER_BITS.bit_length() + 1) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, bits in parts.toLocalIterator():
        out[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _count(docs: DataFrame, known: np.ndarray | None, before: np.ndarray | None, most_words: int = MOST_WORDS) -> DataFrame:
    """Occurrences of the phrases whose parts are ``known`` (None: all), without
    those whose parts already were ``before``. The phrase of no words stands for
    its language and counts all words."""
    shared = docs.sparkSession.sparkContext.broadcast((known, before))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before = shared.value
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                words, stretch = _split(whole_texts(part.column("text")))
                if not len(words.start):
                    continue
                language, shorter = _language_codes(part.column("lang").to_pylist()), None
                rows = [(np.repeat(language, words.counts), 0)] if before is None else []
                for length, first, codes in _longer(words, stretch, language):
                    if length > most_words:
                        break
                    counts = first
                    if length == 1 and before is not None:
                        counts = first[:0]
                    elif length > 1 and known is not None:
                        now = _among(known, shorter)
                        counts = counts[now[counts] & now[counts + 1]]
                        if before is not None:
                            then = _among(before, shorter)
                            counts = counts[~(then[counts] & then[counts + 1])]
                    rows.append((codes[counts], length))
                    shorter = codes
                for codes, length in rows:
                    codes, n = np.unique(codes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(np.full(len(n), length, np.int32)), pa.array(n)], ["phrase", "words", "n"])

    return docs.mapInArrow(run, _COUNTS).groupBy("phrase", "words").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Code, number of words and exact count of every phrase of up to four words
    that occurs ``frequent`` times in its language. ``docs``: text and lang."""
    sampled = docs.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_ONE_IN)) == 0)
    known = _bitmap(_count(sampled, None, None, MOST_WORDS - 1).where((F.col("n") >= PROPOSED) & (F.col("words") > 0)))
    counted = materialize(_count(docs, known, None).where(F.col("n") >= frequent), "phrases")
    while True:
        grown = known | _bitmap(counted.where(F.col("words").between(1, MOST_WORDS - 1)))
        if (grown == known).all():
            return counted
        counted = counted.unionByName(materialize(_count(docs, grown, known).where(F.col("n") >= frequent), "phrases"))
        known = grown


def _spelled(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Language and text of the ``phrases`` of two words or more, with the codes
    of their language and of both sides of every cut (none: 0).

    Frequent phrases turn up in a few documents already. So each step looks at
    four times as many as before, for the phrases still without a text.
    """
    wanted, spelled = phrases.where("words > 1"), None
    share = F.pmod(F.xxhash64("text"), F.lit(_SHARES[-1]))
    for low, high in zip((0, *_SHARES), _SHARES):
        missing = wanted if spelled is None else wanted.join(spelled, "phrase", "left_anti")
        found = materialize(missing.join(_spell(docs.where((share >= low) & (share < high)), _bitmap(missing)), "phrase"), "spelled")
        spelled = found if spelled is None else spelled.unionByName(found)
    return spelled


def _spell(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    sides = [f"{side}{k}" for k in range(1, MOST_WORDS) for side in ("left", "right")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                words, stretch = _split(whole_texts(part.column("text")))
                if not len(words.start):
                    continue
                names, text = part.column("lang").to_pylist(), words.text_of_word()
                language, all_codes = _language_codes(names), [np.zeros(0, np.uint64)]
                for length, first, codes in _longer(words, stretch, language):
                    all_codes.append(codes)
                    if length == 1:
                        continue
                    found, at = np.unique(codes[first[_among(shared.value, codes[first])]], return_index=True)
                    at = first[_among(shared.value, codes[first])][at]
                    new = ~np.isin(found, seen)
                    found, at = found[new], at[new]
                    seen = np.concatenate([seen, found])
                    raw = words.data.tobytes() if len(at) else b""
                    spelled = [b" ".join(raw[words.start[i + j] : words.end[i + j]] for j in range(length)).lower().decode() for i in at.tolist()]
                    cuts = [(all_codes[k][at], all_codes[length - k][at + k]) if k < length else (np.zeros(len(at), np.uint64),) * 2 for k in range(1, MOST_WORDS)]
                    codes_of = [found, language[text[at]], *(side for cut in cuts for side in cut)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([names[i] for i in text[at].tolist()], pa.string()), pa.array(spelled, pa.string()), *(pa.array(c.view(np.int64)) for c in codes_of)],
                        ["lang", "text", "phrase", "language", *sides],
                    )

    spelled = docs.mapInArrow(run, "lang string, text string, phrase long, language long, " + ", ".join(f"{s} long" for s in sides))
    return spelled.groupBy("phrase").agg(*(F.first(c).alias(c) for c in ("lang", "text", "language", *sides)))


def _score(a: Column, l: Column, r: Column) -> Column:
    """Twice the phrase's share of its parts' occurrences, in whole millionths."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.floor(F.lit(2000000).cast("decimal(7,0)") * wide(a) / (wide(l) + wide(r)))


def collocations(docs: DataFrame, frequent: int = FREQUENT, listed: int = LISTED, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``listed`` most tightly bound phrases of each language: lang, rank,
    phrase, a (its count), l and r (the counts of the two parts of its weakest
    cut), n (all words of the language) and score.

    Null texts are empty and a null language is ``und``; A-Z count as a-z.
    Phrases that nearly always occur within a longer frequent phrase are left out.
    """
    docs = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    counted = frequent_phrases(docs, frequent)
    counts = materialize(counted.select("phrase", "words", "n"), "phrase-counts")
    size, of = counts.count(), lambda name, as_: counts.select(F.col("phrase").alias(name), F.col("n").alias(as_))
    phrases = _spelled(docs, counts)
    # A phrase's share in a longer one is greatest in one that is a single word longer.
    parts = F.when(F.col("words") == 3, F.array("left2", "right1")).when(F.col("words") == 4, F.array("left3", "right1"))
    within = phrases.select(F.explode(parts).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("longer"))
    own = phrases.join(within, "phrase", "left").where(F.coalesce(100 * F.col("longer").cast("decimal(20,0)") < ABSORBED_PERCENT * F.col("n").cast("decimal(20,0)"), F.lit(True)))
    cut = F.explode(F.slice(F.array(*(F.struct(F.lit(k).alias("k"), F.col(f"left{k}").alias("left"), F.col(f"right{k}").alias("right")) for k in range(1, MOST_WORDS))), F.lit(1), F.col("words") - 1))
    cuts = own.select("lang", "text", "language", F.col("n").alias("a"), cut.alias("cut")).select("lang", "text", "language", "a", "cut.*")
    cuts = lookup(lookup(cuts, of("left", "l"), "left", size), of("right", "r"), "right", size)
    weakest = F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "text", "language", "a").agg(weakest.alias("w"))
    order = Window.partitionBy("lang").orderBy(F.desc("w.score"), F.desc("a"), "text")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
    return lookup(best, of("language", "n"), "language", size).select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "w.l", "w.r", "n", F.col("w.score").cast("long").alias("score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The most tightly bound phrases of the documents, by language."""
    return collocations(read_table(spark, folder, "documents"))
