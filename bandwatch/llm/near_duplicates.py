"""Group near-duplicate documents with weighted MinHash signatures.

A text is the multiset of its five-word shingles. Signatures come from Poisson
processes: every shingle has one process per range of weights, the ranges
doubling in width, and a point counts if its weight level lies below the
shingle's. The earliest point per signature slot agrees between two texts with
a probability equal to their weighted Jaccard similarity. Most shingles are
done after one point, since later ones can't be the earliest any more.

Texts that agree on a band of slots are candidates. They are compared with the
band's leaders, not with each other, and a pair counts only after an exact
comparison of both multisets. Linked texts form classes. Of the texts whose
bands still hold several classes, all pairs of different classes that can be
similar enough are then compared: similar texts share one of their rarest
shingles, and the places of the first that they share bound how many more they
can have in common. Classes connected by such bands are a family, and a family's
texts meet in one group; a family larger than a group is spread over several by
rare shingle. A group tells only which of its classes belong together, not every
pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.llm.substrings import dealt, packed
from bandwatch.llm.tables import add_column, all_but, read_table, text_slices, whole_texts
from bandwatch.llm.words import mix, shingle_hashes, split_words
from bandwatch.plans.storage import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_SLOTS = 4
#: Size of the filters that keep rows without a partner out of a shuffle: 8 MB.
FILTER_BITS = 1 << 26
#: Shingles are counted in 2^23 cells, dealt into 64 groups: 16 MB.
_CELL_BITS, _CELL_GROUP_BITS = 23, 6
#: Bytes of text whose rarest shingles are compared in one group, and pairs looked at together.
BLOCK_BYTES, BLOCK_PAIRS = 16 << 20, 1 << 21
_ROUNDING = 1e-6
_COMPARED = 1 << 12

_RARE = np.dtype([("code", "u8"), ("key", "S16"), ("root", "i8"), ("size", "i8"), ("place", "i8")])


def _counted(text: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their number."""
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])])) if len(text) else np.zeros(0, np.int64)
    return text[new], shingle[new], np.diff(np.append(new, len(text)))


def _uniform(seed: np.ndarray) -> np.ndarray:
    return ((seed >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def bag_signatures(text: np.ndarray, shingle: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """One row of point times per text; infinite for a text without shingles."""
    out = np.full(texts * slots, np.inf)
    text, shingle, count = _counted(text, shingle)
    owner, seed, width, room = [], [], [], []
    level = 0
    while len(text):  # weights from 2^level - 1 up to 2^(level + 1) - 1 share a process
        low, size = (1 << level) - 1, 1 << level
        inside = count > low
        text, shingle, count = text[inside], shingle[inside], count[inside]
        owner.append(text)
        seed.append(mix(mix(shingle) + np.uint64(level)))
        width.append(np.full(len(text), float(size)))
        room.append(np.minimum(count - low, size) / size)
        level += 1
    if not owner:
        return out.reshape(texts, slots)
    owner, seed, width, room = map(np.concatenate, (owner, seed, width, room))
    time = np.zeros(len(owner))
    while len(owner):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_uniform(seed)) / width
        draw = mix(seed ^ np.uint64(0x5851F42D4C957F2D))
        counts = _uniform(mix(draw + np.uint64(1))) < room
        np.minimum.at(out, owner[counts] * slots + (draw[counts] % np.uint64(slots)).astype(np.int64), time[counts])
        going = time < out.reshape(texts, slots).max(axis=1)[owner]
        owner, seed, width, room, time = owner[going], seed[going], width[going], room[going], time[going]
    return out.reshape(texts, slots)


def _bands(texts: pa.Array, bands: int, width: int) -> list[np.ndarray]:
    text, shingle = shingle_hashes(split_words(texts), SHINGLE_WORDS)
    times = bag_signatures(text, shingle, len(texts), bands * width).view(np.uint64).reshape(len(texts), bands, width)
    total = np.tile(np.arange(bands, dtype=np.uint64), (len(texts), 1))
    for i in range(width):
        total = mix(total ^ times[:, :, i]) + np.uint64(i + 1)
    some = np.zeros(len(texts), bool)
    some[text] = True
    return [row if keep else row[:0] for row, keep in zip(total.view(np.int64), some)]


def _numbered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and code of every shingle; repeats within a text get codes of their own."""
    text, shingle, count = _counted(*shingle_hashes(split_words(texts), SHINGLE_WORDS))
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(text, count), mix(np.repeat(shingle, count) + nth.astype(np.uint64))


def similarities(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Shared shingles over all shingles, repeats counted, row by row."""
    (text, ours), (other, theirs) = _numbered(a), _numbered(b)
    ours, theirs = mix(ours + text.astype(np.uint64)), mix(theirs + other.astype(np.uint64))
    shared = np.bincount(text[np.isin(ours, theirs)], minlength=len(a))
    return shared / np.maximum(np.bincount(text, minlength=len(a)) + np.bincount(other, minlength=len(a)) - shared, 1)


def connected(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) of each linked ``node``'s component, for
    links (a, b). Alternates between linking larger and smaller neighbours to
    the least one, so long chains shrink fast and no node's links are gathered.
    Ends when every node has one link, to a root that links no further."""
    pairs = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        ends = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end")).select("end.*")
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0").isEmpty():
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        pairs = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        moved = pairs.join(least, "a").where(F.col("b") > F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = materialize(least.withColumnRenamed("m", "b").unionByName(moved).distinct(), "links")


def _candidates(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts that share a band: each text with the band's
    leader, the first text by one of two orders, in turn for every other band."""
    rows = texts.select("key", F.posexplode("bands").alias("number", "band")).withColumn("code", F.hash("band"))
    # most bands are of one text; of these only the codes are shuffled
    rows = _likely(rows, rows.groupBy("code").count().where("count > 1"), ["code"])
    order = F.xxhash64(F.col("key"), F.col("number") % 2)
    leaders = rows.groupBy("band").agg(F.min(F.struct(order.alias("order"), "key")).alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = rows.join(leaders, "band").where(F.col("key") != F.col("first.key"))
    return pairs.select(F.greatest("key", "first.key").alias("a"), F.least("key", "first.key").alias("b")).distinct()


def _emit_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "body"):
            cell = (_numbered(whole_texts(part.column("body")))[1] >> np.uint64(64 - _CELL_BITS)).astype(np.uint32)
            if len(cell):
                yield packed(list(dealt((cell >> (_CELL_BITS - _CELL_GROUP_BITS)).astype(np.int64), cell)))


def _cell_counts(group: pa.Table) -> pa.Table:
    cell = np.frombuffer(b"".join(group.column("entries").to_pylist()), np.uint32)
    size = 1 << (_CELL_BITS - _CELL_GROUP_BITS)
    counts = np.minimum(np.bincount(cell & (size - 1), minlength=size), 65535).astype(np.uint16)
    return pa.Table.from_batches([packed([(group.column("part")[0].as_py(), counts.tobytes())])])


def _emit_rare(counts, parts: int, threshold: float):
    """The rarest shingles of each text: so many that a similar text must have
    one of them among its own. Those of a single text are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "body"):
                text, code = _numbered(whole_texts(part.column("body")))
                common = counts.value[(code >> np.uint64(64 - _CELL_BITS)).astype(np.int64)]
                order = np.lexsort((code, common, text))
                text, code, common = text[order], code[order], common[order]
                size = np.bincount(text, minlength=part.num_rows)
                place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
                rare = np.flatnonzero((place <= (size - np.ceil(threshold * size - _ROUNDING))[text]) & (common > 1))
                if len(rare):
                    text, out = text[rare], np.empty(len(rare), _RARE)
                    family, home, spread = (part.column(c).to_numpy(zero_copy_only=False)[text].astype(np.uint64) for c in ("family", "home", "spread"))
                    out["code"], out["size"], out["place"] = mix(code[rare] ^ family), size[text], place[rare]
                    out["key"] = np.frombuffer(b"".join(part.column("key").to_pylist()), "S16")[text]
                    out["root"] = part.column("root").to_numpy(zero_copy_only=False)[text]
                    yield packed(list(dealt(((home + out["code"] % spread) % np.uint64(parts)).astype(np.int64), out)))

    return run


def _pairs_in_reach(threshold: float):
    """For each group its texts (``keys``) and, as places in this list, the pairs
    of different classes that share a rare shingle and have enough shingles from
    there on."""

    def run(group: pa.Table) -> pa.Table:
        rare = np.frombuffer(b"".join(group.column("entries").to_pylist()), _RARE)
        rare = rare[np.lexsort((rare["size"], rare["code"]))]
        names, text = np.unique(rare["key"], return_inverse=True)
        size, left, root = rare["size"].copy(), rare["size"] - rare["place"], rare["root"].copy()
        turn = np.cumsum(np.concatenate([[False], rare["code"][1:] != rare["code"][:-1]])) << 40
        # each is paired with those before it that have its shingle and are long enough
        low = np.searchsorted(turn + size, turn + np.ceil(threshold * size - _ROUNDING).astype(np.int64))
        count = np.arange(len(rare)) - low
        total, found, begin = np.concatenate([[0], np.cumsum(count)]), [np.zeros(0, np.int64)], 0
        while begin < len(rare):
            end = max(begin + 1, int(np.searchsorted(total, total[begin] + BLOCK_PAIRS, "right")) - 1)
            n = count[begin:end]
            a = np.repeat(np.arange(begin, end), n)
            b = np.arange(len(a)) + np.repeat(low[begin:end] - (total[begin:end] - total[begin]), n)
            near = (root[a] != root[b]) & (np.minimum(left[a], left[b]) >= threshold / (1 + threshold) * (size[a] + size[b]) - _ROUNDING)
            a, b = text[a[near]], text[b[near]]
            found.append(np.unique(np.maximum(a, b) * len(names) + np.minimum(a, b)))
            begin = end
        raw, pairs = names.tobytes(), np.unique(np.concatenate(found))
        used, places = np.unique(np.concatenate([pairs // len(names), pairs % len(names)]), return_inverse=True)
        keys = [raw[16 * i : 16 * i + 16] for i in used.tolist()]
        a, b = places[: len(pairs)].astype(np.int32), places[len(pairs) :].astype(np.int32)
        return pa.table({"part": group.column("part").slice(0, 1), "keys": pa.array([keys], pa.list_(pa.binary())), "a": pa.array([a], pa.list_(pa.int32())), "b": pa.array([b], pa.list_(pa.int32()))})

    return run


def _linked_classes(threshold: float):
    """Links (a, b) that join the classes of a group, at most one per class.

    Each text is compared with one partner at first, then with the next four,
    sixteen, ...; pairs whose classes were joined meanwhile are left out.
    """

    def run(reach: pa.Table, texts: pa.Table) -> pa.Table:
        links: list[tuple[bytes, bytes]] = []
        if reach.num_rows and texts.num_rows:
            keys = reach.column("keys")[0].as_py()
            row = {key: i for i, key in enumerate(texts.column("key").to_pylist())}
            place = np.array([row[key] for key in keys], np.int64)
            a, b = (place[reach.column(side).chunk(0).flatten().to_numpy()] for side in "ab")
            order = np.argsort(a, kind="stable")
            a, b = a[order], b[order]
            turn = np.arange(len(a)) - np.searchsorted(a, a)
            text, code = _numbered(whole_texts(texts.column("body").combine_chunks()))
            first = np.searchsorted(text, np.arange(texts.num_rows + 1))
            numbers, code = np.unique(code, return_inverse=True)
            marked = np.zeros(len(numbers), bool)
            _, group = np.unique(texts.column("root").to_numpy(), return_inverse=True)
            low, high = 0, 1
            while low <= turn.max(initial=-1):
                now = np.flatnonzero((turn >= low) & (turn < high))
                for begin in range(0, len(now), _COMPARED):
                    at = now[begin : begin + _COMPARED]
                    at = at[group[a[at]] != group[b[at]]]
                    for i in at[_shares(code, first, a[at], b[at], marked) >= threshold].tolist():
                        if group[a[i]] != group[b[i]]:
                            links.append((a[i], b[i]))
                            group[group == group[b[i]]] = group[a[i]]
                low, high = high, high + 4 * (high - low)
            names = texts.column("key").to_pylist()
            links = [(names[i], names[j]) for i, j in links]
        return pa.table({"a": pa.array([i for i, _ in links], pa.binary()), "b": pa.array([j for _, j in links], pa.binary())})

    return run


def _shares(code: np.ndarray, first: np.ndarray, a: np.ndarray, b: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Similarity of the texts ``a``, in order, and ``b``, whose shingle numbers
    are ``code[first[i]:first[i + 1]]``. ``marked`` has a False per number."""
    parts, cuts = [np.zeros(0)], np.flatnonzero(np.diff(a)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(a)] if len(a) else []):
        own, others = code[first[a[low]] : first[a[low] + 1]], b[low:high]
        size = first[others + 1] - first[others]
        begins = np.cumsum(size) - size
        marked[own] = True
        shared = np.add.reduceat(marked[code[np.arange(size.sum()) + np.repeat(first[others] - begins, size)]].astype(np.int64), begins)
        marked[own] = False
        parts.append(shared / (len(own) + size - shared))
    return np.concatenate(parts)


def _remaining(texts: DataFrame, roots: DataFrame, bodies: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between the classes that are left, found among all pairs of
    the texts with a band that holds several classes."""
    placed = texts.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.xxhash64(F.coalesce("root", "key")))
    rows = placed.select("key", "root", F.explode("bands").alias("band"))
    mixed = rows.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    met = materialize(rows.join(mixed.select("band", "low"), "band").select("key", "root", "low").distinct(), "mixed")
    families = connected(met.select(F.col("root").alias("a"), F.col("low").alias("b"))).select(F.col("node").alias("root"), F.col("root").alias("family"))
    open_ = met.select("key", "root").distinct().join(families, "root", "left").withColumn("family", F.coalesce("family", "root"))
    open_ = materialize(bodies.select("key", "body").join(open_, "key"), "open")
    sizes = open_.groupBy("family").agg(F.sum(F.octet_length("body")).alias("bytes"))
    parts = int(sizes.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0] // BLOCK_BYTES) + 1
    # at most as many as there are groups
    large = sizes.where(F.col("bytes") > BLOCK_BYTES).select("family", F.floor(F.col("bytes") / BLOCK_BYTES + 1).alias("spread"))
    spread = open_.join(F.broadcast(large), "family", "left").withColumn("spread", F.coalesce("spread", F.lit(1).cast("long"))).withColumn("home", F.pmod("family", F.lit(parts)))
    entries = "part int, entries binary"
    counts, piece = np.zeros(1 << _CELL_BITS, np.uint16), 1 << (_CELL_BITS - _CELL_GROUP_BITS)
    for row in open_.select("body").mapInArrow(_emit_cells, entries).groupBy("part").applyInArrow(_cell_counts, entries).toLocalIterator():
        counts[row.part * piece : (row.part + 1) * piece] = np.frombuffer(row["entries"], np.uint16)
    rare = spread.mapInArrow(_emit_rare(texts.sparkSession.sparkContext.broadcast(counts), parts, threshold), entries)
    reach = materialize(rare.groupBy("part").applyInArrow(_pairs_in_reach(threshold), "part int, keys array<binary>, a array<int>, b array<int>"), "reach")
    compared = reach.select(F.col("part").alias("met_in"), F.explode("keys").alias("key")).join(open_.select("key", "root", "body"), "key")
    return reach.groupBy("part").cogroup(compared.groupBy("met_in")).applyInArrow(_linked_classes(threshold), "a binary, b binary")


def _marked(rows: DataFrame, others: DataFrame, columns: list[str], into: str, bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` with a flag ``into``: whether their ``columns`` may be among
    those of ``others``. It is set for all that are, and for few others while
    these are fewer than ``bits``. What is broadcast is a bitmap of that size,
    whatever the number of rows."""
    place = F.pmod(F.xxhash64(*columns), F.lit(bits)) + 1
    maps = others.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_map"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_map", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.call_function("shiftright", byte, (bit % 8).cast("int")).bitwiseAND(F.lit(1)) == 1
    met = rows.join(F.broadcast(maps), F.bitmap_bucket_number(place) == F.col("_bucket"), "left")
    return met.withColumn(into, F.coalesce(found, F.lit(False))).drop("_bucket", "_map")


def _likely(rows: DataFrame, others: DataFrame, columns: list[str]) -> DataFrame:
    """The rows whose ``columns`` may be among those of ``others``."""
    return _marked(rows, others, columns, "_likely").where("_likely").drop("_likely")


def _verified(pairs: DataFrame, bodies: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose texts are similar enough."""
    side = lambda name: bodies.select(F.col("key").alias(name), F.col("body").alias(f"text_{name}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text_a"):
                near = similarities(whole_texts(part.column("text_a")), whole_texts(part.column("text_b"))) >= threshold
                yield part.select(["a", "b"]).filter(pa.array(near))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary")


def duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per distinct text: its digest ``key``, the digest ``root`` that
    its class shares, its smallest id ``first_id`` and that of the class,
    ``class_id``; and how many rows of ``docs`` the class has, ``class_rows``.

    Equal texts are one text, whatever their length; null counts as empty. Texts
    of fewer than five words are one shingle. Rows without id take part, but
    name a class only if nothing else does (as null).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    docs = docs.select(F.col(doc_id).alias("id"), body.alias("body"), F.unhex(F.md5(body)).alias("key"))
    banded = add_column(docs, "bands", "array<bigint>", lambda: lambda batch: _bands(whole_texts(batch.column("body")), BANDS, BAND_SLOTS), "body")
    texts = materialize(banded.select("id", "key", "bands").groupBy("key").agg(F.min("id").alias("first_id"), F.first("bands").alias("bands"), F.count("*").alias("copies")), "texts")
    pairs = materialize(_candidates(texts), "candidates")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    involved = materialize(texts.join(involved, "key", "left_semi").select("key", F.col("first_id").alias("id"), "bands"), "involved")
    # one of the rows that have a text is enough
    bodies = _likely(docs, involved, ["key", "id"]).select("key", "body")
    bodies = materialize(bodies.join(involved.select("key"), "key").dropDuplicates(["key"]), "bodies")
    links = materialize(_verified(pairs, bodies, threshold), "near")
    roots = connected(links)
    found = materialize(_remaining(involved.select("key", "bands"), roots, bodies, threshold), "near")
    if not found.isEmpty():
        roots = connected(links.unionByName(found))
    members = texts.select("key", "first_id", "copies").join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    members = materialize(members, "members")
    classes = members.groupBy("root").agg(F.min("first_id").alias("class_id"), F.sum("copies").alias("class_rows"))
    return members.join(classes, "root").select("key", "root", "first_id", "class_id", "class_rows")


def drop_near_duplicates(docs: DataFrame, threshold: float = SIMILARITY, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of every class: the one with the smallest id, and
    of rows that repeat this id, one whose text has it."""
    classes = materialize(duplicate_classes(docs, threshold, text, doc_id), "classes")
    first = classes.where(F.col("first_id").eqNullSafe(F.col("class_id"))).groupBy("root").agg(F.min(F.struct("class_id", "key")).alias("_first"))
    kept = first.select(F.struct(F.col("_first.key").alias("key"), F.col("_first.class_id").alias("id")).alias("_kept"))
    digest = F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
    keyed = docs.select(all_but(docs).alias("_doc"), digest.alias("key"), F.col(doc_id).alias("_id"))
    # a row that is alone in its class stays where it is, so only the others are shuffled
    keyed = _marked(keyed, classes.where("class_rows > 1"), ["key"], "_shared")
    shared = keyed.where("_shared").select("_doc", F.struct("key", F.col("_id").alias("id")).alias("_own"))
    found = shared.join(kept, F.col("_own") == F.col("_kept")).dropDuplicates(["_own"])
    return keyed.where("NOT _shared").select("_doc.*").unionByName(found.select("_doc.*"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    classes = duplicate_classes(docs).select("key", "class_id")
    keyed = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key"))
    return keyed.join(classes, "key").select("doc_id", "class_id")
