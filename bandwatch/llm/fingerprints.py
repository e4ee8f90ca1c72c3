"""Document fingerprints by consistent weighted sampling, in SQL functions.

Terms are runs of three words, weighted by how often they occur. For each
sample a term has two gamma variates and a shift, all drawn from its hash, so
they are the same in every document. They round its weight down to a random
level and give that level a rank, and the term of the least rank in the whole
text is the sample. Two documents agree on a sample with a chance equal to
their generalised Jaccard similarity. The cost follows the number of different
terms, however often each occurs, and logarithms are taken only for the few
terms whose rank may be the least.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwatch.llm.tables import read_table

# A fingerprint has BLOCKS * BLOCK samples.
BLOCKS = 16
BLOCK = 4
# A text's least rank is exponentially distributed with its number of words as the
# rate. So ranks above REACH / words are not worked out: the least is among them
# with a chance of exp(-REACH), about 1 in 10^14.
REACH = 32.0
RANGE_BYTES = 1 << 20
MOST_RANGES = 4096

_WORD = r"[^\x20\x09-\x0D]+"


def _terms(texts: DataFrame, key: list[str], text: str) -> DataFrame:
    """``key``, a hash per run of three words and the number of the text's runs,
    one for each word; a text's last runs are shorter."""
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    # exploding a single array keeps Spark from splitting the text once for each use below
    split = texts.select(*key, F.explode(F.array(words)).alias("_a")).where(F.size("_a") > 0)
    later = lambda n: F.slice("_a", F.lit(n), F.size("_a")).alias(f"_{n}")
    runs = split.select(*key, F.size("_a").alias("_runs"), F.explode(F.arrays_zip(F.col("_a"), later(2), later(3))).alias("_run"))
    return runs.select(*key, "_runs", F.xxhash64("_run").alias("_term"))


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """A number between 0 and 1, both excluded, from ``width`` bits of a hash."""
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
    return (part + F.lit(0.5)) * F.lit(2.0**-width)


def _variates(k: int) -> list[Column]:
    """What sample ``k`` of a block draws for a term: a shift, and two products
    of two uniform numbers. Minus the logarithm of such a product is a
    Gamma(2, 1) variate."""
    first = F.xxhash64("_seed", F.lit(k))
    second = F.xxhash64(first)
    return [
        (_uniform(first, 0, 32) * _uniform(first, 32, 32)).alias(f"_step_{k}"),
        (_uniform(second, 0, 21) * _uniform(second, 21, 21)).alias(f"_height_{k}"),
        _uniform(second, 42, 21).alias(f"_shift_{k}"),
    ]


def _rank(k: int) -> Column:
    """Rank, in sample ``k`` of a block, of the level that a term's weight is
    rounded down to; NULL if it is surely out of reach. Equal ranks mean the
    same term and level.

    -ln(h) >= 2 * (1 - h) / (1 + h), and the other factor times the weight is at
    least s, or s ** (1 - shift) >= s / (s + (1 - shift) * (1 - s)) for weight 1.
    So most terms are ruled out without a logarithm.
    """
    one = F.lit(1.0)
    s, h, shift = F.col(f"_step_{k}"), F.col(f"_height_{k}"), F.col(f"_shift_{k}")
    near = F.lit(2.0) * (one - h) * s <= F.col("_reach") * (one + h) * (s + (one - F.col("_single") * shift) * (one - s))
    level = F.when(F.col("_log_weight") > 0, F.floor(shift - F.col("_log_weight") / F.ln(s))).otherwise(0)
    return F.when(near, -F.ln(h) * F.exp(F.ln(s) * (level + one - shift))).alias(f"_rank_{k}")


def signatures(rows: DataFrame, key: list[str], texts: dict[str, str], blocks: int = BLOCKS) -> DataFrame:
    """``key`` and signatures of one or more texts of each row.

    ``texts`` maps text columns to the names of their signatures: arrays of
    ``blocks * BLOCK`` sampled levels, as 32 bits each, or NULL for a text
    without words. Rows without any word are left out. Ranks are worked out once
    for terms that a row's texts share with equal weights. If ``rows`` is already
    partitioned by some of the key's columns, nothing is shuffled.

    Samples are drawn a block at a time, which keeps the generated code small
    enough to be compiled to machine code.
    """
    which = range(len(texts))
    each = rows.select(*key, F.posexplode(F.array(*texts)).alias("_which", "_text"))
    counts = [F.count_if(F.col("_which") == i).alias(f"_count_{i}") for i in which]
    shares = F.max(REACH / F.col("_runs")).alias("_share")
    terms = _terms(each, [*key, "_which"], "_text").groupBy(*key, "_term").agg(*counts, shares)
    weights = F.array_distinct(F.array(*(F.col(f"_count_{i}") for i in which)))
    weighted = terms.select("*", F.explode(weights).alias("_weight")).where("_weight > 0")
    has = [(F.col(f"_count_{i}") == F.col("_weight")).alias(f"_has_{i}") for i in which]
    facts = [F.ln("_weight").alias("_log_weight"), (F.col("_weight") == 1).cast("double").alias("_single"), (F.col("_share") * F.col("_weight")).alias("_reach")]
    dealt = weighted.select(*key, "_term", *has, *facts, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))
    kept = [*key, "_block", *(f"_has_{i}" for i in which)]
    seeded = dealt.select(*kept, "_log_weight", "_single", "_reach", F.xxhash64("_term", "_block").alias("_seed"))
    drawn = seeded.select(*kept, "_log_weight", "_single", "_reach", *(v for k in range(BLOCK) for v in _variates(k)))
    ranked = drawn.select(*kept, *map(_rank, range(BLOCK)))
    least = ranked.groupBy(*key, "_block").agg(*(F.min(F.when(F.col(f"_has_{i}"), F.col(f"_rank_{k}"))).alias(f"_least_{i}_{k}") for i in which for k in range(BLOCK)))

    def samples(i: int) -> Column:
        levels = F.array(*(F.xxhash64(f"_least_{i}_{k}").bitwiseAND(F.lit((1 << 32) - 1)) for k in range(BLOCK)))
        return F.when(F.col(f"_least_{i}_0").isNotNull(), levels).alias(f"_samples_{i}")

    parts = least.select(*key, F.struct("_block", *map(samples, which)).alias("_part"))
    whole = parts.groupBy(*key).agg(F.array_sort(F.collect_list("_part")).alias("_parts"))
    return whole.select(*key, *(F.flatten(F.col("_parts")[f"_samples_{i}"]).alias(name) for i, name in enumerate(texts.values())))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples; 1 for two wordless texts, 0 if only one is."""
    equal = F.size(F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x: x.a == x.b)) / F.size(a)
    return F.when(a.isNull() | b.isNull(), (a.isNull() & b.isNull()).cast("double")).otherwise(equal)


def as_text(signature: Column) -> Column:
    """Eight hexadecimal digits per sample; nothing for a wordless text."""
    return F.coalesce(F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 8, "0")), ""), F.lit(""))


def with_successor(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (part, place, copy, doc_id, text, next_text) in descending id order
    within each part; the first document follows the last.

    Documents are dealt into parts by ranges of ids. The first document of each
    range also goes, as a ``copy``, to the end of the range before it, so every
    successor is found within one part. Ids may repeat or be null (these come
    last); equal ids are ordered by a hash of the text.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = min(MOST_RANGES, size // RANGE_BYTES + 1)
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", [k / count for k in range(1, count)], 10 * MOST_RANGES)).first()[0] or [])) if count > 1 else []
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("doc_id"))) if cuts else F.lit(0)
    docs = docs.withColumn("part", part)
    tops = sorted(docs.groupBy("part").agg(F.max("doc_id").alias("top")).collect())
    goes = {r.part: (r.top, tops[(i + 1) % len(tops)].part) for i, r in enumerate(tops)}
    place = lambda of: F.array(*(F.lit(goes.get(k, (None, None))[of]).cast("long") for k in range(len(cuts) + 1)))[F.col("part")]
    own, copy = F.struct("part", F.lit(0).alias("copy")), F.struct(place(1).cast("int").alias("part"), F.lit(1).alias("copy"))
    is_top = F.col("doc_id").eqNullSafe(place(0))
    dealt = docs.select("doc_id", "text", F.explode(F.when(is_top, F.array(own, copy)).otherwise(F.array(own))).alias("_to")).select("doc_id", "text", "_to.*")
    order = Window.partitionBy("part").orderBy("copy", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    return dealt.select("part", F.row_number().over(order).alias("place"), "copy", "doc_id", "text", F.lead("text").over(order).alias("next_text"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, whose last third
    is replaced by the start of the next document; and how alike they are."""
    docs = with_successor(read_table(spark, folder, "documents"))
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    docs = docs.withColumn("edited", F.when(F.col("copy") == 0, edited))
    signed = signatures(docs, ["part", "place"], {"text": "own", "edited": "changed"})
    facts = docs.select("part", "place", "copy", "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    joined = facts.join(signed, ["part", "place"], "left")
    following = F.lead("own").over(Window.partitionBy("part").orderBy("place"))
    return joined.withColumn("following", following).where(F.col("copy") == 0).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
