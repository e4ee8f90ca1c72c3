"""Landed market pages: status and body gate, page decoding, source health.

A page can supply quotes only when its status is 200 and its body is a JSON
array of objects ('[]' included). Bodies are decoded once, with the declared
quote schema, into an array column; quotes never leave their page row until
they are exploded, so per-page work (such as a page's ten largest quotes)
needs no shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.jsontext import key_map_array, only_value
from bandwatch.schemas import MEASURES, QUOTE_SCHEMA, USED_QUOTE_KEYS

# Up to this many copied fetch_seq values are broadcast to split copies from
# single pages; beyond it every page goes through one shuffle on fetch_seq.
MAX_BROADCAST_COPIES = 1_000_000

# Decoded measures have at most 20 digits before the point.
WIDE_LIMIT = 1e20
# What the text of any larger number has: 21 digits or a positive exponent.
_LARGE_NUMBER = r"[0-9]{21}|[0-9][eE]\+?[0-9]"


def spread_pages(pages: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Hash-distribute pages by fetch_seq when the scan gives too few tasks.

    Decoding JSON bodies is the CPU-heavy step. A scan of many files already
    has many partitions and is returned unchanged; a scan of a few large row
    groups would decode on a few cores only, so it is spread over the
    session's parallelism first. Hashing on fetch_seq is deterministic (a
    recomputed task routes rows the same way) and puts copies of a page in
    one partition. Meant for page scans (optionally filtered): asking a plan
    with exchanges for its partition count would run them.
    """
    target = min_partitions or pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() >= target:
        return pages
    return pages.repartition(target, "fetch_seq")


def distinct_pages(pages: DataFrame, max_broadcast_copies: int = MAX_BROADCAST_COPIES) -> DataFrame:
    """Each fetch_seq once, spread for decoding. Copies of a page are
    identical, so any one is kept.

    When the pages had to be spread anyway, copies already share a partition
    and are dropped without another shuffle. Otherwise only the fetch_seq
    column is shuffled to find the copies; when they are few (checked by
    count), pages that landed once pass through without moving their bodies
    and only the copies are de-duplicated.
    """
    spread = spread_pages(pages)
    if spread is not pages:
        return spread.dropDuplicates(["fetch_seq"])
    copied = (
        pages.groupBy("fetch_seq").count().filter(F.col("count") > 1).select("fetch_seq")
    )
    n_copied = copied.count()
    if n_copied == 0:
        return pages
    if n_copied <= max_broadcast_copies:
        keys = F.broadcast(copied)
        singles = pages.join(keys, "fetch_seq", "left_anti")
        once = pages.join(keys, "fetch_seq", "left_semi").dropDuplicates(["fetch_seq"])
        return singles.unionByName(once)
    return pages.dropDuplicates(["fetch_seq"])


def gate(pages: DataFrame) -> DataFrame:
    """Add ``quotes`` (decoded body), ``accepted`` and ``reason``.

    reason is 'status' for a non-200 page whatever its body, 'body' for a 200
    page whose body is NULL, empty, not JSON, cut off, or not an array of
    objects, and NULL for an accepted page. Only 200 bodies are decoded.
    ``oversized`` tells for each quote whether a measure shows as NULL because
    its number is too large; it is NULL for a page without such digits.
    """
    ok_status = F.coalesce(F.col("status_code") == 200, F.lit(False))
    objects = F.coalesce(~F.exists("quotes", lambda q: q.isNull()), F.lit(False))
    return (
        pages.withColumn("quotes", F.when(ok_status, only_value(F.col("body"), f"array<{QUOTE_SCHEMA.simpleString()}>")))
        .withColumn("accepted", objects)
        .withColumn(
            "reason",
            F.when(~ok_status, F.lit("status")).when(~F.col("accepted"), F.lit("body")),
        )
        .withColumn("oversized", F.when(F.col("accepted") & F.col("body").rlike(_LARGE_NUMBER), _oversized()))
    )


def _oversized() -> Column:
    """Decodes the measures again, as text: its size is near enough to tell a
    number that did not fit from a missing one."""
    texts = only_value(F.col("body"), f"array<struct<{', '.join(f'{m}: string' for m in MEASURES)}>>")
    lost = lambda q, text: [q[m].isNull() & F.coalesce(F.abs(text[m].try_cast("double")) >= WIDE_LIMIT, F.lit(False)) for m in MEASURES]
    return F.zip_with("quotes", texts, lambda q, text: reduce(or_, lost(q, text)))


def page_rejects(pages: DataFrame) -> DataFrame:
    """Every landed page that cannot supply quotes, once per fetch_seq.

    Filtering after the aggregation keeps the filter from decoding again.
    """
    carried = ("run_date", "request", "status_code", "reason")
    per_page = gate(pages).groupBy("fetch_seq").agg(F.first(F.struct(*carried)).alias("_page"))
    return per_page.select("fetch_seq", "_page.*").filter(F.col("reason").isNotNull())


def _element_columns(q: Column) -> list[Column]:
    return (
        [
            q["id"].alias("coin_id"),
            q["symbol"].alias("symbol"),
            q["name"].alias("name"),
            q["image"].alias("image"),
        ]
        + [q[m].alias(m) for m in MEASURES]
        + [q["last_updated"].alias("last_updated")]
    )


def explode_quotes(gated: DataFrame, quotes_col: str = "quotes", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per array element of accepted pages, with its 0-based pos.

    Other pages explode to one empty row, dropped afterwards: a filter on
    ``accepted`` would be pushed below the decoding and decode again.
    """
    exploded = gated.select(
        "fetch_seq", "run_date", *carry,
        F.posexplode_outer(F.when(F.col("accepted"), F.col(quotes_col))).alias("pos", "_q"),
    ).filter(F.col("pos").isNotNull())
    return exploded.select(
        "fetch_seq", "run_date", *carry, F.col("pos").cast("int").alias("pos"),
        *_element_columns(F.col("_q")),
    )


def records_to_rows(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode every accepted page into one raw row per quote object.

    Input pages should already be one row per fetch_seq (see distinct_pages).
    Values are the JSON text of strings and the exact decimal of numbers;
    nothing is trimmed, cased or rounded.
    """
    return explode_quotes(gate(pages), carry=carry)


def checkable_rows(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``records_to_rows`` with ``too_large``: whether a NULL measure stands for
    a number that does not fit, which the quote checks refuse as overflow."""
    rows = explode_quotes(gate(pages), carry=("oversized", *carry))
    return rows.withColumn("too_large", F.get("oversized", F.col("pos"))).drop("oversized")


def payload_key_census(pages: DataFrame) -> DataFrame:
    """How many accepted quote objects carry each JSON key, and how many of
    those hold JSON null there; flags the keys the load reads."""
    accepted = gate(pages).filter(F.col("accepted")).select(
        F.explode(key_map_array(F.col("body"))).alias("obj")
    )
    entries = accepted.select(F.explode("obj").alias("json_key", "value"))
    return entries.groupBy("json_key").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
    ).withColumn("used", F.col("json_key").isin(*USED_QUOTE_KEYS))


def status_code_counts(pages: DataFrame) -> DataFrame:
    """Per load date and HTTP status: distinct pages, landed rows and pages
    that passed the gate. Pages are counted once per fetch_seq first (copies
    collapse map-side), then per date and status."""
    per_page = gate(pages).groupBy("run_date", "status_code", "fetch_seq").agg(
        F.count(F.lit(1)).alias("_landed"), F.max("accepted").alias("_accepted")
    )
    return per_page.groupBy("run_date", "status_code").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("_landed").alias("landed"),
        F.count_if("_accepted").alias("accepted"),
    )


def late_pages(pages: DataFrame) -> DataFrame:
    """Pages that landed on a later day than they were fetched."""
    fetched_day = F.to_date("fetched_at")
    return (
        pages.select("fetch_seq", "fetched_at", "run_date", "status_code")
        .filter(F.col("run_date") > fetched_day)
        .dropDuplicates(["fetch_seq"])
        .withColumn("days_late", F.datediff("run_date", F.to_date("fetched_at")))
    )
