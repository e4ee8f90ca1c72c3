"""Mix sources to target weights by fitting a word budget per source.

Documents are counted by exact length. Each source takes whole rounds of all
its documents, then a share of every length, and a bounded-knapsack search
over the counts settles the last words of the budget. Which documents of a
length are taken follows from a seeded ticket per document, so the choice is
made where the document lies and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwatch.llm.tables import all_but, read_table
from bandwatch.plans.storage import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Words given back by the proportional share, for the exact search to spend.
EXACT_WORDS = 4096
_TICKET_CELL_BITS = 53

PLAN = "source_key string, size bigint, n bigint, copies int, extra bigint"


def numbered(rows: DataFrame, *order, name: str = "number") -> DataFrame:
    """``rows`` with their place (from 0) in a total order. Rows are sorted in
    ranges; only the number of rows per range goes to the driver."""
    ranges = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before, offsets = 0, []
    for part, n in sorted(ranges.groupBy("_range").count().collect()):
        offsets += [F.lit(part), F.lit(before)]
        before += n
    start = F.create_map(*offsets)[F.col("_range")] if offsets else F.lit(0)
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn(name, (start + place - 1).cast("long")).drop("_range")


def targets(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``sources`` (source_size, weight) with a ``target`` each: all words
    shared by weight, at most ``most`` times a source's own size, the excess
    shared again among the others."""
    full = F.col("source_size") * float(most)
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, closed = (total / weight if total else 0.0), -1
    while total:
        at_most = full <= F.lit(level) * F.col("weight")
        words, rest, n = sources.agg(F.sum(F.when(at_most, full)), F.sum(F.when(~at_most, F.col("weight"))), F.count(F.when(at_most, 1))).first()
        if n == closed or not rest:
            break
        level, closed = (total - (words or 0.0)) / rest, n
    return sources.withColumn("target", F.least(full, F.lit(level) * F.col("weight")))


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, exact: int = EXACT_WORDS) -> np.ndarray:
    """How many documents of each size to take so that their words sum as near
    to ``budget`` as the search finds; never more than there are."""
    order = np.argsort(-sizes)
    taken = np.zeros(len(sizes), np.int64)
    total = int((sizes * counts).sum())
    carry = 0.0
    for i in order.tolist():
        if sizes[i] > 0:
            want = budget / total * float(counts[i]) * float(sizes[i]) + carry
            taken[i] = min(int(counts[i]), int(want // sizes[i]))
            carry = want - float(taken[i] * sizes[i])
    left = budget - int((taken * sizes).sum())
    for i in order[::-1].tolist():  # give short documents back until the exact part has room
        if sizes[i] > 0 and left < exact and taken[i]:
            back = min(int(taken[i]), int((exact - left) // sizes[i]) + 1)
            taken[i] -= back
            left += back * int(sizes[i])
    if left <= 0:
        return taken
    reach, steps, mask = 1, [], (1 << (2 * left + 1)) - 1
    for i in order[::-1].tolist():
        free, part = int(counts[i] - taken[i]), 1
        if not 0 < sizes[i] <= 2 * left:
            continue
        free = min(free, 2 * left // int(sizes[i]))
        while free > 0 and not reach >> left & 1:
            part = min(part, free)
            steps.append((i, part, reach))
            reach |= (reach << (part * int(sizes[i]))) & mask
            free, part = free - part, part * 2
    below = (reach & ((1 << (left + 1)) - 1)).bit_length() - 1
    above = reach >> left
    nearest = left + (above & -above).bit_length() - 1 if above else below
    at = below if left - below <= nearest - left else nearest
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            at -= part * int(sizes[i])
            taken[i] += part
    return taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    """One source's lengths: whole rounds of all documents, and how many more of each length."""
    sizes, counts = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    total, target = int((sizes * counts).sum()), float(rows["target"].iloc[0])
    rounds = int(target // total) if total else 0
    rest = round(target - rounds * total) if total else 0
    extra = fit_budget(sizes, counts, rest) if rest > 0 else np.zeros(len(sizes), np.int64)
    return pd.DataFrame({"source_key": rows["source_key"], "size": sizes, "n": counts, "copies": rounds, "extra": extra})


def _last_tickets(tickets: DataFrame, plan: DataFrame) -> DataFrame:
    """The highest ticket taken per source and length where only some are.

    Counts per ticket range find the range that holds it, so that a length
    shared by very many documents is not sorted in one task.
    """
    some = plan.where((F.col("extra") > 0) & (F.col("extra") < F.col("n"))).select("source_key", "size", "extra")
    cell = F.shiftright("ticket", _TICKET_CELL_BITS)
    key = ["source_key", "size"]
    counts = tickets.groupBy(*key, cell.alias("cell")).agg(F.count("*").alias("here")).join(some, key)
    counts = counts.withColumn("upto", F.sum("here").over(Window.partitionBy(*key).orderBy("cell")))
    last = counts.where((F.col("upto") >= F.col("extra")) & (F.col("upto") - F.col("here") < F.col("extra")))
    last = last.select(*key, "cell", (F.col("extra") - F.col("upto") + F.col("here")).alias("place"))
    ranked = tickets.withColumn("cell", cell).join(last, [*key, "cell"])
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*key, "cell").orderBy("ticket")))
    return ranked.where(F.col("rank") == F.col("place")).select(*key, F.col("ticket").alias("last_ticket"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17,
    text: str = "text", source: str = "source", doc_id: str = "doc_id", into: str = "mix",
) -> DataFrame:
    """``docs`` with a struct column ``into``: size in words, size and target
    of the source, and how many ``copies`` of the document the mix takes.

    Sources in code point order, null last as a source of its own, weigh
    ``weights`` in turn. Null or blank texts have size 0 and are taken as often
    as their source's whole rounds. Rows that repeat an id and text share their
    ticket, so a source's last few words can go to all of them or none.
    """
    key = F.when(F.col(source).isNotNull(), F.concat(F.lit("="), F.col(source))).otherwise(F.lit(""))
    size = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    ticket = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).bitwiseAND(F.lit((1 << 63) - 1))
    docs = docs.select(all_but(docs, into).alias("_doc"), F.struct(key.alias("source_key"), size.alias("size"), ticket.alias("ticket")).alias("_own"))
    tickets = materialize(docs.select("_own.*"), "tickets")
    lengths = materialize(tickets.groupBy("source_key", "size").agg(F.count("*").alias("n")), "lengths")
    sources = lengths.groupBy("source_key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    sources = numbered(sources, F.col("source_key") == "", F.col("source_key"))
    turn = F.array(*map(F.lit, map(float, weights)))[(F.col("number") % len(weights)).cast("int")]
    shares = materialize(targets(sources.withColumn("weight", turn), most), "targets")
    plan = lengths.join(shares.select("source_key", "target"), "source_key")
    plan = materialize(plan.groupBy("source_key").applyInPandas(_fit_source, PLAN), "plan")
    plan = plan.join(_last_tickets(tickets, plan), ["source_key", "size"], "left").join(shares, "source_key")
    plan = materialize(plan.select(F.col("source_key").alias("_key"), F.col("size").alias("_size"), F.struct("source_size", "target", "copies", "extra", "n", "last_ticket").alias("_plan")), "plan")
    own, rule = F.col("_own"), F.col("_plan")
    taken = (rule.extra > 0) & ((rule.extra >= rule.n) | (own.ticket <= rule.last_ticket))
    result = F.struct(own["size"].alias("size"), rule.source_size.alias("source_size"), rule.target.alias("target"), (rule.copies + F.coalesce(taken, F.lit(False)).cast("int")).alias("copies"))
    joined = docs.join(plan, (own.source_key == F.col("_key")) & (own["size"] == F.col("_size")))
    return joined.select("_doc.*", result.alias(into))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mix = F.col("mix")
    return mix_sources(docs).select("doc_id", mix["size"].alias("size"), mix.source_size.alias("source_size"), mix.target.alias("target"), (mix["size"] * mix.copies).alias("taken"))
