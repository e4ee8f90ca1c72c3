"""Repair chat logs whose turns went missing, blank, doubled or out of role.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Each turn is kept (K), given the user or assistant
role (R), or deleted (D), and empty turns may be inserted (I); the cheapest
edits win, and of equally cheap ones those whose letters come first.

The edits are found by depth-first branch and bound. A prefix of edits is given
up if it can't beat the best whole repair, counting the least that the remaining
turns cost, or if a better prefix reached the same turn in the same role. Long
conversations are solved in segments for every role that may precede and follow,
so a conversation with very many turns is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bandwatch.plans.storage import materialize

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Turns that are solved together.
SEGMENT_TURNS = 16

_SPACES = " \t\n\x0b\x0c\r"
_ROLES = {"u": "user", "a": "assistant"}
#: What may follow nothing, a system, a user and an assistant turn, and what ends a conversation.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")


@lru_cache(1 << 16)
def cheapest_edits(turns: str, before: str = "", ends: tuple[str, ...] = _ENDS) -> tuple[int, str] | None:
    """Cost and letters of the best edits; None if nothing leads to ``ends``.

    ``turns`` has one character per turn: its role's initial (``o``: any other
    role), in upper case if the text is truncated; ``x`` must be deleted.
    """
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + (0 if turn.islower() and turn != "x" else min(DELETE, TRUNCATED)))
    least.reverse()
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, "", 0, before)]
    while stack:
        cost, letters, at, role = stack.pop()
        if best is not None and cost + least[at] > best[0]:
            continue
        if (at, role) in reached and reached[at, role] <= (cost, letters):
            continue
        reached[at, role] = (cost, letters)
        if at == len(turns) and role in ends and (best is None or (cost, letters) < best):
            best = (cost, letters)
        steps = [(cost + INSERT, letters + "I", at, new) for new in _NEXT[role] if new in _ROLES]
        if at < len(turns):
            turn = turns[at]
            steps.append((cost + DELETE, letters + "D", at + 1, role))
            if turn != "x":
                cut = cost + (TRUNCATED if turn.isupper() else 0)
                steps += [(cut + REROLE, letters + "R", at + 1, new) for new in _NEXT[role] if new in _ROLES]
                if turn.lower() in _NEXT[role]:
                    steps.append((cut + KEEP, letters + "K", at + 1, turn.lower()))
        steps.sort(reverse=True)  # the cheapest is looked at next
        stack += steps
    return best


def _segment_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best edits of each segment for every role before it and after it."""
    for batch in batches:
        ways = []
        for turns, segment, last in zip(*(batch.column(c).to_pylist() for c in ("turns", "segment", "last"))):
            own = []
            for before in [""] if segment == 0 else _NEXT:
                for ends in [_ENDS] if last else [(role,) for role in _NEXT]:
                    if found := cheapest_edits(turns, before, ends):
                        own.append({"before": before, "after": "" if last else ends[0], "cost": found[0], "letters": found[1]})
            ways.append(own)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, _WAYS)], [*batch.schema.names, "ways"])


def _whole_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best edits of whole conversations, from those of their segments."""
    for batch in batches:
        costs, audits = [], []
        for segments in batch.column("segments").to_pylist():
            ahead = {"": (0, "")}
            for segment in segments:
                then: dict[str, tuple[int, str]] = {}
                for way in segment["ways"]:
                    if way["before"] in ahead:
                        cost, letters = ahead[way["before"]]
                        whole = (cost + way["cost"], letters + way["letters"])
                        then[way["after"]] = min(then.get(way["after"], whole), whole)
                ahead = then
            costs.append(ahead[""][0])
            audits.append(ahead[""][1])
        kept = [c for c in batch.schema.names if c != "segments"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], [*kept, "cost", "audit"])


_WAYS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("letters", pa.string())]))
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _filled(turns: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce(F.col("role"), F.lit(" ")).alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"))


def marked_turns(turns: DataFrame) -> DataFrame:
    """One row per turn, without its text: its ``place`` in the conversation and
    its ``fault``, the first of blank, duplicate and truncated that it has.

    Turns are ordered by number, null first, then by role and a hash of the text.
    """
    end = F.rtrim(F.col("text"), F.lit(_SPACES))
    marks = _filled(turns).select("conv_id", "turn", "role", "digest", (end == "").alias("empty"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(order), F.substring("role", 1, 1))
    marks = marks.select(
        "*", F.row_number().over(order).alias("place"), F.lead("digest").over(order).isNull().alias("last"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.lag("turn").over(order).eqNullSafe(F.col("turn"))).alias("new_turn"),
    )
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    return marks.withColumn("fault", F.when(F.col("empty"), "blank").when(again, "duplicate").when(F.col("cut"), "truncated"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers (``gaps``), faulty turns,
    ``illegal`` successions of roles, and the ``cost`` and letters (``audit``) of
    the cheapest repair. ``turns`` has the columns conv_id, turn, role and text.
    """
    initial = F.substring("role", 1, 1)
    sound = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(sound)).otherwise(sound)
    fault = lambda name: F.count_if(F.col("fault") == name).alias(name)
    segments = marked_turns(turns).groupBy("conv_id", F.floor((F.col("place") - 1) / SEGMENT_TURNS).cast("int").alias("segment")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))), lambda t: t["letter"]), "").alias("turns"),
        F.max("last").alias("last"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_if("new_turn").alias("numbers"),
        F.count_if("illegal").alias("illegal"), *map(fault, ("blank", "duplicate", "truncated")),
    )
    ways = "array<struct<before:string,after:string,cost:bigint,letters:string>>"
    solved = segments.mapInArrow(_segment_ways, T.StructType([*segments.schema, T.StructField("ways", T._parse_datatype_string(ways))]))
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("long").alias("gaps")
    whole = solved.groupBy("conv_id").agg(gaps, *(F.sum(c).alias(c) for c in _COUNTS[1:]), F.array_sort(F.collect_list(F.struct("segment", "ways"))).alias("segments"))
    kept = T.StructType([f for f in whole.schema if f.name != "segments"])
    return whole.mapInArrow(_whole_ways, kept.add("cost", "long").add("audit", "string"))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after repair: conv_id, ``step`` from 1, role and text.

    A conversation's turns come one after the other in one partition; its plan
    comes first, and the turns pass by without being gathered.
    """
    none = lambda kind: F.lit(None).cast(kind)
    rows = _filled(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", "text")
    first = plans.select("conv_id", F.lit(0).alias("kind"), none(turns.schema["turn"].dataType).alias("turn"), none("string").alias("role"), none("binary").alias("digest"), F.col("audit").alias("text"))
    ordered = first.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "role", "digest")
    out = T.StructType([turns.schema["conv_id"], T.StructField("step", T.IntegerType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, step, role = "", 0, 0, ""
        for batch in batches:
            source, steps, roles, texts = [], [], [], []

            def put(row: int, own: str, text: str) -> None:
                nonlocal step, role
                step, role = step + 1, own[:1]
                for column, value in zip((source, steps, roles, texts), (row, step, own, text)):
                    column.append(value)

            def insert(row: int) -> None:
                nonlocal at
                while audit[at : at + 1] == "I":
                    at += 1
                    put(row, _ROLES[_NEXT[role][-1]], "")

            for row, (kind, own, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("kind", "role", "text")))):
                if kind == 0:
                    audit, at, step, role = text, 0, 0, ""
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        put(row, own if edit == "K" else _ROLES[_NEXT[role][-1]], text)
                insert(row)
            ids = batch.column("conv_id").take(pa.array(source, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(steps, pa.int32()), pa.array(roles, pa.string()), pa.array(texts, pa.string())], out.names)

    return ordered.select("conv_id", "kind", "role", "text").mapInArrow(run, out)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for the output of
    ``repaired_turns``, read in its order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        row = lambda: pa.RecordBatch.from_pydict({"conv_id": pa.array([current], kind), "repaired_sha256": [digest.hexdigest()]})
        for batch in batches:
            kind = batch.column("conv_id").type
            for conv_id, step, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if step == 1:
                    if digest:
                        yield row()
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
        if digest:
            yield row()

    return repaired.mapInArrow(run, T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())]))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair of every conversation whose conv_id is in ``conversations``,
    with the digest of its repaired turns. One without turns has nothing to repair.

    Null roles and texts count as one space: the text is blank, the role illegal.
    Further columns of ``turns`` are ignored; repeated rows are duplicates.
    """
    plans = materialize(repair_plans(turns), "repairs")
    digests = conversation_digests(repaired_turns(turns, plans))
    found = conversations.select("conv_id").distinct().join(plans, "conv_id", "left").join(digests, "conv_id", "left")
    return found.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*_COUNTS, "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
