"""Find secrets in texts, linking the parts of multipart credentials.

Passwords assigned to a name, access keys and long hexadecimal strings are
reported wherever they stand. Weaker candidates, such as a user name, a bare
random-looking token or a service address, say little alone. They are reported
only where complementary parts lie close together in the same paragraph, found
by joining the candidates' intervals.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.llm.tables import add_column, read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

IDENTIFIER = re.compile(r"""\b(?:user(?:_?name)?|login|client_?id|account_?id|(?:access_?)?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""", re.IGNORECASE | re.ASCII)
BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}")
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""")
PARAGRAPH = re.compile(r"\n[\x20\t]*\n")

#: Kinds in the order in which spans with an equal start are listed.
KINDS = ("assign", "access", "hex", "identifier", "bare", "endpoint")
BASE_KINDS = KINDS[:3]
REACH = 200

SPANS = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def base_spans(text: str) -> list[Span]:
    """Secrets that need no context."""
    found = [Span(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [Span(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


class Intervals:
    """Disjoint or equal-kind spans, asked whether one lies near another span."""

    def __init__(self, spans: list[Span]):
        spans = sorted(spans)
        self.starts = [s.start for s in spans]
        self.ends, most = [], 0
        for s in spans:
            most = max(most, s.end)
            self.ends.append(most)

    def meet(self, low: int, high: int) -> bool:
        """Whether any span has a character in [low, high)."""
        at = bisect_left(self.starts, high) - 1
        return at >= 0 and self.ends[at] > low


def linked_spans(text: str, base: list[Span], reach: int = REACH) -> list[Span]:
    """Weak candidates whose complementary parts stand within ``reach``
    characters in the same paragraph: a user or key id beside a secret, a bare
    token beside an id, a service address beside both."""
    taken = Intervals(base)
    weak = lambda pattern, kind: [s for m in pattern.finditer(text) if not taken.meet(*(s := Span(m.start(), m.end(), kind))[:2])]
    names = weak(IDENTIFIER, "identifier")
    ids = Intervals(names + [s for s in base if s.kind == "access"])
    if not ids.starts:
        return []
    breaks = [m.start() for m in PARAGRAPH.finditer(text)]

    def scope(s: Span) -> tuple[int, int]:
        at = bisect_right(breaks, s.start)
        return max(s.start - reach, breaks[at - 1] if at else 0), min(s.end + reach, breaks[at] if at < len(breaks) else len(text))

    named = Intervals(names)
    tokens = [s for s in weak(BARE, "bare") if not named.meet(s.start, s.end) and ids.meet(*scope(s))]
    secrets = Intervals(tokens + [s for s in base if s.kind != "access"])
    found = tokens + [s for s in names if secrets.meet(*scope(s))]
    return found + [s for s in weak(ENDPOINT, "endpoint") if ids.meet(*scope(s)) and secrets.meet(*scope(s))]


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", reach: int = REACH) -> DataFrame:
    """``docs`` with an array column ``into`` of secret spans (kind, start and
    end in code points, end exclusive) by start, then kind. Null texts count as
    empty. Whole texts are searched."""

    def spans(body: str | None) -> list[dict]:
        base = base_spans(body or "")
        found = base + linked_spans(body or "", base, reach)
        return [s._asdict() for s in sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))]

    return add_column(docs, into, SPANS, lambda: lambda batch: [spans(t) for t in batch.column(text).to_pylist()], text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(spans, lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))
