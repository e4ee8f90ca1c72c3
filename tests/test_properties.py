"""Properties of the value coercions, checked against Python's decimal and
datetime on generated inputs (exact number text, offsets, fractions)."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bandwatch.functions.coercion import iso_instant_utc, to_bigint, to_cents

DECIMALS = st.decimals(min_value=Decimal("-99999999999999.999999"), max_value=Decimal("99999999999999.999999"),
                       places=6, allow_nan=False, allow_infinity=False)


@settings(max_examples=1, deadline=None)
@given(st.lists(DECIMALS, min_size=50, max_size=200))
def test_rounding_matches_half_away_from_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", T.DecimalType(38, 18))]))
    out = df.select("x", to_cents(F.col("x")).alias("c"), to_bigint(F.col("x")).alias("w")).collect()
    for r in out:
        assert r.c == r.x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.w == int(r.x.quantize(Decimal("1"), rounding=ROUND_HALF_UP))


INSTANTS = st.tuples(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2100, 1, 1)),
    st.sampled_from(["", "Z", "+00:00", "-03:00", "+05:30", "+14:00", "-12:00"]),
    st.sampled_from([0, 1, 3, 6]),
)


def render(moment: dt.datetime, zone: str, digits: int) -> str:
    text = moment.strftime("%Y-%m-%dT%H:%M:%S")
    if digits:
        text += "." + f"{moment.microsecond:06d}"[:digits]
    return text + zone


def expected_utc(text: str) -> dt.datetime:
    parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


@settings(max_examples=1, deadline=None)
@given(st.lists(INSTANTS, min_size=50, max_size=200))
def test_iso_instants_match_python(spark, instants):
    texts = [render(*i) for i in instants]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", iso_instant_utc(F.col("t")).alias("u")).collect():
        assert r.u == expected_utc(r.t), r.t
