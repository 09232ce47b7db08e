"""The lenient casts agree with plain Python parsing on generated text."""

import datetime as dt
import math
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from alertlake import functions as fn

DECIMAL = re.compile(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *")
WALLCLOCK = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?")


def py_number(text):
    if text is None or not DECIMAL.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def py_int(text):
    value = py_number(text)
    if value is None or not (-2147483649 < value < 2147483648):
        return None
    return int(value)


def py_wallclock(text):
    m = None if text is None else WALLCLOCK.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    micros = int((m.group(7) or ".")[1:].ljust(6, "0"))
    try:
        return dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None


numbers = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE dfxN,a", max_size=10),
    st.integers(-5_000_000_000, 5_000_000_000).map(str),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.builds(lambda a, b: f"{' ' * a}{b}{' ' * a}", st.integers(0, 2), st.decimals(places=3).map(str)),
)
times = st.one_of(
    st.none(),
    st.text(alphabet="0123456789-T:. ", max_size=26),
    st.builds(lambda y, mo, d, h, mi, s, f: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{f}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61),
              st.sampled_from(["", ".000", ".5", ".123456", ".1234567", "Z", "+01:00"])),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=40))
def test_lenient_numbers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(fn.lenient_int("t").alias("i"), fn.lenient_double("t").alias("d")).collect()
    for text, row in zip(texts, got):
        assert row["i"] == py_int(text), text
        assert row["d"] == py_number(text), text


@settings(max_examples=25, deadline=None)
@given(st.lists(times, min_size=1, max_size=40))
def test_wallclock_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fn.wallclock_timestamp(F.col("t"))).collect()]
    assert got == [py_wallclock(t) for t in texts]
