"""Column expressions used across the jobs.

Every function returns a ``Column`` built from built-in Spark expressions, so it
runs inside whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# Feed event time: yyyy-MM-ddTHH:mm:ss with an optional fraction of up to 6 digits.
WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# Decimal number text: optional surrounding spaces, sign, fraction and exponent.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
COMPACT_DAY_PATTERN = r"^\d{8}\z"
NULL_PARTITION_MARKER = "__NULL__"

# Weekday codes of the feed (1 = Sunday) that count as weekdays.
WEEKDAY_CODES = (1, 2, 3, 4, 5)

# Ordered hour buckets of the curated table; the first match wins, other hours
# (and NULL) are 'late night'. 19 sits in 'morning' and 10 in no bucket.
HOUR_BUCKETS = (
    ("early morning", (4, 5, 6, 7)),
    ("morning", (8, 9, 11, 19)),
    ("afternoon", (12, 13, 14, 15)),
    ("late afternoon", (16, 17, 18, 19)),
    ("evening", (20, 21, 22, 23)),
)
# The evident intent: 10 is morning and 19 is late afternoon.
CORRECTED_HOUR_BUCKETS = (
    ("early morning", (4, 5, 6, 7)),
    ("morning", (8, 9, 10, 11)),
    ("afternoon", (12, 13, 14, 15)),
    ("late afternoon", (16, 17, 18, 19)),
    ("evening", (20, 21, 22, 23)),
)
DEFAULT_HOUR_LABEL = "late night"

STATUS_PREFIX = "Pipeline has successfully executed, most recent data inserted is from "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(c: str | Column) -> Column:
    """Text read as a finite decimal number (surrounding spaces and an exponent
    allowed); NULL when unreadable, NaN or infinite."""
    s = _col(c)
    d = s.try_cast("double")
    return F.when(s.rlike(DECIMAL_PATTERN) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def lenient_int(c: str | Column) -> Column:
    """Text read as a decimal number and truncated toward zero into a 32-bit
    integer, returned as bigint; NULL when unreadable, NaN or out of range."""
    d = lenient_number(c)
    t = F.when((d > F.lit(INT32_MIN - 1)) & (d < F.lit(INT32_MAX + 1)), d).cast("long")
    return t


def lenient_double(c: str | Column) -> Column:
    """Text read as a decimal number; NULL when unreadable."""
    return lenient_number(c)


def wallclock_timestamp(c: str | Column) -> Column:
    """Feed event time text as local wall-clock time, with no zone conversion."""
    s = _col(c)
    return F.when(s.rlike(WALLCLOCK_PATTERN), s.try_cast("timestamp_ntz"))


def wallclock_micros(c: str | Column) -> Column:
    """Wall-clock time as microseconds since the start of 1970 on the same clock, whatever the session's zone."""
    t = _col(c)
    seconds = F.unix_date(t.cast("date")).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def day_from_prefix(c: str | Column) -> Column:
    """The first 10 characters of the text read as yyyy-MM-dd; NULL if invalid."""
    p = F.substring(_col(c), 1, 10)
    return F.when(p.rlike(DAY_PATTERN), p.try_cast("date"))


def after_midnight(c: str | Column, day: dt.date | Column) -> Column:
    """True when the event time text is strictly later than midnight of ``day``."""
    bound = (F.lit(day) if isinstance(day, dt.date) else day).cast("timestamp_ntz")
    return F.coalesce(wallclock_timestamp(c) > bound, F.lit(False))


def street_key(c: str | Column, trim: bool = False) -> Column:
    """The block from its 6th character on: the street without the house number.

    ``trim=False`` keeps leading white space, as alert keys do; ``trim=True``
    removes all leading white space, as crime keys do.
    """
    s = F.substr(_col(c), F.lit(6))
    return F.regexp_replace(s, r"(?U)^\s+", "") if trim else s


def day_type(c: str | Column, codes: Sequence[int] = WEEKDAY_CODES) -> Column:
    """'weekday' for the given weekday codes, else 'weekend' (NULL included)."""
    return F.when(_col(c).isin(*codes), F.lit("weekday")).otherwise(F.lit("weekend"))


def hour_category(c: str | Column, buckets=HOUR_BUCKETS, default: str = DEFAULT_HOUR_LABEL) -> Column:
    """Label of the first bucket holding the hour, else ``default``."""
    h = _col(c)
    expr = None
    for label, hours in buckets:
        expr = (F.when if expr is None else expr.when)(h.isin(*hours), F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def prefer(a: str | Column, b: str | Column) -> Column:
    """``a`` unless it is NULL, then ``b``."""
    return F.coalesce(_col(a), _col(b))


def flag_positive(c: str | Column) -> Column:
    """True when the value is above zero; false otherwise, NULL included."""
    return F.coalesce(_col(c) > 0, F.lit(False))


def geo_point(lon: str | Column, lat: str | Column) -> Column:
    """A (longitude, latitude) record, NULL if either is NULL."""
    lo, la = _col(lon), _col(lat)
    return F.when(lo.isNotNull() & la.isNotNull(),
                  F.struct(lo.alias("longitude"), la.alias("latitude")))


def first_coordinate(c: str | Column) -> Column:
    """Element 0 of ``coordinates`` in a GeoJSON point text, as a number."""
    # In a list of its own, the text must be one whole value: what follows it shows as a second or spoils the list.
    whole = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), "array<struct<coordinates:array<string>>>",
                        {"allowSingleQuotes": "false"})
    return F.when(F.size(whole) == 1, F.get(F.get(whole, 0)["coordinates"], 0).try_cast("double"))


def partition_id(c: str | Column) -> Column:
    """A day as its compact id yyyyMMdd, or the NULL-partition marker."""
    return F.coalesce(F.date_format(_col(c), "yyyyMMdd"), F.lit(NULL_PARTITION_MARKER))


def parse_partition_id(c: str | Column) -> Column:
    """A compact day id yyyyMMdd as a date; NULL for the marker or NULL."""
    s = _col(c)
    return F.when((s != F.lit(NULL_PARTITION_MARKER)) & s.rlike(COMPACT_DAY_PATTERN),
                  F.try_to_date(s, "yyyyMMdd"))


def day_text(c: str | Column) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def fetch_bound(c: str | Column) -> Column:
    """The feed's lower fetch bound for a day: yyyy-MM-ddT00:00:00.000."""
    return F.concat(day_text(c), F.lit("T00:00:00.000"))


def status_message(c: str | Column) -> Column:
    """The ingest status message for the latest loaded day."""
    return F.concat(F.lit(STATUS_PREFIX), day_text(c))
