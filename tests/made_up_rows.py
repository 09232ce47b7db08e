"""Small made-up rows shared by the tests: crimes, raw alerts and clean rows.

None of these rows is real data; they are made up for the tests."""

import datetime as dt

from alertlake.schemas import CRIMES_SCHEMA, RAW_SCHEMA, RUN_LOG_SCHEMA

D = dt.date
T = dt.datetime
UTC = dt.timezone.utc


def crime(ts, primary_type, block, ward, district=1):
    return (1, "C", ts, block, "0110", primary_type, "", "", False, False, 1, district, ward, 1, 41.0, -87.0,
            T(2024, 2, 1, tzinfo=UTC))


def alert(uid, day, block, ward, dow, hour, rounds, load, district=1):
    ts = T(day.year, day.month, day.day, hour if hour is not None else 0, 0)
    return (ts, day, block, 60601, ward, "AREA", "1", district, uid, day.month, dow, hour, "SINGLE GUNSHOT",
            rounds, 1, 1, 41.7, -87.6, T(2024, 1, 10 + load, tzinfo=UTC))


def clean_row(eid, day, value):
    return (eid, None, day, None, None, None, None, None, None, None, None, value, None, None, None, None,
            None, None, None, None, None, 0, False)


def enrichment_rows(spark):
    """Raw alerts, crimes and a run log of one made-up week (see the enrichment tests)."""
    crimes = spark.createDataFrame([
        crime(T(2024, 1, 5, 1, 10), "HOMICIDE", "012XX W ELM ST", 2),
        crime(T(2024, 1, 5, 1, 40), "HOMICIDE", "099XX W ELM ST", 2),
        crime(T(2024, 1, 5, 22, 0), "HOMICIDE", "012XX W ELM ST", 2),
        crime(T(2024, 1, 7, 9, 0), "THEFT", "012XX W ELM ST", 2),
    ], CRIMES_SCHEMA)
    raw = spark.createDataFrame([
        alert("A", D(2024, 1, 5), "1200 W ELM ST", 2, 6, 10, 1, 1),
        alert("B", D(2024, 1, 5), "800 W ELM ST", 2, 6, 19, 2, 1),
        alert("C", D(2024, 1, 5), "1200 W ELM ST", None, 6, 4, 1, 1),
        alert("D", D(2024, 1, 7), "1200 W ELM ST", 2, 1, 12, 3, 1),
        alert("D", D(2024, 1, 7), "1200 W ELM ST", 2, 1, 12, 5, 2),
        alert("E", D(2024, 1, 6), "ELM", 2, None, None, 1, 1),
        alert("F", D(2024, 1, 4), "1200 W ELM ST", 2, 5, 20, 1, 1),
        alert("G", D(2024, 1, 8), "1200 W ELM ST", 2, 2, 20, 1, 2),
    ], RAW_SCHEMA)
    log = spark.createDataFrame([(D(2024, 1, 6), D(2024, 1, 5))], RUN_LOG_SCHEMA)
    return raw, crimes, log
