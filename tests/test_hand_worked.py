"""Small hand-built inputs whose expected results were worked out by hand.

All rows here are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from alertlake import functions as fn
from alertlake.operators import aggregates
from alertlake.plans import enrich, state
from alertlake.schemas import CRIMES_SCHEMA, RAW_SCHEMA, RUN_LOG_SCHEMA
from alertlake.sources import csv_lines
from alertlake.sources.tables import Table
from tests.made_up_rows import D, T, UTC, alert, crime

def test_window_and_enrichment(enrichment_inputs):
    raw, crimes, log = enrichment_inputs
    start, end = state.batch_window(log, crimes)
    assert (start, end) == (D(2024, 1, 5), D(2024, 1, 7))
    out = {r["event_id"]: r for r in enrich.enrich_events(raw, crimes, start, end).collect()}
    assert sorted(out) == ["A", "B", "C", "D", "E"]
    # A: 10:00 is 'late night'; busiest hour has 2 homicides (01:xx), not the day's 3; street replaces block.
    assert (out["A"]["day_type"], out["A"]["hour_category"], out["A"]["block"], out["A"]["homicides"],
            out["A"]["is_homicide"]) == ("weekend", "late night", "W ELM ST", 2, True)
    # B: three-digit house number leaves a leading space, so no match; 19:00 is 'morning'.
    assert (out["B"]["hour_category"], out["B"]["block"], out["B"]["homicides"]) == ("morning", "800 W ELM ST", 0)
    # C: NULL ward never joins.
    assert (out["C"]["hour_category"], out["C"]["homicides"], out["C"]["is_homicide"]) == ("early morning", 0, False)
    # D: the later load survives.
    assert (out["D"]["day_type"], out["D"]["rounds_fired"]) == ("weekday", 5)
    # E: NULL weekday and hour take the ELSE branches; short block.
    assert (out["E"]["day_type"], out["E"]["hour_category"], out["E"]["block"]) == ("weekend", "late night", "ELM")


def test_corrected_enrichment(spark, enrichment_inputs):
    raw, crimes, _ = enrichment_inputs
    raw = raw.union(spark.createDataFrame([alert("H", D(2024, 1, 5), "11200 W ELM ST", 2, 6, 22, 1, 1)], RAW_SCHEMA))
    out = {r["event_id"]: r for r in enrich.enrich_events_corrected(raw, crimes, D(2024, 1, 5), D(2024, 1, 7)).collect()}
    assert (out["A"]["homicides"], out["A"]["block"], out["A"]["hour_category"]) == (3, "1200 W ELM ST", "morning")
    # A five-digit house number matches once the leading space is removed.
    assert (out["H"]["homicides"], out["H"]["block"]) == (3, "11200 W ELM ST")
    # The 6th character on of '800 W ELM ST' is ' ELM ST': trimmed, it still differs from 'W ELM ST'.
    assert out["B"]["homicides"] == 0 and out["B"]["hour_category"] == "late afternoon"


def test_lenient_casts(spark):
    texts = ["12", "12.7", "-12.7", " 7 ", "1e2", "x", "", "NaN", "3000000000", None, "2147483647", "-2147483648.9"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fn.lenient_int("t")).collect()]
    assert got == [12, 12, -12, 7, 100, None, None, None, None, None, 2147483647, -2147483648]
    dbl = [r[0] for r in spark.createDataFrame([("0",), ("41,7812",), (" 41.5 ",), ("N/A",)], "t string")
           .select(fn.lenient_double("t")).collect()]
    assert dbl == [0.0, None, 41.5, None]


def test_wallclock_and_day_parsing(spark):
    texts = ["2024-07-02T15:33:44.000", "2024-13-40T25:61:00.000", "", None, "2024-07-02T00:00:00",
             "2024-07-02 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(fn.wallclock_timestamp("t"), fn.day_from_prefix("t")).collect()
    assert rows[0][0] == T(2024, 7, 2, 15, 33, 44) and rows[0][1] == D(2024, 7, 2)
    assert rows[1][0] is None and rows[1][1] is None
    assert rows[2][0] is None and rows[3][0] is None
    assert rows[4][0] == T(2024, 7, 2)
    assert rows[5][0] is None and rows[5][1] == D(2024, 7, 2)


def test_hour_and_day_labels(spark):
    df = spark.createDataFrame([(h,) for h in [None, 0, 3, 4, 8, 10, 11, 19, 12, 16, 18, 20, 23, 24, -1]], "h long")
    got = [r[0] for r in df.select(fn.hour_category("h")).collect()]
    assert got == ["late night", "late night", "late night", "early morning", "morning", "late night", "morning",
                   "morning", "afternoon", "late afternoon", "late afternoon", "evening", "evening",
                   "late night", "late night"]
    days = [r[0] for r in spark.createDataFrame([(d,) for d in [1, 5, 6, 7, None, 9]], "d long")
            .select(fn.day_type("d")).collect()]
    assert days == ["weekday", "weekday", "weekend", "weekend", "weekend", "weekend"]


def test_partition_watermark(spark, scratch_dir):
    t = Table(spark, os.path.join(scratch_dir, "raw"), RAW_SCHEMA, "event_date")
    assert state.partition_watermark(t) == (D(2017, 1, 1), False)
    rows = [alert("A", D(2024, 1, 2), "1200 W ELM ST", 2, 1, 1, 1, 1),
            alert("B", D(2024, 1, 5), "1200 W ELM ST", 2, 1, 1, 1, 1)]
    df = spark.createDataFrame(rows, RAW_SCHEMA).union(
        spark.createDataFrame(rows[:1], RAW_SCHEMA).withColumn("event_date", F.lit(None).cast("date")))
    t.append(df)
    assert state.partition_watermark(t) == (D(2024, 1, 5), True)


def test_batch_window_cases(spark):
    crimes = spark.createDataFrame([crime(T(2024, 1, 9, 3, 0), "THEFT", "012XX W ELM ST", 2)], CRIMES_SCHEMA)
    empty_log = spark.createDataFrame([], RUN_LOG_SCHEMA)
    assert state.batch_window(empty_log, crimes) == (D(2017, 1, 13), D(2024, 1, 9))
    log = spark.createDataFrame([(D(2024, 1, 6), D(2024, 1, 5)), (D(2024, 1, 7), D(2024, 1, 3))], RUN_LOG_SCHEMA)
    assert state.batch_window(log, crimes)[0] == D(2024, 1, 5)
    nulls = spark.createDataFrame([(D(2024, 1, 6), None)], RUN_LOG_SCHEMA)
    assert state.batch_window(nulls, crimes)[0] is None
    assert state.batch_window(log, crimes.limit(0))[1] is None


def test_collect_limited_bounds_hot_keys(spark):
    df = spark.createDataFrame([("hot", T(2024, 1, 1, i % 24, tzinfo=UTC)) for i in range(200)]
                               + [("cold", T(2024, 1, 1, tzinfo=UTC))], "k string, ts timestamp")
    out = {r["k"]: r["v"] for r in aggregates.collect_limited(df, "k", "ts", 3, "v").collect()}
    assert len(out["hot"]) == 3 and len(out["cold"]) == 1


def test_strict_csv(spark):
    header = ",".join(RAW_SCHEMA.fieldNames())
    good = ('2024-01-01 00:35:18,2024-01-01,"8300 S HARRIV, AVE",51657,47,TEMGARKAL,2,16,SA1,1,2,0,'
            'SINGLE GUNSHOT,NA,19,10,41.697361,-87.554018,2024-01-02 22:00:00 UTC')
    short = "2024-01-01 00:35:18,2024-01-01,8300 S HARRIV AVE,51657,47,TEMGARKAL,2,16,SA2,1,2,0,SINGLE,1,19,10,41.6"
    split = '2024-01-01 00:35:18,2024-01-01,"8300 S'
    lines = spark.createDataFrame([
        (1, 1, header), (1, 2, good),
        (2, 1, good.replace("SA1", "SA3")), (2, 2, short),
        (3, 1, split), (3, 2, 'HARRIV AVE",51657'),
        (4, 1, good.replace("51657", "5x657")),
    ], "file_id long, line_no int, line string")
    parsed = csv_lines.parse_lines(lines, RAW_SCHEMA)
    refused = sorted(r["file_id"] for r in csv_lines.refused_files(parsed).collect())
    assert refused == [2, 3, 4]
    rows = csv_lines.accepted_records(parsed, RAW_SCHEMA).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["block"] == "8300 S HARRIV, AVE" and r["rounds"] is None and r["unique_id"] == "SA1"
    assert r["server_timestamp"] == T(2024, 1, 2, 22, 0)  # collected in the session's zone, UTC here
    assert r["timestamp"] == T(2024, 1, 1, 0, 35, 18)


def test_max_of_each_mixes_types_and_empty_parts(spark):
    nums = spark.createDataFrame([(1,), (7,), (None,)], "x int")
    words = spark.createDataFrame([("b",), ("a",)], "w string")
    none = spark.createDataFrame([], "d date")
    row = aggregates.max_of_each((nums, F.col("x"), "top_x"), (words, F.col("w"), "top_w"),
                                 (none, F.col("d"), "top_d")).collect()
    assert [tuple(r) for r in row] == [(7, "b", None)]
