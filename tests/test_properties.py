"""Properties of the curate and ingest jobs, failure cases, and plan shape.

All rows here are made up for the tests."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from alertlake.plans import enrich
from alertlake.schemas import CLEAN_SCHEMA, conform
from alertlake.sources.tables import Table
from tests.made_up_rows import D, T, clean_row

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def files_by_partition(table: Table) -> dict:
    out = {}
    for name in table.partition_dirs():
        folder = f"{table.path}/{name}"
        out[name] = sorted((f, os.stat(os.path.join(folder, f)).st_mtime_ns)
                           for f in table.fs.list_files(folder) if not f.startswith(("_", ".")))
    return out


def test_two_windows_equal_one(spark, scratch_dir, enrichment_inputs):
    raw, crimes, _ = enrichment_inputs
    whole = rows(enrich.enrich_events(raw, crimes, D(2024, 1, 5), D(2024, 1, 8)))
    parts = []
    for start, end in [(D(2024, 1, 5), D(2024, 1, 6)), (D(2024, 1, 7), D(2024, 1, 8))]:
        parts += enrich.enrich_events(raw, crimes, start, end).collect()
    # An alert only meets the counts of its own day, which every window starting on or before that
    # day includes, and no id here is stored on days of both windows, so the bags agree.
    assert sorted(map(tuple, parts), key=repr) == whole


def test_enrichment_ignores_time_zone_and_partitioning(spark, enrichment_inputs):
    raw, crimes, _ = enrichment_inputs
    expected = rows(enrich.enrich_events(raw, crimes, D(2024, 1, 5), D(2024, 1, 7)))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        got = rows(enrich.enrich_events(raw.repartition(5), crimes.repartition(3), D(2024, 1, 5), D(2024, 1, 7)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == expected


def test_null_required_id_fails(spark, scratch_dir):
    loose = Ty.StructType([Ty.StructField(f.name, f.dataType, True) for f in CLEAN_SCHEMA.fields])
    df = spark.createDataFrame([clean_row("A", D(2024, 1, 5), 1), clean_row("B", D(2024, 1, 5), 1)], loose)
    df = df.withColumn("event_id", F.when(F.col("event_id") == "B", F.lit(None)).otherwise(F.col("event_id")))
    with pytest.raises(Exception, match="NULL in required field event_id"):
        conform(df, CLEAN_SCHEMA).collect()
