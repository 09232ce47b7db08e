"""Jobs with no SQL statement, checked against plain Python over the same rows
or by an exact round trip. Rows built here are made up for the tests."""

import csv
import datetime as dt
import io
import math
import os

import pytest
from pyspark.sql import functions as F

from alertlake import entrypoints as ep
from alertlake.plans import enrich, reports
from alertlake.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_SCHEMA, RUN_LOG_SCHEMA, schema_from_fields
from alertlake.sources.tables import Table
from tests.made_up_rows import D, T, UTC, clean_row

NOW = T(2024, 2, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_clean_drift_report_matches_python(spark, data):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    start, end = ep.BACKFILL_WINDOW
    fresh_df = enrich.enrich_events(ep.raw_alerts(spark, folder), ep.crimes(spark, folder), start, end)
    stored_df = ep.alert_history(spark, folder).where(F.col("event_date").between(start, end))
    fresh = {r["event_id"]: r.asDict() for r in fresh_df.collect()}
    stored = {}
    for r in stored_df.collect():
        stored.setdefault(r["event_id"], []).append(r.asDict())
    values = [c for c in CLEAN_COLUMNS if c != "event_id"]
    expected = {}
    for eid in set(fresh) | set(stored):
        mine, theirs = fresh.get(eid), stored.get(eid, [])
        if mine is None:
            expected[eid] = ("extra", [], len(theirs))
        elif not theirs:
            expected[eid] = ("missing", [], 0)
        else:
            cols = [c for c in values if any(not same(mine[c], s[c]) for s in theirs)]
            if cols:
                expected[eid] = ("changed", cols, len(theirs))
    got = {r["event_id"]: (r["status"], list(r["columns"]), r["stored_rows"])
           for r in reports.clean_drift_report(fresh_df, stored_df).collect()}
    assert got == expected
    assert {s for s, _, _ in got.values()} >= ({"missing", "changed"} if data == "sf0.01" else {"changed"})


def csv_text(value) -> str:
    if value is None:
        return "NA"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            return value.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S") + " UTC"
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, dt.date):
        return value.isoformat()
    return repr(value) if isinstance(value, float) else str(value)


def test_created_tables_match_declared_fields(spark, folder, scratch_dir):
    fields = [r.asDict() for r in ep.table(spark, folder, "table_fields").collect()]
    declared = {"raw_alerts": (RAW_SCHEMA, "event_date"), "alert_history": (CLEAN_SCHEMA, "event_date"),
                "run_log": (RUN_LOG_SCHEMA, None)}
    for name, (library_schema, partition) in declared.items():
        recs = [f for f in fields if f["table_name"] == name]
        schema, part = schema_from_fields(recs)
        assert part == partition
        assert [(f.name, f.dataType, f.nullable) for f in schema.fields] == \
               [(f.name, f.dataType, f.nullable) for f in library_schema.fields]
        assert all(f.metadata.get("comment") for f in schema.fields)
        table = Table(spark, os.path.join(scratch_dir, name), schema, part)
        table.create()
        table.create()
        stored = Table.load(spark, table.path)
        assert (stored.schema, stored.partition_by) == (schema, part)  # types, required fields and descriptions
        empty = stored.read()
        assert empty.count() == 0 and empty.schema.fieldNames() == schema.fieldNames()
        Table(spark, table.path, RUN_LOG_SCHEMA if name != "run_log" else RAW_SCHEMA, None).create()  # an existing table stays as it is
        assert Table.load(spark, table.path).schema == schema
    out = ep.create_table(spark, folder)
    assert out.count() == len(fields)


def test_a_write_without_a_required_value_changes_nothing(spark, scratch_dir):
    table = Table(spark, os.path.join(scratch_dir, "clean"), CLEAN_SCHEMA, "event_date")
    table.append(spark.createDataFrame([clean_row("A", D(2024, 1, 1), 1)], CLEAN_SCHEMA))
    nameless = table.read().withColumn("event_id", F.lit(None).cast("string"))
    for write in (table.append, lambda rows: table.replace_partitions(rows, ["2024-01-01"], "test")):
        with pytest.raises(Exception, match="NULL in required field event_id"):
            write(nameless)
        assert [r["event_id"] for r in table.read().collect()] == ["A"]


def test_csv_writer_round_trips_through_the_strict_loader(spark, scratch_dir, enrichment_inputs):
    from alertlake.sources import csv_lines
    raw, _, _ = enrichment_inputs
    out = os.path.join(scratch_dir, "csv")
    csv_lines.write_csv(raw.coalesce(1), out)
    lines = []
    for file_id, name in enumerate(sorted(f for f in os.listdir(out) if f.endswith(".csv")), start=1):
        with open(os.path.join(out, name)) as handle:
            lines += [(file_id, i, text) for i, text in enumerate(handle.read().splitlines(), start=1)]
    parsed = csv_lines.parse_lines(spark.createDataFrame(lines, "file_id long, line_no int, line string"),
                                   RAW_SCHEMA)
    assert csv_lines.refused_files(parsed).count() == 0
    got = csv_lines.accepted_records(parsed, RAW_SCHEMA).drop("file_id")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_feed_landing_lag_matches_exact_quantiles(spark, data):
    from zoneinfo import ZoneInfo
    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    feed = ep.feed_records(spark, folder)
    zone = ZoneInfo(reports.FEED_ZONE)
    groups = {}
    texts = feed.select("landed_file", "date", "landed_at",
                        F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$").alias("ok")).collect()
    for r in texts:
        if not r["ok"]:
            continue
        try:
            event = dt.datetime.fromisoformat(r["date"])
        except ValueError:
            continue
        lag = (r["landed_at"].replace(tzinfo=UTC) - event.replace(tzinfo=zone)).total_seconds() / 60
        groups.setdefault((r["landed_file"], event.date()), []).append(lag)
    got = {(r["landed_file"], r["event_date"]): r for r in reports.feed_landing_lag(feed).collect()}
    assert set(got) == set(groups)
    for k, lags in groups.items():
        lags.sort()
        row = got[k]
        assert row["records"] == len(lags) and row["lag_max_minutes"] == pytest.approx(lags[-1])
        for p, name in ((0.5, "lag_median_minutes"), (0.95, "lag_p95_minutes")):
            # The smallest value with at least p of the group at or below.
            assert row[name] == pytest.approx(lags[math.ceil(p * len(lags) - 1e-9) - 1]), (k, name)
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        elsewhere = {(r["landed_file"], r["event_date"]): r for r in reports.feed_landing_lag(feed).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == got


def _revisions_by_python(rows):
    """Plain Python version: distinct loads per id, sorted by load time then values (NULLs
    first), compared pairwise."""
    fields = reports.REVISED_FIELDS

    def key(load):
        return tuple((v is not None, v) for v in [load["server_timestamp"]] + [load[c] for c in fields])

    by_id = {}
    for r in {tuple(sorted(r.items(), key=lambda kv: kv[0])) for r in rows}:
        r = dict(r)
        by_id.setdefault(r["unique_id"], []).append(r)
    out = set()
    for uid, loads in by_id.items():
        loads.sort(key=key)
        for n in range(1, len(loads)):
            prev, cur = loads[n - 1], loads[n]
            changed = tuple(c for c in fields if not same(prev[c], cur[c]))
            if changed:
                out.add((uid, n + 1, prev["server_timestamp"], cur["server_timestamp"], changed))
    return out


@pytest.mark.parametrize("bucket_seconds", [1, 60, 3600])
def test_alert_revision_history_matches_python(spark, bucket_seconds):
    # Made-up loads: one id reloaded across many one-second buckets, exact repeats, two different
    # loads stamped with the same instant, NULL values and NULL load times, and a NULL id.
    base = dict(zip(RAW_SCHEMA.fieldNames(), [None] * len(RAW_SCHEMA)))
    t0 = dt.datetime(2024, 3, 1, 12, 0, 0, tzinfo=UTC)
    rows = []
    for i in range(12):
        rows.append({**base, "unique_id": "A1", "server_timestamp": t0 + dt.timedelta(seconds=i // 2),
                     "rounds": i // 3, "block": "001XX W MAIN ST" if i % 4 else None, "ward": 7})
    rows.append(dict(rows[3]))
    rows += [
        {**base, "unique_id": "B2", "server_timestamp": t0, "rounds": 1, "latitude": 41.8},
        {**base, "unique_id": "B2", "server_timestamp": t0, "rounds": 1, "latitude": 41.8},
        {**base, "unique_id": "B2", "server_timestamp": t0 + dt.timedelta(hours=5), "rounds": 1, "latitude": 41.8},
        {**base, "unique_id": "C3", "server_timestamp": None, "rounds": 2},
        {**base, "unique_id": "C3", "server_timestamp": t0, "rounds": 3},
        {**base, "unique_id": None, "server_timestamp": t0, "rounds": 1},
        {**base, "unique_id": None, "server_timestamp": t0 + dt.timedelta(minutes=3), "rounds": 4},
    ]
    raw = spark.createDataFrame([tuple(r[c] for c in RAW_SCHEMA.fieldNames()) for r in rows], RAW_SCHEMA)
    got = {(r["unique_id"], r["load_number"], r["previous_load_time"], r["load_time"], tuple(r["changed_fields"]))
           for r in reports.alert_revision_history(raw, bucket_seconds).collect()}
    # Collected timestamps come back as naive UTC wall-clock times (session time zone UTC).
    naive = [{k: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for k, v in r.items()} for r in rows]
    want = _revisions_by_python(naive)
    assert got == want
    assert ("C3", 2, None, t0.replace(tzinfo=None), ("rounds",)) in got
    assert not any(g[0] == "B2" for g in got)


def test_alert_revision_history_over_raw_table(spark, folder):
    raw = ep.raw_alerts(spark, folder)
    got = {(r["unique_id"], r["load_number"], r["previous_load_time"], r["load_time"], tuple(r["changed_fields"]))
           for r in ep.alert_revision_history(spark, folder).collect()}
    assert got == _revisions_by_python([r.asDict() for r in raw.collect()])
