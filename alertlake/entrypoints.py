"""Every job bound to a folder of input tables, with its default parameters.

Each function takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that write (ingest, curate, upsert, repair, streaming) leave the input
folder as it is. The days of their target table that they may change are copied
to a fresh folder under the session's shared checkpoint folder, what they append
goes there too, and they return the whole table as it stands afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake import functions as fn
from alertlake.operators import aggregates, merge, projection
from alertlake.plans import enrich, incidents, ingest, normalize, reports, state
from alertlake.plans import curate as curate_plan
from alertlake.schemas import (
    CLEAN_SCHEMA, CRIMES_SCHEMA, FEED_COLUMNS, RAW_SCHEMA, RUN_LOG_SCHEMA, conform, schema_from_fields,
)
from alertlake.session import work_dir
from alertlake.sources.tables import LayeredTable, Table
from alertlake.streaming import curate as stream_curate_mod
from alertlake.streaming import ingest as stream_ingest_mod

# Default parameters: a fixed load clock and run day, and the windows used
# when a job is run over the whole input folder.
NOW = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
TODAY = dt.date(2025, 1, 1)
CRIMES_FROM = dt.date(2024, 1, 1)
HOMICIDES_SINCE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
RAW_WINDOW = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))
MERGE_WINDOW = (dt.date(2024, 3, 1), dt.date(2024, 4, 30))
BACKFILL_WINDOW = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))
LIMITED_LOADS = 1
TOP_BLOCKS = 10


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_alerts(spark, folder):
    return table(spark, folder, "raw_alerts").select(*RAW_SCHEMA.fieldNames())


def crimes(spark, folder):
    return table(spark, folder, "crimes").select(*CRIMES_SCHEMA.fieldNames())


def feed_records(spark, folder):
    return table(spark, folder, "feed_records")


def alert_history(spark, folder):
    return table(spark, folder, "alert_history").select(*CLEAN_SCHEMA.fieldNames())


def run_log(spark, folder):
    return table(spark, folder, "run_log").select(*RUN_LOG_SCHEMA.fieldNames())


def curate_window(spark, folder) -> tuple[dt.date | None, dt.date | None]:
    return state.batch_window(run_log(spark, folder), crimes(spark, folder))


def raw_target(spark: SparkSession, folder: str, changing=None) -> LayeredTable:
    """The raw table to append to, or to rewrite the days in that ``changing`` picks."""
    return LayeredTable(spark, work_dir(spark, "raw_alerts"), RAW_SCHEMA, "event_date", raw_alerts(spark, folder), changing)


def ingest_target(spark: SparkSession, folder: str) -> LayeredTable:
    """The raw table for an ingest, which takes its watermark from the latest day folder."""
    latest = raw_alerts(spark, folder).agg(F.max("event_date")).first()[0]
    return raw_target(spark, folder, F.col("event_date") == F.lit(latest))


def clean_target(spark: SparkSession, folder: str, changing) -> LayeredTable:
    return LayeredTable(spark, work_dir(spark, "alert_history"), CLEAN_SCHEMA, "event_date", alert_history(spark, folder), changing)


def copy_run_log(spark, folder) -> str:
    path = work_dir(spark, "run_log")
    run_log(spark, folder).coalesce(1).write.parquet(path)
    return path


# ---- projections and filters ----------------------------------------------------

def filter_after_watermark(spark, folder):
    wm = state.watermark_frame(raw_alerts(spark, folder)).first()[0]
    return projection.filter_after_watermark(feed_records(spark, folder), wm)


def reorder_columns(spark, folder):
    return normalize.reorder_columns(feed_records(spark, folder))


def drop_columns(spark, folder):
    return normalize.kept_columns(feed_records(spark, folder))


def drop_incomplete(spark, folder):
    return normalize.complete_records(feed_records(spark, folder))


def rename_project(spark, folder):
    return projection.rename_to_clean(raw_alerts(spark, folder))


def filter_date_from(spark, folder):
    return projection.filter_date_from(crimes(spark, folder), CRIMES_FROM)


def filter_date_between(spark, folder):
    return projection.filter_date_between(raw_alerts(spark, folder), *RAW_WINDOW)


def mask_columns(spark, folder):
    return projection.masked_crimes(crimes(spark, folder))


def select_except(spark, folder):
    return projection.select_except(raw_alerts(spark, folder), "area")


def expand_struct(spark, folder):
    return projection.expand_struct(crimes(spark, folder))


# ---- composite jobs ---------------------------------------------------------------

def normalize_feed(spark, folder):
    return normalize.normalize_feed(feed_records(spark, folder), NOW)


def enrich_events(spark, folder):
    start, end = curate_window(spark, folder)
    return enrich.enrich_events(raw_alerts(spark, folder), crimes(spark, folder), start, end)


def enrich_events_corrected(spark, folder):
    start, end = curate_window(spark, folder)
    return enrich.enrich_events_corrected(raw_alerts(spark, folder), crimes(spark, folder), start, end)


def ingest_incremental(spark, folder):
    raw = ingest_target(spark, folder)
    ingest.ingest_incremental(spark, feed_records(spark, folder), raw, NOW)
    return raw.read()


def ingest_status(spark, folder):
    """Run the scheduled ingest and return its one-row report."""
    result = ingest.ingest_incremental(spark, feed_records(spark, folder), ingest_target(spark, folder), NOW)
    return ingest.status_report(spark, result)


def ingest_json_pages(spark, folder):
    raw = raw_target(spark, folder)
    ingest.ingest_pages(spark, table(spark, folder, "feed_pages"), raw, NOW,
                        work_dir(spark, "quarantine"))
    return raw.read()


def ingest_missed_records(spark, folder):
    raw = raw_target(spark, folder)
    ingest.ingest_missed_records(spark, feed_records(spark, folder), raw, NOW)
    return raw.read()


def window_target(spark, folder, start, end):
    """The clean table and the run log for a curate of the days from ``start`` to ``end``."""
    return clean_target(spark, folder, F.col("event_date").between(F.lit(start), F.lit(end))), copy_run_log(spark, folder)


def curate_incremental(spark, folder):
    clean, log = window_target(spark, folder, *curate_window(spark, folder))
    curate_plan.curate_incremental(spark, raw_alerts(spark, folder), crimes(spark, folder),
                                   clean, log, TODAY)
    return clean.read()


def curate_first_run(spark, folder):
    clean = Table(spark, work_dir(spark, "clean"), CLEAN_SCHEMA, "event_date")
    log = work_dir(spark, "run_log")
    curate_plan.curate_incremental(spark, raw_alerts(spark, folder), crimes(spark, folder),
                                   clean.path, log, TODAY)
    return clean.read()


def backfill_window(spark, folder):
    clean, log = window_target(spark, folder, *BACKFILL_WINDOW)
    curate_plan.backfill_window(spark, raw_alerts(spark, folder), crimes(spark, folder),
                                clean, log, *BACKFILL_WINDOW, TODAY)
    return clean.read()


def refresh_changed_homicides(spark, folder):
    cutoff = run_log(spark, folder).agg(F.max("last_cutoff")).first()[0]
    days = curate_plan.changed_homicide_days(crimes(spark, folder), HOMICIDES_SINCE, cutoff) if cutoff else []
    clean = clean_target(spark, folder, F.col("event_date").isin(days))
    curate_plan.refresh_changed_homicides(spark, raw_alerts(spark, folder), crimes(spark, folder), clean,
                                          copy_run_log(spark, folder), HOMICIDES_SINCE)
    return clean.read()


# ---- aggregations, joins and dedup -------------------------------------------------

def agg_conditional_count(spark, folder):
    return enrich.hourly_counts(crimes(spark, folder), state.CURATE_START)


def join_left_multikey(spark, folder):
    counts = enrich.hourly_counts(crimes(spark, folder), state.CURATE_START)
    alerts = raw_alerts(spark, folder).select(
        "unique_id", "event_date", fn.street_key("block").alias("street"), "district", "ward",
        "server_timestamp")
    c = counts.select(F.col("date").alias("_d"), F.col("block").alias("_b"),
                      F.col("district").alias("_di"), F.col("ward").alias("_w"),
                      "event_hour", "homicides")
    j = alerts.join(
        c, (alerts["event_date"] == c["_d"]) & (alerts["street"] == c["_b"])
        & (alerts["district"] == c["_di"]) & (alerts["ward"] == c["_w"]), "left")
    return j.select("unique_id", "event_date", "street", "district", "ward", "server_timestamp",
                    "event_hour", "homicides")


def agg_collapse_fanout(spark, folder):
    counts = enrich.daily_counts(crimes(spark, folder), state.CURATE_START)
    raw = raw_alerts(spark, folder).distinct()
    a = raw.withColumn("_street", fn.street_key("block"))
    c = counts.select(F.col("date").alias("_d"), F.col("street").alias("_s"),
                      F.col("district").alias("_di"), F.col("ward").alias("_w"),
                      F.col("homicides").alias("_h"))
    j = a.join(c, (a["event_date"] == c["_d"]) & (a["_street"] == c["_s"])
               & (a["district"] == c["_di"]) & (a["ward"] == c["_w"]), "left")
    return j.select(*RAW_SCHEMA.fieldNames(), F.coalesce(F.col("_h"), F.lit(0)).cast("long").alias("homicides"))


def dedup_by_key(spark, folder):
    return enrich.dedup_alerts(raw_alerts(spark, folder))


def distinct_rows(spark, folder):
    return aggregates.distinct_rows(raw_alerts(spark, folder))


def collect_limited(spark, folder):
    return aggregates.collect_limited(raw_alerts(spark, folder), "unique_id", "server_timestamp",
                                      LIMITED_LOADS, "loads")


def agg_count(spark, folder):
    return aggregates.row_count(run_log(spark, folder))


def agg_max_date(spark, folder):
    return aggregates.max_of_each(
        (raw_alerts(spark, folder), F.col("event_date"), "max_event_date"),
        (crimes(spark, folder), F.col("date").cast("date"), "max_crime_date"))


def temp_table(spark, folder):
    counts = enrich.hourly_counts(crimes(spark, folder), state.CURATE_START)
    counts.createOrReplaceTempView("incident_counts")
    return spark.table("incident_counts")


# ---- upsert branches ------------------------------------------------------------------

def _merge_inputs(spark, folder):
    start, end = MERGE_WINDOW
    source = enrich.enrich_events(raw_alerts(spark, folder), crimes(spark, folder), start, end)
    return alert_history(spark, folder), source, start, end


def merge_matched_update(spark, folder):
    target, source, start, end = _merge_inputs(spark, folder)
    return merge.matched_update(target, source, "event_id", "event_date", start, end)


def merge_unmatched_insert(spark, folder):
    target, source, start, end = _merge_inputs(spark, folder)
    return merge.unmatched_insert(target, source, "event_id", "event_date", start, end)


def curate_run_summary(spark, folder):
    """What the next curate run's upsert does to the clean table, without writing."""
    start, end = curate_window(spark, folder)
    if start is None or end is None:
        return spark.createDataFrame([], "window_start date, window_end date, source_rows bigint, "
                                         "updated_rows bigint, inserted_rows bigint, untouched_rows bigint")
    source = enrich.enrich_events(raw_alerts(spark, folder), crimes(spark, folder), start, end)
    return merge.upsert_summary(alert_history(spark, folder), source, "event_id", "event_date", start, end)


def merge_upsert(spark, folder):
    start, end = MERGE_WINDOW
    clean = clean_target(spark, folder, F.col("event_date").between(F.lit(start), F.lit(end)))
    source = enrich.enrich_events(raw_alerts(spark, folder), crimes(spark, folder), start, end)
    curate_plan.upsert_window(spark, clean, source, start, end, "merge-upsert")
    return clean.read()


# ---- reports and repairs ----------------------------------------------------------------

def missed_feed_records(spark, folder):
    wm = state.watermark_frame(raw_alerts(spark, folder)).first()[0]
    return reports.missed_feed_records(feed_records(spark, folder), raw_alerts(spark, folder), wm)


def raw_reload_report(spark, folder):
    return reports.raw_reload_report(raw_alerts(spark, folder))


def repair_duplicate_ids(spark, folder):
    days = reports.days_of_repeated_ids(alert_history(spark, folder))
    clean = clean_target(spark, folder, F.col("event_date").isin([d for d in days if d]) | F.lit(None in days) & F.col("event_date").isNull())
    reports.repair_table(clean)
    return clean.read()


def monthly_district_summary(spark, folder):
    return reports.monthly_district_summary(alert_history(spark, folder))


def top_blocks_by_year(spark, folder):
    return reports.top_blocks_by_year(alert_history(spark, folder), TOP_BLOCKS)


def day_hour_profile(spark, folder):
    return reports.day_hour_profile(alert_history(spark, folder))


def crime_latest_versions(spark, folder):
    out = work_dir(spark, "crime_latest_versions")
    reports.crime_latest_versions(crimes(spark, folder)).write.parquet(out)
    return spark.read.schema(CRIMES_SCHEMA).parquet(out)


def landing_file_audit(spark, folder):
    return reports.landing_file_audit(feed_records(spark, folder))


def clean_drift_report(spark, folder):
    start, end = BACKFILL_WINDOW
    fresh = enrich.enrich_events(raw_alerts(spark, folder), crimes(spark, folder), start, end)
    stored = projection.filter_date_between(alert_history(spark, folder), start, end)
    return reports.clean_drift_report(fresh, stored)


def feed_quarantine(spark, folder):
    out = work_dir(spark, "feed_quarantine")
    reports.feed_quarantine(feed_records(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def unprocessed_late_alerts(spark, folder):
    start, _ = curate_window(spark, folder)
    return reports.unprocessed_late_alerts(raw_alerts(spark, folder), alert_history(spark, folder), start)


def homicide_street_days(spark, folder):
    return reports.homicide_street_days(raw_alerts(spark, folder), crimes(spark, folder))


def feed_landing_lag(spark, folder):
    return reports.feed_landing_lag(feed_records(spark, folder))


def alert_revision_history(spark, folder):
    return reports.alert_revision_history(raw_alerts(spark, folder))


def crimes_near_alerts(spark, folder):
    return incidents.crimes_near_alerts(raw_alerts(spark, folder), crimes(spark, folder), metres=500, minutes=60)


def alerts_to_shootings(spark, folder):
    return incidents.alerts_to_shootings(raw_alerts(spark, folder), metres=500, minutes=10)


def alerts_before_homicide(spark, folder):
    return incidents.alerts_before_homicide(crimes(spark, folder), raw_alerts(spark, folder), hours=24)


def table_freshness(spark, folder):
    return reports.table_freshness(raw_alerts(spark, folder), alert_history(spark, folder),
                                   run_log(spark, folder), crimes(spark, folder))


def duplicate_ids_across_days(spark, folder):
    return reports.duplicate_ids_across_days(alert_history(spark, folder))


# ---- scalar functions ----------------------------------------------------------------------

def str_substring(spark, folder):
    return raw_alerts(spark, folder).select("unique_id", "block", fn.street_key("block").alias("street"))


def str_ltrim(spark, folder):
    return crimes(spark, folder).select("id", "block", fn.street_key("block", trim=True).alias("street"))


def str_format(spark, folder):
    return run_log(spark, folder).where(F.col("last_cutoff").isNotNull()).select(
        "last_cutoff", fn.day_text("last_cutoff").alias("day_text"),
        fn.fetch_bound("last_cutoff").alias("fetch_bound"),
        fn.status_message("last_cutoff").alias("message"))


def date_from_prefix(spark, folder):
    return feed_records(spark, folder).select("unique_id", "date", fn.day_from_prefix("date").alias("event_date"))


def date_parse(spark, folder):
    ids = raw_alerts(spark, folder).select(fn.partition_id("event_date").alias("partition_id")).distinct()
    return ids.select("partition_id", fn.parse_partition_id("partition_id").alias("day"))


def date_of_timestamp(spark, folder):
    return crimes(spark, folder).select("id", "date", F.col("date").cast("date").alias("day"))


def date_extract(spark, folder):
    return crimes(spark, folder).select(
        "id", F.hour("date").cast("long").alias("event_hour"),
        F.year("date").cast("long").alias("event_year"),
        F.dayofmonth("date").cast("long").alias("event_day_of_month"))


def cast_timestamp(spark, folder):
    return feed_records(spark, folder).select("unique_id", "date", fn.wallclock_timestamp("date").alias("timestamp"))


def cast_integer(spark, folder):
    return feed_records(spark, folder).select("unique_id", F.col("rounds").alias("rounds_text"),
                                              fn.lenient_int("rounds").alias("rounds"))


def cast_double(spark, folder):
    return feed_records(spark, folder).select("unique_id", fn.lenient_double("latitude").alias("latitude"),
                                              fn.lenient_double("longitude").alias("longitude"))


def audit_stamp(spark, folder):
    rows = normalize.normalize_feed(feed_records(spark, folder), NOW)
    return rows.select("unique_id", "server_timestamp",
                       F.lit(NOW.astimezone(dt.timezone.utc).date()).alias("run_date"))


def day_type(spark, folder):
    return raw_alerts(spark, folder).select("unique_id", "day_of_week", fn.day_type("day_of_week").alias("day_type"))


def hour_category(spark, folder):
    return raw_alerts(spark, folder).select("unique_id", "hour", fn.hour_category("hour").alias("hour_category"))


def null_fallback(spark, folder):
    counts = enrich.daily_counts(crimes(spark, folder), state.CURATE_START)
    a = raw_alerts(spark, folder).withColumn("_street", fn.street_key("block"))
    c = counts.select(F.col("date").alias("_d"), F.col("street").alias("_s"),
                      F.col("district").alias("_di"), F.col("ward").alias("_w"))
    j = a.join(c, (a["event_date"] == c["_d"]) & (a["_street"] == c["_s"])
               & (a["district"] == c["_di"]) & (a["ward"] == c["_w"]), "left")
    return j.select("unique_id", "block", fn.prefer("_s", "block").alias("block_out"))


def flag_positive(spark, folder):
    return alert_history(spark, folder).select("event_id", "homicides", fn.flag_positive("homicides").alias("flag"))


def geo_point(spark, folder):
    return raw_alerts(spark, folder).select("unique_id", fn.geo_point("longitude", "latitude").alias("point"))


def array_element(spark, folder):
    return feed_records(spark, folder).select("unique_id", fn.first_coordinate("extra_20").alias("longitude"))


# ---- state -------------------------------------------------------------------------------------

def partition_watermark(spark, folder):
    return state.watermark_frame(raw_alerts(spark, folder))


def batch_window(spark, folder):
    return state.window_frame(run_log(spark, folder), crimes(spark, folder))


def run_log_append(spark, folder):
    log = copy_run_log(spark, folder)
    _, end = curate_window(spark, folder)
    if end is not None:
        state.record_run(spark, log, TODAY, end)
    return curate_plan.read_run_log(spark, log)


# ---- sources and sinks -----------------------------------------------------------------------

def scan_json_feed(spark, folder):
    return ingest.scan_pages(spark, table(spark, folder, "feed_pages"), work_dir(spark, "quarantined_pages"))


def scan_table(spark, folder):
    return Table(spark, f"{folder.rstrip('/')}/run_log.parquet", RUN_LOG_SCHEMA).read()


def scan_partitions(spark, folder):
    return (raw_alerts(spark, folder).where(F.col("event_date").isNotNull())
            .select("event_date").distinct())


def create_table(spark, folder):
    """Create each declared table, then list the fields that the stored definitions hold."""
    declared = {}
    for field in table(spark, folder, "table_fields").collect():  # a few fields for each table
        declared.setdefault(field["table_name"], []).append(field.asDict())
    root, rows = work_dir(spark, "tables"), []
    for name, fields in sorted(declared.items()):
        Table(spark, f"{root}/{name}", *schema_from_fields(fields)).create()
        stored = Table.load(spark, f"{root}/{name}")
        rows += [(name, i, f.name, f.dataType.simpleString(), f.nullable, f.metadata.get("comment"), f.name == stored.partition_by)
                 for i, f in enumerate(stored.schema.fields, start=1)]
    return spark.createDataFrame(rows, "table_name string, position int, name string, spark_type string, "
                                       "nullable boolean, comment string, partition_field boolean")


def enforce_schema(spark, folder):
    fields = table(spark, folder, "table_fields").where(F.col("table_name") == "alert_history")
    schema, _ = schema_from_fields([r.asDict() for r in fields.collect()])
    return conform(table(spark, folder, "alert_history"), schema)


def write_if_empty(spark, folder):
    t = Table(spark, work_dir(spark, "raw_alerts"), RAW_SCHEMA, "event_date")
    t.write_if_empty(normalize.normalize_feed(feed_records(spark, folder), NOW))
    return t.read()


def write_append(spark, folder):
    raw = raw_target(spark, folder)
    raw.append(normalize.normalize_feed(feed_records(spark, folder), NOW))
    return raw.read()


def load_csv_strict(spark, folder):
    return ingest.scan_csv_files(spark, table(spark, folder, "load_files"), work_dir(spark, "refused_files"))


def load_csv_append(spark, folder):
    raw = raw_target(spark, folder)
    ingest.load_csv_append(spark, table(spark, folder, "load_files"), raw,
                           work_dir(spark, "refused_files"))
    return raw.read()


# ---- streaming ---------------------------------------------------------------------------------

def stream_ingest(spark, folder):
    raw = raw_target(spark, folder)
    stream_ingest_mod.stream_ingest(spark, folder, raw, work_dir(spark, "checkpoint"),
                                    file_glob="feed_records.parquet")
    return raw.read()


def stream_ingest_pages(spark, folder):
    raw = raw_target(spark, folder)
    stream_ingest_mod.stream_ingest_pages(spark, folder, raw, work_dir(spark, "checkpoint"),
                                          work_dir(spark, "quarantine"), file_glob="feed_pages.parquet")
    return raw.read()


def stream_curate(spark, folder):
    # All raw rows are new to the stream, so it goes back to the first of their days.
    first = raw_alerts(spark, folder).agg(F.min("event_date")).first()[0]
    start, end = curate_window(spark, folder)
    clean, log = window_target(spark, folder, min(filter(None, (first, start)), default=None), end)
    stream_curate_mod.stream_curate(
        spark, folder, crimes(spark, folder), clean, log, work_dir(spark, "checkpoint"), TODAY,
        raw_reader=lambda: raw_alerts(spark, folder), file_glob="raw_alerts.parquet")
    return clean.read()


# ---- expected results as SQL ----------------------------------------------------------------
# DuckDB statements over the input tables (registered as views under their names)
# that state what each deterministic job returns with the defaults above. Tests
# compare every job with its statement.

def _ts(c: str) -> str:
    """Feed event time text as wall-clock time."""
    return (f"(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')"
            f" THEN TRY_CAST({c} AS TIMESTAMP) END)")


def _day(c: str) -> str:
    """First 10 characters of the feed time text as a date."""
    return (f"(CASE WHEN regexp_full_match(substr({c}, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')"
            f" THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END)")


def _num(c: str) -> str:
    d = f"TRY_CAST(trim({c}) AS DOUBLE)"
    return f"(CASE WHEN isfinite({d}) THEN {d} END)"


def _int(c: str) -> str:
    d = _num(c)
    return f"(CASE WHEN {d} > -2147483649 AND {d} < 2147483648 THEN CAST(trunc({d}) AS BIGINT) END)"


_KEPT = ["date", "block", "zip_code", "ward", "community_area", "area", "district", "unique_id", "month",
         "day_of_week", "hour", "incident_type_description", "rounds", "illinois_house_district",
         "illinois_senate_district", "latitude", "longitude"]
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in _KEPT)
_NOW_SQL = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
_RAW_COLS = ", ".join(RAW_SCHEMA.fieldNames())
_CLEAN_COLS = ", ".join(CLEAN_SCHEMA.fieldNames())

NORMALIZED_FEED_SQL = f"""
SELECT {_ts('date')} AS timestamp, {_day('date')} AS event_date, block, {_int('zip_code')} AS zip_code,
       {_int('ward')} AS ward, community_area, area, {_int('district')} AS district, unique_id,
       {_int('month')} AS month, {_int('day_of_week')} AS day_of_week, {_int('hour')} AS hour,
       incident_type_description, {_int('rounds')} AS rounds,
       {_int('illinois_house_district')} AS illinois_house_district,
       {_int('illinois_senate_district')} AS illinois_senate_district,
       {_num('latitude')} AS latitude, {_num('longitude')} AS longitude, {_NOW_SQL} AS server_timestamp
FROM feed_records WHERE {_COMPLETE}"""

_WATERMARK = "(SELECT COALESCE(MAX(event_date), DATE '2017-01-01') FROM raw_alerts)"
_START = ("(SELECT CASE WHEN COUNT(*) = 0 THEN DATE '2017-01-13' ELSE MAX(last_cutoff) END FROM run_log)")
_END = "(SELECT CAST(MAX(date) AS DATE) FROM crimes)"


# The part of the day of each hour from 0 to 23; any other hour is late night.
_PARTS_OF_DAY = """[
  'late night', 'late night', 'late night', 'late night',
  'early morning', 'early morning', 'early morning', 'early morning',
  'morning', 'morning', 'late night', 'morning',
  'afternoon', 'afternoon', 'afternoon', 'afternoon',
  'late afternoon', 'late afternoon', 'late afternoon', 'morning',
  'evening', 'evening', 'evening', 'evening']"""
_PART_OF_DAY = f"IF(hour BETWEEN 0 AND 23, {_PARTS_OF_DAY}[hour + 1], 'late night')"
# Corrected, six parts of four hours each follow one another from midnight on.
_CORRECTED_PART_OF_DAY = ("coalesce(['late night', 'early morning', 'morning', 'afternoon', 'late afternoon', 'evening'][hour // 4 + 1]"
                          ", 'late night')")

# Homicides by the hour, the count of the busiest hour of each day, street, district and ward, and that of its whole day.
_HOMICIDES_BY_HOUR = """
  SELECT date::DATE AS on_day, hour(date) AS at_hour, regexp_replace(substr(block, 6), '^\\s+', '') AS street,
         district AS in_district, ward AS in_ward, count(*) AS killed
  FROM crimes WHERE primary_type = 'HOMICIDE' GROUP BY ALL"""


def _homicides_by_day(of_hours: str) -> str:
    return f"""
  SELECT on_day, street, in_district, in_ward, {of_hours}(killed) AS killed
  FROM ({_HOMICIDES_BY_HOUR}) GROUP BY ALL"""


_BUSIEST_HOUR = _homicides_by_day("max")


def _same_street_and_day(street: str = "substr(alert.block, 6)") -> str:
    return f"(event_date, {street}, alert.district, alert.ward) = (on_day, street, in_district, in_ward)"


_SAME_STREET_AND_DAY = _same_street_and_day()


def _enrich_sql(inside: str, homicides: str = _BUSIEST_HOUR, joined: str = _SAME_STREET_AND_DAY, part_of_day: str = _PART_OF_DAY,
                block: str = "coalesce(street, block)") -> str:
    """The latest load of each alert of some days, looked up in the homicides of its day."""
    ties = ", ".join(f"{c} NULLS LAST" for c in RAW_SCHEMA.fieldNames() if c not in ("unique_id", "server_timestamp"))
    return f"""
FROM (FROM raw_alerts WHERE {inside}
      QUALIFY 1 = row_number() OVER (PARTITION BY unique_id ORDER BY server_timestamp DESC NULLS LAST, {ties})) AS alert
LEFT JOIN ({homicides}) ON {joined}
SELECT unique_id AS event_id, timestamp AS event_time, event_date, year(event_date)::BIGINT AS event_year, month AS event_month,
       day(event_date)::BIGINT AS event_day_of_month, day_of_week AS event_day_of_week,
       IF(day_of_week BETWEEN 1 AND 5, 'weekday', 'weekend') AS day_type, hour AS hour_of_day, {part_of_day} AS hour_category,
       incident_type_description AS event_type, rounds AS rounds_fired, community_area AS neighbourhood,
       {block} AS block, ward, district, illinois_house_district, illinois_senate_district, zip_code,
       latitude, longitude, coalesce(killed, 0)::BIGINT AS homicides, killed IS NOT NULL AS is_homicide"""


def _between(start: str, end: str) -> str:
    return f"event_date >= {start} AND event_date <= {end}"


ENRICHED_WINDOW_SQL = _enrich_sql(_between(_START, _END))

CORRECTED_ENRICHED_WINDOW_SQL = _enrich_sql(
    _between(_START, _END), _homicides_by_day("sum"), _same_street_and_day("regexp_replace(substr(alert.block, 6), '^\\s+', '')"), _CORRECTED_PART_OF_DAY, "block")

HOURLY_HOMICIDE_COUNTS_SQL = f"""
SELECT on_day AS date, at_hour::BIGINT AS event_hour, street AS block, in_district AS district, in_ward AS ward, killed::BIGINT AS homicides
FROM ({_HOMICIDES_BY_HOUR}) WHERE on_day >= DATE '2017-01-13'
UNION ALL
SELECT DISTINCT date::DATE, NULL::BIGINT, NULL, NULL::BIGINT, NULL::BIGINT, 0::BIGINT
FROM crimes WHERE primary_type IS DISTINCT FROM 'HOMICIDE' AND date >= DATE '2017-01-13'"""

LATEST_ROW_PER_ALERT_SQL = f"""
SELECT {_RAW_COLS} FROM raw_alerts
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY server_timestamp DESC NULLS LAST,
  {", ".join(f"{c} ASC NULLS LAST" for c in RAW_SCHEMA.fieldNames() if c not in ("unique_id", "server_timestamp"))}) = 1"""

_MERGE_SOURCE = _enrich_sql(_between("DATE '2024-03-01'", "DATE '2024-04-30'"))
_IN_WINDOW = "event_date BETWEEN DATE '2024-03-01' AND DATE '2024-04-30'"

MATCHED_UPDATE_SQL = f"""
WITH s AS ({_MERGE_SOURCE}), t AS (SELECT event_id FROM alert_history WHERE {_IN_WINDOW})
SELECT s.* FROM t JOIN s USING (event_id)"""

UNMATCHED_INSERT_SQL = f"""
WITH s AS ({_MERGE_SOURCE})
SELECT * FROM s WHERE event_id NOT IN (SELECT event_id FROM alert_history WHERE {_IN_WINDOW})"""

UPSERTED_CLEAN_SQL = f"""
WITH s AS ({_MERGE_SOURCE}),
t AS (SELECT {_CLEAN_COLS} FROM alert_history)
SELECT t.* FROM t WHERE NOT ({_IN_WINDOW}) OR event_date IS NULL
UNION ALL
SELECT t.* FROM t WHERE {_IN_WINDOW} AND event_id NOT IN (SELECT event_id FROM s)
UNION ALL
SELECT s.* FROM t JOIN s USING (event_id) WHERE t.{_IN_WINDOW}
UNION ALL
SELECT s.* FROM s WHERE event_id NOT IN (SELECT event_id FROM t WHERE {_IN_WINDOW})"""


def _curated_sql(window: str) -> str:
    return f"""
WITH s AS ({_enrich_sql(window)}),
t AS (SELECT {_CLEAN_COLS} FROM alert_history)
SELECT t.* FROM t WHERE NOT ({window}) OR event_date IS NULL
UNION ALL
SELECT t.* FROM t WHERE {window} AND event_id NOT IN (SELECT event_id FROM s)
UNION ALL
SELECT s.* FROM (SELECT event_id FROM t WHERE {window}) JOIN s USING (event_id)
UNION ALL
SELECT s.* FROM s WHERE event_id NOT IN (SELECT event_id FROM t WHERE {window})"""


CURATED_CLEAN_SQL = _curated_sql(_between(_START, _END))
BACKFILLED_CLEAN_SQL = _curated_sql("event_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'")
REFRESHED_HOMICIDES_SQL = _curated_sql("""event_date IN (
  SELECT date::DATE FROM crimes WHERE primary_type = 'HOMICIDE' AND updated_on >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
     AND date::DATE <= (SELECT max(last_cutoff) FROM run_log))""")
FIRST_CURATE_SQL = _enrich_sql(_between("DATE '2017-01-13'", _END))
STREAM_CURATED_CLEAN_SQL = _curated_sql(_between(f"LEAST({_START}, (SELECT MIN(event_date) FROM raw_alerts))", _END))

INGESTED_RAW_SQL = f"""
SELECT {_RAW_COLS} FROM raw_alerts
UNION ALL
SELECT * FROM ({NORMALIZED_FEED_SQL}) WHERE timestamp > CAST({_WATERMARK} AS TIMESTAMP)"""

# Alerts that are complete in the feed and in no raw row, as they landed last.
MISSED_RECORDS_INGESTED_SQL = f"""
SELECT {_RAW_COLS} FROM raw_alerts
UNION ALL
FROM ({NORMALIZED_FEED_SQL} AND unique_id NOT IN (FROM raw_alerts SELECT unique_id)
      QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY landed_at DESC NULLS LAST, {", ".join(f"feed_records.{c}" for c in _KEPT)}) = 1)"""

_FEED_COLS = ", ".join(FEED_COLUMNS)

RECORDS_AFTER_WATERMARK_SQL = f"""
SELECT * FROM feed_records WHERE {_ts('date')} > CAST({_WATERMARK} AS TIMESTAMP)"""

REORDERED_FEED_SQL = f"""
SELECT date, substr(date, 1, 10) AS event_date, {", ".join(FEED_COLUMNS[1:])} FROM feed_records"""

KEPT_FEED_SQL = f"""
SELECT date, substr(date, 1, 10) AS event_date, {", ".join(_KEPT[1:])} FROM feed_records"""

COMPLETE_FEED_SQL = f"""
SELECT date, substr(date, 1, 10) AS event_date, {", ".join(_KEPT[1:])} FROM feed_records WHERE {_COMPLETE}"""

CLEAN_NAMES_SQL = """
SELECT unique_id AS event_id, timestamp AS event_time, event_date, month AS event_month,
       day_of_week AS event_day_of_week, hour AS hour_of_day, incident_type_description AS event_type,
       rounds AS rounds_fired, community_area AS neighbourhood, block, ward, district,
       illinois_house_district, illinois_senate_district, zip_code, latitude, longitude
FROM raw_alerts"""

CRIMES_FROM_START_SQL = "SELECT * FROM crimes WHERE CAST(date AS DATE) >= DATE '2024-01-01'"

RAW_IN_WINDOW_SQL = f"""
SELECT {_RAW_COLS} FROM raw_alerts WHERE event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"""

MASKED_CRIMES_SQL = """
SELECT id, date::DATE AS date, hour(date)::BIGINT AS event_hour, regexp_replace(substr(block, 6), '^\\s+', '') AS block, district, ward,
       true AS homicide
FROM crimes WHERE primary_type = 'HOMICIDE'
UNION ALL
SELECT id, date::DATE, NULL, NULL, NULL, NULL, false FROM crimes WHERE primary_type IS DISTINCT FROM 'HOMICIDE'"""

RAW_WITHOUT_AREA_SQL = f"""
SELECT {", ".join(c for c in RAW_SCHEMA.fieldNames() if c != "area")} FROM raw_alerts"""

CRIMES_SQL = f"SELECT {', '.join(CRIMES_SCHEMA.fieldNames())} FROM crimes"

HOURLY_FANOUT_SQL = f"""
SELECT unique_id, event_date, substr(block, 6) AS street, district, ward, server_timestamp, at_hour::BIGINT AS event_hour, killed::BIGINT AS homicides
FROM raw_alerts AS alert LEFT JOIN ({_HOMICIDES_BY_HOUR}) AS found ON {_SAME_STREET_AND_DAY.replace("street", "found.street")}"""

COLLAPSED_FANOUT_SQL = f"""
SELECT DISTINCT alert.*, coalesce(killed, 0)::BIGINT AS homicides
FROM (SELECT {_RAW_COLS} FROM raw_alerts) AS alert LEFT JOIN ({_BUSIEST_HOUR}) ON {_SAME_STREET_AND_DAY}"""

DISTINCT_RAW_SQL = f"SELECT DISTINCT {_RAW_COLS} FROM raw_alerts"

RUN_LOG_ROWS_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS n FROM run_log"

LATEST_DAYS_SQL = """
SELECT (SELECT MAX(event_date) FROM raw_alerts) AS max_event_date,
       (SELECT CAST(MAX(date) AS DATE) FROM crimes) AS max_crime_date"""

MISSED_RECORDS_SQL = f"""
WITH f AS (
  SELECT *, ({_COMPLETE}) AS complete,
         ({_COMPLETE}) AND COALESCE({_ts('date')} > CAST({_WATERMARK} AS TIMESTAMP), false) AS later
  FROM feed_records
), g AS (
  SELECT unique_id, CAST(COUNT(*) AS BIGINT) AS records, MIN(landed_at) AS first_landed,
         MIN(CASE WHEN complete THEN {_day('date')} END) AS event_date,
         bool_or(complete) AS any_complete, bool_or(later) AS any_later
  FROM f GROUP BY unique_id
)
SELECT unique_id, records, first_landed, event_date FROM g
WHERE any_complete AND NOT any_later
  AND unique_id NOT IN (SELECT unique_id FROM raw_alerts WHERE unique_id IS NOT NULL)"""

RELOADED_IDS_SQL = f"""
WITH v AS (
  SELECT unique_id, COUNT(*) AS n FROM raw_alerts
  GROUP BY {", ".join(c for c in RAW_SCHEMA.fieldNames() if c != "server_timestamp")}
)
SELECT r.unique_id, CAST(COUNT(*) AS BIGINT) AS loads,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM v WHERE v.unique_id IS NOT DISTINCT FROM r.unique_id) AS versions,
       MIN(server_timestamp) AS first_load, MAX(server_timestamp) AS last_load,
       COALESCE(MIN(rounds) <> MAX(rounds), false) AS rounds_changed
FROM raw_alerts r GROUP BY r.unique_id HAVING COUNT(*) >= 2"""

REPAIRED_CLEAN_SQL = f"""
SELECT {_CLEAN_COLS} FROM alert_history
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_date DESC NULLS LAST,
  {", ".join(f"{c} ASC NULLS LAST" for c in CLEAN_SCHEMA.fieldNames() if c not in ("event_id", "event_date"))}) = 1"""

MONTHLY_DISTRICT_SQL = """
SELECT event_year, event_month, district, CAST(COUNT(DISTINCT event_id) AS BIGINT) AS alerts,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COALESCE(SUM(rounds_fired), 0) AS BIGINT) AS rounds_total,
       CAST(COUNT(DISTINCT CASE WHEN is_homicide THEN event_id END) AS BIGINT) AS homicide_alerts
FROM alert_history GROUP BY 1, 2, 3"""

TOP_BLOCKS_SQL = """
WITH g AS (
  SELECT event_year, block, CAST(COUNT(DISTINCT event_id) AS BIGINT) AS alerts
  FROM alert_history WHERE event_year IS NOT NULL AND block IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY event_year ORDER BY alerts DESC) AS BIGINT) AS rank FROM g)
WHERE rank <= 10"""

DAY_HOUR_PROFILE_SQL = """
SELECT day_type, hour_category, CAST(COUNT(DISTINCT event_id) AS BIGINT) AS alerts,
       CAST(COUNT(DISTINCT CASE WHEN is_homicide THEN event_id END) AS BIGINT) AS homicide_alerts,
       AVG(rounds_fired) AS mean_rounds
FROM alert_history GROUP BY 1, 2"""

LATEST_CRIME_VERSIONS_SQL = f"""
SELECT {", ".join(CRIMES_SCHEMA.fieldNames())} FROM crimes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST,
  {", ".join(f"{c} ASC NULLS LAST" for c in CRIMES_SCHEMA.fieldNames() if c != "updated_on")}) = 1"""

LANDING_AUDIT_SQL = f"""
SELECT landed_file, CAST(COUNT(*) AS BIGINT) AS records, CAST(COUNT(DISTINCT unique_id) AS BIGINT) AS alerts,
       CAST(COUNT(*) FILTER (WHERE {_COMPLETE}) AS BIGINT) AS complete,
       CAST(COUNT(*) FILTER (WHERE {_ts('date')} IS NULL) AS BIGINT) AS unreadable_dates,
       MIN({_day('date')}) AS first_event_date, MAX({_day('date')}) AS last_event_date,
       MIN(landed_at) AS first_landed, MAX(landed_at) AS last_landed
FROM feed_records GROUP BY landed_file"""

QUARANTINED_RECORDS_SQL = f"""
SELECT unique_id, landed_file, landed_at,
       list_filter([{", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _KEPT)}], lambda x: x IS NOT NULL) AS missing
FROM feed_records WHERE NOT ({_COMPLETE})"""

UNPROCESSED_LATE_SQL = f"""
SELECT unique_id, MIN(CASE WHEN event_date < {_START} THEN event_date END) AS first_date,
       CAST(COUNT(*) AS BIGINT) AS loads
FROM raw_alerts
WHERE unique_id NOT IN (SELECT event_id FROM alert_history)
GROUP BY unique_id
HAVING MIN(CASE WHEN event_date < {_START} THEN event_date END) IS NOT NULL"""

_REVISED = reports.REVISED_FIELDS
_LOAD_ORDER = ", ".join(["server_timestamp NULLS FIRST"] + [f"{c} NULLS FIRST" for c in _REVISED])
ALERT_REVISIONS_SQL = f"""
WITH loads AS (SELECT DISTINCT unique_id, server_timestamp, {", ".join(_REVISED)} FROM raw_alerts),
paired AS (
  SELECT *, row_number() OVER w AS load_number, lag(server_timestamp) OVER w AS previous_load_time,
         {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _REVISED)}
  FROM loads WINDOW w AS (PARTITION BY unique_id ORDER BY {_LOAD_ORDER})
),
diffed AS (
  SELECT unique_id, CAST(load_number AS BIGINT) AS load_number, previous_load_time,
         server_timestamp AS load_time,
         list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM prev_{c} THEN '{c}' END" for c in _REVISED)}],
                     lambda x: x IS NOT NULL) AS changed_fields
  FROM paired WHERE load_number > 1
)
SELECT * FROM diffed WHERE len(changed_fields) > 0"""

IDS_ACROSS_DAYS_SQL = """
SELECT event_id, CAST(COUNT(DISTINCT event_date) AS BIGINT) AS days,
       list_sort(list_distinct(list(event_date))) AS dates, MAX(event_date) AS latest
FROM alert_history WHERE event_date IS NOT NULL GROUP BY event_id HAVING COUNT(DISTINCT event_date) >= 2"""

STREET_KEYS_SQL = "SELECT unique_id, block, substr(block, 6) AS street FROM raw_alerts"
CRIME_STREET_KEYS_SQL = "SELECT id, block, regexp_replace(substr(block, 6), '^\\s+', '') AS street FROM crimes"

FORMATTED_DAYS_SQL = """
SELECT last_cutoff, strftime(last_cutoff, '%Y-%m-%d') AS day_text,
       strftime(last_cutoff, '%Y-%m-%d') || 'T00:00:00.000' AS fetch_bound,
       'Pipeline has successfully executed, most recent data inserted is from ' || strftime(last_cutoff, '%Y-%m-%d') AS message
FROM run_log WHERE last_cutoff IS NOT NULL"""

DAY_FROM_PREFIX_SQL = f"SELECT unique_id, date, {_day('date')} AS event_date FROM feed_records"

PARTITION_IDS_SQL = """
SELECT DISTINCT COALESCE(strftime(event_date, '%Y%m%d'), '__NULL__') AS partition_id, event_date AS day
FROM raw_alerts"""

CRIME_DAYS_SQL = "SELECT id, date, CAST(date AS DATE) AS day FROM crimes"

CRIME_DATE_PARTS_SQL = """
SELECT id, CAST(hour(date) AS BIGINT) AS event_hour, CAST(year(date) AS BIGINT) AS event_year,
       CAST(day(date) AS BIGINT) AS event_day_of_month FROM crimes"""

WALLCLOCK_SQL = f"SELECT unique_id, date, {_ts('date')} AS timestamp FROM feed_records"
LENIENT_ROUNDS_SQL = f"SELECT unique_id, rounds AS rounds_text, {_int('rounds')} AS rounds FROM feed_records"
LENIENT_COORDINATES_SQL = (f"SELECT unique_id, {_num('latitude')} AS latitude, {_num('longitude')} AS longitude "
                           "FROM feed_records")

AUDIT_STAMP_SQL = f"""
SELECT unique_id, {_NOW_SQL} AS server_timestamp, DATE '2025-01-01' AS run_date
FROM feed_records WHERE {_COMPLETE}"""

DAY_TYPES_SQL = """
SELECT unique_id, day_of_week, CASE WHEN day_of_week IN (1, 2, 3, 4, 5) THEN 'weekday' ELSE 'weekend' END AS day_type
FROM raw_alerts"""

HOUR_CATEGORIES_SQL = f"SELECT unique_id, hour, {_PART_OF_DAY} AS hour_category FROM raw_alerts"

MATCHED_BLOCKS_SQL = f"""
SELECT unique_id, block, IF(EXISTS (FROM ({_BUSIEST_HOUR}) WHERE {_SAME_STREET_AND_DAY}), substr(block, 6), block) AS block_out
FROM raw_alerts AS alert"""

POSITIVE_FLAGS_SQL = "SELECT event_id, homicides, COALESCE(homicides > 0, false) AS flag FROM alert_history"

POINTS_SQL = """
SELECT unique_id, CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
       THEN {'longitude': longitude, 'latitude': latitude} END AS point FROM raw_alerts"""

FIRST_COORDINATE_SQL = """
SELECT unique_id, TRY_CAST(json_extract(CASE WHEN json_valid(extra_20) THEN extra_20 END, '$.coordinates[0]') AS DOUBLE)
       AS longitude FROM feed_records"""

WATERMARK_SQL = f"SELECT {_WATERMARK} AS watermark"

WINDOW_SQL = f"SELECT {_START} AS start_date, {_END} AS end_date"

APPENDED_RUN_LOG_SQL = f"""
SELECT last_run, last_cutoff FROM run_log
UNION ALL SELECT DATE '2025-01-01', {_END} WHERE {_END} IS NOT NULL"""

RUN_LOG_SQL = "SELECT last_run, last_cutoff FROM run_log"

DAY_PARTITIONS_SQL = "SELECT DISTINCT event_date FROM raw_alerts WHERE event_date IS NOT NULL"

HISTORY_CONFORMED_SQL = f"SELECT {_CLEAN_COLS} FROM alert_history"

NEW_RAW_TABLE_SQL = NORMALIZED_FEED_SQL

APPENDED_RAW_SQL = f"SELECT {_RAW_COLS} FROM raw_alerts UNION ALL {NORMALIZED_FEED_SQL}"

PAGE_RECORDS_SQL = f"""
WITH p AS (SELECT page_id, body FROM feed_pages WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
r AS (SELECT page_id, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS rec FROM p)
SELECT {", ".join(f"json_extract_string(rec, '$.{c}') AS {c}" for c in FEED_COLUMNS)}, page_id FROM r"""

INGESTED_PAGES_SQL = f"""
WITH feed_records AS ({PAGE_RECORDS_SQL})
SELECT {_RAW_COLS} FROM raw_alerts UNION ALL {NORMALIZED_FEED_SQL}"""

INGEST_STATUS_SQL = f"""
SELECT {_WATERMARK} AS watermark,
       (SELECT COUNT(*) FROM raw_alerts WHERE event_date IS NOT NULL) = 0 AS first_run,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM ({NORMALIZED_FEED_SQL})
        WHERE timestamp > CAST({_WATERMARK} AS TIMESTAMP)) AS appended,
       'Pipeline has successfully executed, most recent data inserted is from '
         || strftime({_WATERMARK}, '%Y-%m-%d') AS message"""

TABLE_FRESHNESS_SQL = """
WITH t AS (
  SELECT (SELECT MAX(event_date) FROM raw_alerts) AS raw_latest_day,
         (SELECT MAX(event_date) FROM alert_history) AS clean_latest_day,
         (SELECT MAX(last_cutoff) FROM run_log) AS logged_cutoff,
         (SELECT CAST(MAX(date) AS DATE) FROM crimes) AS crime_latest_day
)
SELECT *, date_diff('day', logged_cutoff, crime_latest_day) AS curate_lag_days,
       date_diff('day', clean_latest_day, raw_latest_day) AS clean_lag_days FROM t"""

CURATE_RUN_SUMMARY_SQL = f"""
WITH src AS (SELECT * FROM ({ENRICHED_WINDOW_SQL})),
t AS (SELECT event_id, COUNT(*) AS n FROM alert_history
      WHERE event_date BETWEEN {_START} AND {_END} GROUP BY event_id),
s AS (SELECT event_id, COUNT(*) AS n FROM src GROUP BY event_id)
SELECT {_START} AS window_start, {_END} AS window_end,
       CAST(COALESCE(SUM(s.n), 0) AS BIGINT) AS source_rows,
       CAST(COALESCE(SUM(CASE WHEN s.n IS NOT NULL THEN t.n END), 0) AS BIGINT) AS updated_rows,
       CAST(COALESCE(SUM(CASE WHEN t.n IS NULL THEN s.n END), 0) AS BIGINT) AS inserted_rows,
       CAST(COALESCE(SUM(CASE WHEN s.n IS NULL THEN t.n END), 0) AS BIGINT) AS untouched_rows
FROM t FULL OUTER JOIN s ON t.event_id = s.event_id"""

HOMICIDE_STREET_DAYS_SQL = f"""
WITH c AS (
  SELECT CAST(date AS DATE) AS date, regexp_replace(substr(block, 6), '^\\s+', '') AS street, district, ward,
         CAST(COUNT(*) AS BIGINT) AS homicides
  FROM crimes WHERE primary_type = 'HOMICIDE' GROUP BY 1, 2, 3, 4
), a AS ({LATEST_ROW_PER_ALERT_SQL}),
g AS (
  SELECT event_date, substr(block, 6) AS street, district, ward, COUNT(*) AS n, SUM(rounds) AS r
  FROM a GROUP BY 1, 2, 3, 4
)
SELECT c.date, c.street, c.district, c.ward, c.homicides,
       CAST(COALESCE(g.n, 0) AS BIGINT) AS alerts, CAST(COALESCE(g.r, 0) AS BIGINT) AS rounds_fired
FROM c LEFT JOIN g
  ON c.date = g.event_date AND c.street = g.street AND c.district = g.district AND c.ward = g.ward"""

# Crimes up to 500 m from an alert in the hour from it on: haversine distance on a sphere.
CRIMES_NEAR_ALERTS_SQL = f"""
SELECT unique_id, id AS crime_id, timestamp AS alert_time, date AS crime_time, primary_type,
       12742000 * asin(sqrt(least(1, sin(radians(c.latitude - a.latitude) / 2) ** 2
         + cos(radians(a.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - a.longitude) / 2) ** 2))) AS distance
FROM ({LATEST_ROW_PER_ALERT_SQL}) a JOIN ({LATEST_CRIME_VERSIONS_SQL}) c
  ON date >= timestamp AND date <= timestamp + INTERVAL 60 MINUTE
WHERE abs(a.latitude) <= 90 AND abs(c.latitude) <= 90 AND abs(a.longitude) <= 180 AND abs(c.longitude) <= 180 AND distance <= 500"""

ALERTS_BEFORE_HOMICIDE_SQL = f"""
SELECT id AS crime_id, any_value(date) AS homicide_time, count(unique_id) AS alerts,
       coalesce(list(unique_id ORDER BY timestamp, unique_id) FILTER (unique_id IS NOT NULL), []) AS alert_ids, max(timestamp) AS last_alert
FROM (FROM ({LATEST_CRIME_VERSIONS_SQL}) WHERE primary_type = 'HOMICIDE') h
LEFT JOIN ({LATEST_ROW_PER_ALERT_SQL}) a
  ON regexp_replace(substr(h.block, 6), '^\\s+', '') = substr(a.block, 6) AND h.district = a.district AND h.ward = a.ward
 AND timestamp <= date AND timestamp >= date - INTERVAL 24 HOUR
GROUP BY id"""
