"""Every deterministic job over the sf0.01 tables equals its SQL statement in DuckDB."""

import os

import pytest

from alertlake import entrypoints as ep
from tests.compare import assert_same, duck

PAIRS = {
    "filter_after_watermark": ep.RECORDS_AFTER_WATERMARK_SQL,
    "reorder_columns": ep.REORDERED_FEED_SQL,
    "drop_columns": ep.KEPT_FEED_SQL,
    "drop_incomplete": ep.COMPLETE_FEED_SQL,
    "rename_project": ep.CLEAN_NAMES_SQL,
    "filter_date_from": ep.CRIMES_FROM_START_SQL,
    "filter_date_between": ep.RAW_IN_WINDOW_SQL,
    "mask_columns": ep.MASKED_CRIMES_SQL,
    "select_except": ep.RAW_WITHOUT_AREA_SQL,
    "expand_struct": ep.CRIMES_SQL,
    "normalize_feed": ep.NORMALIZED_FEED_SQL,
    "enrich_events": ep.ENRICHED_WINDOW_SQL,
    "enrich_events_corrected": ep.CORRECTED_ENRICHED_WINDOW_SQL,
    "agg_conditional_count": ep.HOURLY_HOMICIDE_COUNTS_SQL,
    "temp_table": ep.HOURLY_HOMICIDE_COUNTS_SQL,
    "join_left_multikey": ep.HOURLY_FANOUT_SQL,
    "agg_collapse_fanout": ep.COLLAPSED_FANOUT_SQL,
    "dedup_by_key": ep.LATEST_ROW_PER_ALERT_SQL,
    "distinct_rows": ep.DISTINCT_RAW_SQL,
    "agg_count": ep.RUN_LOG_ROWS_SQL,
    "agg_max_date": ep.LATEST_DAYS_SQL,
    "merge_matched_update": ep.MATCHED_UPDATE_SQL,
    "merge_unmatched_insert": ep.UNMATCHED_INSERT_SQL,
    "missed_feed_records": ep.MISSED_RECORDS_SQL,
    "raw_reload_report": ep.RELOADED_IDS_SQL,
    "monthly_district_summary": ep.MONTHLY_DISTRICT_SQL,
    "top_blocks_by_year": ep.TOP_BLOCKS_SQL,
    "day_hour_profile": ep.DAY_HOUR_PROFILE_SQL,
    "crime_latest_versions": ep.LATEST_CRIME_VERSIONS_SQL,
    "landing_file_audit": ep.LANDING_AUDIT_SQL,
    "feed_quarantine": ep.QUARANTINED_RECORDS_SQL,
    "unprocessed_late_alerts": ep.UNPROCESSED_LATE_SQL,
    "duplicate_ids_across_days": ep.IDS_ACROSS_DAYS_SQL,
    "alert_revision_history": ep.ALERT_REVISIONS_SQL,
    "str_substring": ep.STREET_KEYS_SQL,
    "str_ltrim": ep.CRIME_STREET_KEYS_SQL,
    "str_format": ep.FORMATTED_DAYS_SQL,
    "date_from_prefix": ep.DAY_FROM_PREFIX_SQL,
    "date_parse": ep.PARTITION_IDS_SQL,
    "date_of_timestamp": ep.CRIME_DAYS_SQL,
    "date_extract": ep.CRIME_DATE_PARTS_SQL,
    "cast_timestamp": ep.WALLCLOCK_SQL,
    "cast_integer": ep.LENIENT_ROUNDS_SQL,
    "cast_double": ep.LENIENT_COORDINATES_SQL,
    "audit_stamp": ep.AUDIT_STAMP_SQL,
    "day_type": ep.DAY_TYPES_SQL,
    "hour_category": ep.HOUR_CATEGORIES_SQL,
    "null_fallback": ep.MATCHED_BLOCKS_SQL,
    "flag_positive": ep.POSITIVE_FLAGS_SQL,
    "geo_point": ep.POINTS_SQL,
    "array_element": ep.FIRST_COORDINATE_SQL,
    "partition_watermark": ep.WATERMARK_SQL,
    "batch_window": ep.WINDOW_SQL,
    "scan_table": ep.RUN_LOG_SQL,
    "scan_partitions": ep.DAY_PARTITIONS_SQL,
    "scan_json_feed": ep.PAGE_RECORDS_SQL,
    "enforce_schema": ep.HISTORY_CONFORMED_SQL,
    "run_log_append": ep.APPENDED_RUN_LOG_SQL,
    "write_if_empty": ep.NEW_RAW_TABLE_SQL,
    "write_append": ep.APPENDED_RAW_SQL,
    "ingest_incremental": ep.INGESTED_RAW_SQL,
    "ingest_json_pages": ep.INGESTED_PAGES_SQL,
    "merge_upsert": ep.UPSERTED_CLEAN_SQL,
    "curate_incremental": ep.CURATED_CLEAN_SQL,
    "curate_first_run": ep.FIRST_CURATE_SQL,
    "backfill_window": ep.BACKFILLED_CLEAN_SQL,
    "stream_curate": ep.STREAM_CURATED_CLEAN_SQL,
    "repair_duplicate_ids": ep.REPAIRED_CLEAN_SQL,
    "ingest_status": ep.INGEST_STATUS_SQL,
    "table_freshness": ep.TABLE_FRESHNESS_SQL,
    "curate_run_summary": ep.CURATE_RUN_SUMMARY_SQL,
    "homicide_street_days": ep.HOMICIDE_STREET_DAYS_SQL,
    "crimes_near_alerts": ep.CRIMES_NEAR_ALERTS_SQL,
    "ingest_missed_records": ep.MISSED_RECORDS_INGESTED_SQL,
    "refresh_changed_homicides": ep.REFRESHED_HOMICIDES_SQL,
    "alerts_before_homicide": ep.ALERTS_BEFORE_HOMICIDE_SQL,
}

SF = os.environ.get("TEST_SF", "sf0.01")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], SF)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, folder, con, name):
    df = getattr(ep, name)(spark, folder)
    assert_same(df, con, PAIRS[name], name)
