"""Enrichment of raw alerts: calendar features and same-day homicide counts.

For a window [start, end]:

1. alerts: raw rows dated in the window (day-partition pruning), one per
   ``unique_id``: the latest load, ties broken by the other columns ascending,
   NULLs last;
2. counts: crimes of type exactly ``HOMICIDE`` dated on or after ``start``,
   counted per (day, hour, street, district, ward), then reduced over hours to
   the busiest hour (or the day's total) per (day, street, district, ward);
3. a left join of alerts to counts on day, street, district and ward.

Homicides are filtered before grouping (other crimes can never join), counts are
reduced over hours before the join (so the join maps one alert to at most one
row), and alerts are deduplicated before the join. Each is a rewrite that keeps
the result of joining first and grouping after, while shuffling far less.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.functions import (
    CORRECTED_HOUR_BUCKETS, HOUR_BUCKETS, WEEKDAY_CODES, day_type, flag_positive, hour_category,
    street_key,
)
from alertlake.operators.aggregates import collapse_max, conditional_counts, latest_per_key
from alertlake.operators.joins import left_join_on
from alertlake.operators.projection import filter_date_between, filter_date_from, masked_crimes
from alertlake.schemas import CLEAN_COLUMNS

CRIME_TYPE = "HOMICIDE"
COUNT_KEYS = ["date", "event_hour", "block", "district", "ward"]


def hourly_counts(crimes: DataFrame, start: dt.date | None, crime_type: str = CRIME_TYPE) -> DataFrame:
    """Crimes on or after ``start`` per (date, event_hour, block, district, ward),
    keys blanked on other crime types, with the number of ``crime_type`` rows."""
    src = filter_date_from(crimes, start) if start is not None else crimes
    return conditional_counts(masked_crimes(src, crime_type), COUNT_KEYS, F.col("homicide"), "homicides")


def homicide_hours(crimes: DataFrame, start: dt.date | None, crime_type: str = CRIME_TYPE) -> DataFrame:
    """Only the groups with matching crimes: non-NULL keys, count above 0."""
    src = filter_date_from(crimes, start) if start is not None else crimes
    hit = src.where(F.col("primary_type") == F.lit(crime_type))
    return conditional_counts(masked_crimes(hit, crime_type), COUNT_KEYS, F.col("homicide"), "homicides")


def daily_counts(crimes: DataFrame, start: dt.date | None, combine: str = "max",
                 crime_type: str = CRIME_TYPE) -> DataFrame:
    """Per (date, street, district, ward): the busiest hour's count (``max``) or the
    day's total (``sum``). Unique on its four keys."""
    hours = homicide_hours(crimes, start, crime_type)
    return collapse_max(hours, ["date", "block", "district", "ward"], "homicides", 0, combine) \
        .withColumnRenamed("block", "street")


def dedup_alerts(raw: DataFrame) -> DataFrame:
    """One raw row per ``unique_id``: latest ``server_timestamp``, then the other
    columns ascending, NULLs last."""
    return latest_per_key(raw, "unique_id", "server_timestamp")


def enrich_alerts(alerts: DataFrame, counts: DataFrame, *, trim_street: bool = False,
                  hour_buckets=HOUR_BUCKETS, weekday_codes=WEEKDAY_CODES,
                  keep_block: bool = False) -> DataFrame:
    """Join deduplicated alerts to daily counts and project the clean columns."""
    a = alerts.withColumn("_street", street_key("block", trim=trim_street))
    c = counts.select(F.col("date").alias("_c_date"), F.col("street").alias("_c_street"),
                      F.col("district").alias("_c_district"), F.col("ward").alias("_c_ward"),
                      F.col("homicides").alias("_c_homicides"))
    j = left_join_on(a, c, [("event_date", "_c_date"), ("_street", "_c_street"),
                            ("district", "_c_district"), ("ward", "_c_ward")])
    homicides = F.coalesce(F.col("_c_homicides"), F.lit(0)).cast("long")
    matched_street = F.when(homicides > 0, F.col("_c_street"))
    block = F.col("block") if keep_block else F.coalesce(matched_street, F.col("block"))
    out = j.select(
        F.col("unique_id").alias("event_id"),
        F.col("timestamp").alias("event_time"),
        "event_date",
        F.year("event_date").cast("long").alias("event_year"),
        F.col("month").alias("event_month"),
        F.dayofmonth("event_date").cast("long").alias("event_day_of_month"),
        F.col("day_of_week").alias("event_day_of_week"),
        day_type("day_of_week", weekday_codes).alias("day_type"),
        F.col("hour").alias("hour_of_day"),
        hour_category("hour", hour_buckets).alias("hour_category"),
        F.col("incident_type_description").alias("event_type"),
        F.col("rounds").alias("rounds_fired"),
        F.col("community_area").alias("neighbourhood"),
        block.alias("block"),
        "ward", "district", "illinois_house_district", "illinois_senate_district",
        "zip_code", "latitude", "longitude",
        homicides.alias("homicides"),
        flag_positive(homicides).alias("is_homicide"),
    )
    return out.select(*CLEAN_COLUMNS)


def enrich_events(raw: DataFrame, crimes: DataFrame, start: dt.date, end: dt.date, *,
                  trim_street: bool = False, combine: str = "max", hour_buckets=HOUR_BUCKETS,
                  keep_block: bool = False, weekday_codes=WEEKDAY_CODES) -> DataFrame:
    """Clean rows for the alerts dated in [start, end], one per alert id.

    The defaults reproduce the curated table as it has always been computed:
    untrimmed alert street keys, the busiest hour's count, the historical hour
    buckets, and the matched street replacing the block."""
    alerts = dedup_alerts(filter_date_between(raw, start, end, "event_date"))
    counts = daily_counts(crimes, start, combine)
    return enrich_alerts(alerts, counts, trim_street=trim_street, hour_buckets=hour_buckets,
                         weekday_codes=weekday_codes, keep_block=keep_block)


def enrich_events_corrected(raw: DataFrame, crimes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The enrichment with its four evident slips corrected: trimmed alert street
    keys, the day's total count, corrected hour buckets, the alert's own block."""
    return enrich_events(raw, crimes, start, end, trim_street=True, combine="sum",
                         hour_buckets=CORRECTED_HOUR_BUCKETS, keep_block=True)
