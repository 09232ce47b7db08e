"""Reports and repairs over the raw, clean, feed and crime tables.

Every report is a grouped aggregate (partial aggregation before the shuffle),
so a hot key such as one block holding a large share of the rows is reduced
map-side. Distinct counts are computed by grouping on (group, id) first rather
than by collecting sets per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions import day_from_prefix, street_key, wallclock_micros, wallclock_timestamp
from alertlake.operators.aggregates import keep_first, max_of_each, ordering
from alertlake.operators.projection import missing_fields
from alertlake.plans.enrich import daily_counts, dedup_alerts
from alertlake.schemas import CLEAN_COLUMNS, KEPT_FEED_COLUMNS, RAW_COLUMNS
from alertlake.session import ensure_checkpoint_dir
from alertlake.sources.tables import NULL_PARTITION


def _complete_flag() -> F.Column:
    cond = F.lit(True)
    for c in KEPT_FEED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def raw_reload_report(raw: DataFrame) -> DataFrame:
    """Alert ids loaded more than once: loads, distinct versions ignoring the load
    time, first and last load, and whether non-NULL rounds disagree."""
    content = [c for c in RAW_COLUMNS if c not in ("server_timestamp",)]
    per_version = raw.groupBy(*content).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("server_timestamp").alias("_first"),
        F.max("server_timestamp").alias("_last"))
    out = per_version.groupBy("unique_id").agg(
        F.sum("_n").cast("long").alias("loads"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min("_first").alias("first_load"),
        F.max("_last").alias("last_load"),
        (F.coalesce(F.min("rounds") != F.max("rounds"), F.lit(False))).alias("rounds_changed"))
    return out.where(F.col("loads") >= 2)


def monthly_district_summary(clean: DataFrame) -> DataFrame:
    """Per (year, month, district): distinct alerts, rows, rounds fired and
    distinct homicide-linked alerts."""
    keys = ["event_year", "event_month", "district"]
    per_id = clean.groupBy(*keys, "event_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("rounds_fired").alias("_rounds"),
        F.max(F.col("is_homicide").cast("int")).alias("_hom"))
    return per_id.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("alerts"),
        F.sum("_rows").cast("long").alias("rows"),
        F.coalesce(F.sum("_rounds"), F.lit(0)).cast("long").alias("rounds_total"),
        F.coalesce(F.sum(F.coalesce(F.col("_hom"), F.lit(0))), F.lit(0)).cast("long").alias("homicide_alerts"))


def top_blocks_by_year(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` blocks with the most distinct alerts per year, ties kept."""
    per = (clean.where(F.col("event_year").isNotNull() & F.col("block").isNotNull())
           .groupBy("event_year", "block")
           .agg(F.count_distinct("event_id").cast("long").alias("alerts")))
    w = Window.partitionBy("event_year").orderBy(F.col("alerts").desc())
    return per.withColumn("rank", F.rank().over(w).cast("long")).where(F.col("rank") <= k)


def day_hour_profile(clean: DataFrame) -> DataFrame:
    """Per (day type, hour category): distinct alerts, distinct homicide-linked
    alerts and the mean of non-NULL rounds over rows."""
    keys = ["day_type", "hour_category"]
    per_id = clean.groupBy(*keys, "event_id").agg(
        F.sum("rounds_fired").alias("_rsum"), F.count("rounds_fired").alias("_rcnt"),
        F.max(F.col("is_homicide").cast("int")).alias("_hom"))
    return per_id.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("alerts"),
        F.coalesce(F.sum(F.coalesce(F.col("_hom"), F.lit(0))), F.lit(0)).cast("long").alias("homicide_alerts"),
        F.try_divide(F.sum("_rsum"), F.sum("_rcnt")).cast("double").alias("mean_rounds"))


def crime_latest_versions(crimes: DataFrame) -> DataFrame:
    """The current version of each incident: latest ``updated_on``, ties broken
    by all columns ascending, NULLs last."""
    order = ordering(crimes, [F.col("updated_on").desc_nulls_last()], exclude=["updated_on"])
    return keep_first(crimes, ["id"], order)


def landing_file_audit(feed: DataFrame) -> DataFrame:
    """Per landed file: records, distinct alerts, complete records, unreadable
    event times, event-day range and landing-time range."""
    day = day_from_prefix("date")
    return feed.groupBy("landed_file").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_distinct("unique_id").cast("long").alias("alerts"),
        F.count_if(_complete_flag()).cast("long").alias("complete"),
        F.count_if(wallclock_timestamp("date").isNull()).cast("long").alias("unreadable_dates"),
        F.min(day).alias("first_event_date"),
        F.max(day).alias("last_event_date"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Feed records that ingest drops as incomplete, with the kept fields that are NULL."""
    return feed.where(~_complete_flag()).select(
        "unique_id", "landed_file", "landed_at", missing_fields(KEPT_FEED_COLUMNS).alias("missing"))


def missed_feed_records(feed: DataFrame, raw: DataFrame, watermark: dt.date) -> DataFrame:
    """Complete feed records that incremental ingest never loads: their id has no
    complete record after the watermark's midnight and is absent from raw."""
    bound = F.lit(watermark).cast("timestamp_ntz")
    complete = _complete_flag()
    later = complete & F.coalesce(wallclock_timestamp("date") > bound, F.lit(False))
    per_id = feed.groupBy("unique_id").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.min("landed_at").alias("first_landed"),
        F.min(F.when(complete, day_from_prefix("date"))).alias("event_date"),
        F.max(complete.cast("int")).alias("_complete"),
        F.max(later.cast("int")).alias("_later"))
    candidates = per_id.where((F.col("_complete") == 1) & (F.col("_later") == 0))
    loaded = raw.select("unique_id").distinct()
    return candidates.join(loaded, "unique_id", "left_anti").select(
        "unique_id", "records", "first_landed", "event_date")


def unprocessed_late_alerts(raw: DataFrame, clean: DataFrame, start: dt.date | None) -> DataFrame:
    """Raw alerts dated before the logged start that the clean table lacks."""
    if start is None:
        return raw.sparkSession.createDataFrame([], "unique_id string, first_date date, loads bigint")
    per_id = raw.groupBy("unique_id").agg(
        F.min(F.when(F.col("event_date") < F.lit(start), F.col("event_date"))).alias("first_date"),
        F.count(F.lit(1)).cast("long").alias("loads"))
    stored = clean.select(F.col("event_id").alias("unique_id")).distinct()
    return (per_id.where(F.col("first_date").isNotNull())
            .join(stored, "unique_id", "left_anti")
            .select("unique_id", "first_date", "loads"))


def duplicate_ids_across_days(clean: DataFrame) -> DataFrame:
    """Clean-table ids stored on two or more days, with those days in order."""
    days = clean.where(F.col("event_date").isNotNull()).select("event_id", "event_date").distinct()
    per = days.groupBy("event_id").agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        F.sort_array(F.collect_list("event_date")).alias("dates"),
        F.max("event_date").alias("latest"))
    return per.where(F.col("days") >= 2)


def repair_duplicate_ids(clean: DataFrame) -> DataFrame:
    """The clean table with each id stored once, on its latest day: among the
    id's rows on its latest non-NULL day (or all its rows if none), the first by
    all columns ascending, NULLs last."""
    order = [F.col("event_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in CLEAN_COLUMNS if c not in ("event_id", "event_date")]
    return keep_first(clean, ["event_id"], order)


CLEAN_VALUE_COLUMNS = [c for c in CLEAN_COLUMNS if c != "event_id"]


def clean_drift_report(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Alerts whose stored rows differ from a fresh enrichment: missing (only
    fresh), extra (only stored) or changed, with the differing columns.

    Ids are unique among the fresh rows. So a column has changed for an id if its
    fresh and stored values together are not all the same, which one partial
    aggregate over both tables tells."""
    rows = fresh.select("event_id", F.lit(0).alias("_stored"), *CLEAN_VALUE_COLUMNS).unionAll(
        stored.select("event_id", F.lit(1).alias("_stored"), *CLEAN_VALUE_COLUMNS))
    differs = [(F.coalesce(F.min(c) != F.max(c), F.lit(False)) | ~F.count(c).isin(0, F.count(F.lit(1)))).alias(c)
               for c in CLEAN_VALUE_COLUMNS]
    per_id = rows.groupBy("event_id").agg(F.sum("_stored").cast("long").alias("stored_rows"), F.min("_stored").alias("_least"), *differs)
    status = (F.when(F.col("stored_rows") == 0, F.lit("missing"))
               .when(F.col("_least") == 1, F.lit("extra")).otherwise(F.lit("changed")))
    changed = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in CLEAN_VALUE_COLUMNS]))
    out = per_id.select("event_id", status.alias("status"),
                        F.when(status == "changed", changed).otherwise(F.array().cast("array<string>")).alias("columns"),
                        "stored_rows")
    return out.where((F.col("status") != "changed") | (F.size("columns") > 0))


def _repeated_ids(clean: DataFrame) -> DataFrame:
    return clean.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("event_id")


def days_of_repeated_ids(clean: DataFrame) -> list[dt.date | None]:
    """The days on which ids are stored that have more than one row; None stands for rows without a day."""
    return [r[0] for r in clean.join(_repeated_ids(clean), "event_id", "left_semi").select("event_date").distinct().collect()]


def repair_table(clean_table) -> list:
    """Rewrite only the day partitions of a clean table that lose rows, so each
    id is stored once on its latest day. Returns the rewritten days.

    Only ids stored more than once are ranked: they are found by one partially
    aggregated pass over ``event_id`` (kept in the checkpoint folder, since three
    steps reuse it), so the full rows shuffled are those of repeated ids alone."""
    clean_table.recover()
    df = clean_table.read()
    ensure_checkpoint_dir(clean_table.spark)
    repeated = _repeated_ids(df).checkpoint()
    repeated_rows = df.join(repeated, "event_id", "left_semi")
    days = [r[0] for r in repeated_rows.select("event_date").distinct().collect()]
    if not days:
        return []
    non_null = [d for d in days if d is not None]
    cond = F.col("event_date").isin(*non_null) if non_null else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col("event_date").isNull()
    others = df.where(cond).join(repeated, "event_id", "left_anti")
    rewritten = others.unionByName(repair_duplicate_ids(repeated_rows))
    clean_table.replace_partitions(rewritten, [NULL_PARTITION if d is None else d.isoformat() for d in days],
                                   "repair-duplicate-ids")
    return sorted(non_null)


def table_freshness(raw: DataFrame, clean: DataFrame, run_log: DataFrame, crimes: DataFrame) -> DataFrame:
    """One row: the latest day of the raw table, the clean table, the run log's
    cutoff and the crime table, with the days the curate lags behind the crimes
    and the clean table behind the raw table (NULL where a side is empty)."""
    latest = max_of_each(
        (raw, F.col("event_date"), "raw_latest_day"),
        (clean, F.col("event_date"), "clean_latest_day"),
        (run_log, F.col("last_cutoff"), "logged_cutoff"),
        (crimes, F.col("date").cast("date"), "crime_latest_day"))
    return latest.select(
        "raw_latest_day", "clean_latest_day", "logged_cutoff", "crime_latest_day",
        F.datediff("crime_latest_day", "logged_cutoff").cast("long").alias("curate_lag_days"),
        F.datediff("raw_latest_day", "clean_latest_day").cast("long").alias("clean_lag_days"))


def homicide_street_days(raw: DataFrame, crimes: DataFrame) -> DataFrame:
    """Per (day, street, district, ward) with a homicide: the day's homicides,
    and the alerts keyed to it the way the enrichment keys them (latest load of
    each alert, untrimmed alert street) with their rounds fired. Both sides are
    aggregated per key before a one-to-one join, so no key fans out."""
    homicides = daily_counts(crimes, None, combine="sum")
    alerts = (dedup_alerts(raw)
              .groupBy(F.col("event_date").alias("_d"), street_key("block").alias("_s"),
                       F.col("district").alias("_di"), F.col("ward").alias("_w"))
              .agg(F.count(F.lit(1)).alias("_alerts"), F.sum("rounds").alias("_rounds")))
    j = homicides.join(alerts, (homicides["date"] == alerts["_d"]) & (homicides["street"] == alerts["_s"])
                       & (homicides["district"] == alerts["_di"]) & (homicides["ward"] == alerts["_w"]), "left")
    return j.select("date", "street", "district", "ward", "homicides",
                    F.coalesce(F.col("_alerts"), F.lit(0)).cast("long").alias("alerts"),
                    F.coalesce(F.col("_rounds"), F.lit(0)).cast("long").alias("rounds_fired"))


# Event times in the feed are local wall-clock times of the city, in this zone.
FEED_ZONE = "America/Chicago"


def feed_landing_lag(feed: DataFrame, zone: str = FEED_ZONE) -> DataFrame:
    """Per landed file and event day: how long records took from event time to
    landing, in minutes (median, 95th percentile, maximum), over records whose
    event time reads. A percentile is the smallest lag that so many records do not
    exceed. Records are first counted by their lag, so what is put in order is one
    row for each different lag of a day."""
    event = wallclock_timestamp("date")
    lag = F.unix_micros(F.col("landed_at")) - wallclock_micros(F.convert_timezone(F.lit(zone), F.lit("UTC"), event))
    day = ["landed_file", "event_date"]
    counted = (feed.where(event.isNotNull()).groupBy("landed_file", day_from_prefix("date").alias("event_date"), lag.alias("_lag"))
               .agg(F.count(F.lit(1)).alias("_n")))
    ranked = (counted.withColumn("_up_to", F.sum("_n").over(Window.partitionBy(*day).orderBy("_lag")))
              .withColumn("_all", F.sum("_n").over(Window.partitionBy(*day))))

    def minutes(micros: F.Column, name: str) -> F.Column:
        return (micros / F.lit(60_000_000.0)).alias(name)

    def reached_by(percent: int) -> F.Column:
        return F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col("_lag")))

    return ranked.groupBy(*day).agg(
        F.sum("_n").cast("long").alias("records"), minutes(reached_by(50), "lag_median_minutes"),
        minutes(reached_by(95), "lag_p95_minutes"), minutes(F.max("_lag"), "lag_max_minutes"))


REVISED_FIELDS = [c for c in RAW_COLUMNS if c not in ("unique_id", "server_timestamp")]
LOAD_BUCKET_SECONDS = 3600


def alert_revision_history(raw: DataFrame, bucket_seconds: int = LOAD_BUCKET_SECONDS) -> DataFrame:
    """Per alert id, the fields that changed from one load to the next, in load-time order.

    Exact repeats of a row are one load. Loads of an id are ordered by load time, then by their
    values (NULLs first) so that two different loads stamped with the same instant still have a
    fixed order. One row is returned per consecutive pair of loads that differs in at least one
    field: the later load's number (1 is the first load), both load times and the changed field
    names in column order. NULL compared with NULL is no change.

    The previous load is found within (id, load-time bucket), so the loads of one busy id are
    spread over many tasks. The first load of each bucket takes the last load of the id's
    previous non-empty bucket from a per-(id, bucket) summary of one row per bucket, taken from
    the same partitioning as the in-bucket ordering.
    """
    loads = (raw.select("unique_id", "server_timestamp", *REVISED_FIELDS).dropDuplicates()
             .withColumn("_bucket", F.floor(F.unix_seconds("server_timestamp") / F.lit(bucket_seconds))))
    order = [F.col("server_timestamp").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in REVISED_FIELDS]
    load = F.struct("server_timestamp", *REVISED_FIELDS)
    in_bucket = Window.partitionBy("unique_id", "_bucket").orderBy(*order)
    whole_bucket = Window.partitionBy("unique_id", "_bucket")
    loads = (loads.withColumn("_pos", F.row_number().over(in_bucket))
             .withColumn("_prev_in_bucket", F.lag(load).over(in_bucket))
             .withColumn("_n", F.count(F.lit(1)).over(whole_bucket)))

    # The last load of each bucket comes from the same partitioning, without another shuffle.
    per_bucket = loads.where(F.col("_pos") == F.col("_n")).select(
        "unique_id", "_bucket", load.alias("_last"), "_n")
    by_bucket = Window.partitionBy("unique_id").orderBy(F.col("_bucket").asc_nulls_first())
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        F.col("unique_id").alias("_id"), F.col("_bucket").alias("_b"),
        F.lag("_last").over(by_bucket).alias("_prev_bucket_last"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))

    j = loads.join(per_bucket, F.col("unique_id").eqNullSafe(F.col("_id"))
                   & F.col("_bucket").eqNullSafe(F.col("_b")))
    prev = F.when(F.col("_pos") == 1, F.col("_prev_bucket_last")).otherwise(F.col("_prev_in_bucket"))
    j = j.withColumn("_prev", prev).where(F.col("_prev").isNotNull())
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_prev")[c]), F.lit(c)) for c in REVISED_FIELDS]))
    return (j.select(
        "unique_id",
        (F.col("_before") + F.col("_pos")).cast("long").alias("load_number"),
        F.col("_prev")["server_timestamp"].alias("previous_load_time"),
        F.col("server_timestamp").alias("load_time"),
        changed.alias("changed_fields"))
        .where(F.size("changed_fields") > 0))
