"""High-water marks and the run log.

Ingest resumes after the raw table's latest day partition; curate runs from the
run log's largest cutoff to the crime table's latest day. Each mark is a
one-row aggregate, collected once and passed on as a literal so the later
scans prune partitions by it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.schemas import RUN_LOG_SCHEMA
from alertlake.sources.tables import Table, append_rows

INGEST_START = dt.date(2017, 1, 1)
CURATE_START = dt.date(2017, 1, 13)


def watermark_frame(raw: DataFrame, default: dt.date = INGEST_START, column: str = "event_date") -> DataFrame:
    """One row: the latest non-NULL day, or ``default`` when there is none."""
    return raw.agg(F.coalesce(F.max(column), F.lit(default)).alias("watermark"))


def partition_watermark(table: Table, default: dt.date = INGEST_START) -> tuple[dt.date, bool]:
    """The latest non-NULL day partition of a partitioned table, from the folder
    listing (no data is read), and whether any such partition exists."""
    days = table.partitions()
    return (days[-1], True) if days else (default, False)


def window_frame(run_log: DataFrame, crimes: DataFrame, default_start: dt.date = CURATE_START) -> DataFrame:
    """One row (start_date, end_date): the default when the log has no rows, else
    its largest cutoff (NULL when all are NULL); the day of the latest crime of
    any type (NULL when there is none)."""
    # Both inputs feed one global aggregate: each side fills its own columns and
    # leaves the other's NULL, so the scans are partially aggregated in one job.
    log = run_log.select(F.lit(1).alias("_log"), F.col("last_cutoff").alias("_cutoff"),
                         F.lit(None).cast("timestamp_ntz").alias("_crime"))
    crime = crimes.select(F.lit(None).cast("int").alias("_log"), F.lit(None).cast("date").alias("_cutoff"),
                          F.col("date").cast("timestamp_ntz").alias("_crime"))
    both = log.unionByName(crime).agg(F.count("_log").alias("n"), F.max("_cutoff").alias("m"),
                                      F.max("_crime").cast("date").alias("end_date"))
    start = F.when(F.col("n") == 0, F.lit(default_start)).otherwise(F.col("m"))
    return both.select(start.alias("start_date"), "end_date")


def batch_window(run_log: DataFrame, crimes: DataFrame,
                 default_start: dt.date = CURATE_START) -> tuple[dt.date | None, dt.date | None]:
    row = window_frame(run_log, crimes, default_start).first()
    return row["start_date"], row["end_date"]


def record_run(spark: SparkSession, path: str, today: dt.date, cutoff: dt.date,
               run_key: str | None = None) -> None:
    """Append one (run day, window end) row to the run log."""
    append_rows(spark, path, RUN_LOG_SCHEMA, [(today, cutoff)], run_key)
