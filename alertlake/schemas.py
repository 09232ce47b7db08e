"""Declared schemas of the alert tables and helpers to hold rows to them.

Feed columns are all text. The raw table holds typed alerts, one row per alert
per load; the clean table holds enriched alerts; the run log holds curate
checkpoints. Event times are local wall-clock values (``timestamp_ntz``); load
times are instants (``timestamp``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 21 feed fields in feed order. Fields 8, 9, 20 and 21 are not loaded.
FEED_COLUMNS = [
    "date", "block", "zip_code", "ward", "community_area", "area", "district",
    "extra_8", "extra_9", "unique_id", "month", "day_of_week", "hour",
    "incident_type_description", "rounds", "illinois_house_district",
    "illinois_senate_district", "latitude", "longitude", "extra_20", "extra_21",
]
UNUSED_FEED_COLUMNS = ["extra_8", "extra_9", "extra_20", "extra_21"]
KEPT_FEED_COLUMNS = [c for c in FEED_COLUMNS if c not in UNUSED_FEED_COLUMNS]

FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])

# Feed fields read as 32-bit integers and stored as bigint.
INTEGER_FEED_COLUMNS = [
    "zip_code", "ward", "district", "month", "day_of_week", "hour", "rounds",
    "illinois_house_district", "illinois_senate_district",
]
DOUBLE_FEED_COLUMNS = ["latitude", "longitude"]

RAW_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("block", T.StringType()),
    T.StructField("zip_code", T.LongType()),
    T.StructField("ward", T.LongType()),
    T.StructField("community_area", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("district", T.LongType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("month", T.LongType()),
    T.StructField("day_of_week", T.LongType()),
    T.StructField("hour", T.LongType()),
    T.StructField("incident_type_description", T.StringType()),
    T.StructField("rounds", T.LongType()),
    T.StructField("illinois_house_district", T.LongType()),
    T.StructField("illinois_senate_district", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("server_timestamp", T.TimestampType()),
])
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

CLEAN_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType(), False),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_year", T.LongType()),
    T.StructField("event_month", T.LongType()),
    T.StructField("event_day_of_month", T.LongType()),
    T.StructField("event_day_of_week", T.LongType()),
    T.StructField("day_type", T.StringType()),
    T.StructField("hour_of_day", T.LongType()),
    T.StructField("hour_category", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("rounds_fired", T.LongType()),
    T.StructField("neighbourhood", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("ward", T.LongType()),
    T.StructField("district", T.LongType()),
    T.StructField("illinois_house_district", T.LongType()),
    T.StructField("illinois_senate_district", T.LongType()),
    T.StructField("zip_code", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("homicides", T.LongType()),
    T.StructField("is_homicide", T.BooleanType()),
])
CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("last_run", T.DateType()),
    T.StructField("last_cutoff", T.DateType()),
])

CRIMES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("block", T.StringType()),
    T.StructField("iucr", T.StringType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("domestic", T.BooleanType()),
    T.StructField("beat", T.LongType()),
    T.StructField("district", T.LongType()),
    T.StructField("ward", T.LongType()),
    T.StructField("community_area", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("updated_on", T.TimestampType()),
])

# Declared warehouse types and their Spark types. TIMESTAMP is an instant for
# load-time fields and local wall-clock time otherwise.
DECLARED_TYPES = {
    "STRING": T.StringType(),
    "INT64": T.LongType(),
    "FLOAT64": T.DoubleType(),
    "BOOL": T.BooleanType(),
    "DATE": T.DateType(),
}
INSTANT_FIELDS = {"server_timestamp"}


def spark_type(declared: str, name: str) -> T.DataType:
    """Spark type of a declared field type."""
    if declared == "TIMESTAMP":
        return T.TimestampType() if name in INSTANT_FIELDS else T.TimestampNTZType()
    return DECLARED_TYPES[declared]


def schema_from_fields(fields: list[dict]) -> tuple[T.StructType, str | None]:
    """Build a StructType and the partition column from declared field records.

    Each record has ``name``, ``type``, ``mode`` (NULLABLE or REQUIRED), and
    optionally ``description``, ``position`` and ``partition_field``.
    """
    ordered = sorted(fields, key=lambda f: f.get("position", 0))
    struct = T.StructType([
        T.StructField(
            f["name"], spark_type(f["type"], f["name"]), f.get("mode") != "REQUIRED",
            {"comment": f["description"]} if f.get("description") else {},
        )
        for f in ordered
    ])
    parts = [f["name"] for f in ordered if f.get("partition_field")]
    return struct, (parts[0] if parts else None)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types, and fail
    the job on a NULL in a non-nullable field. Values are not otherwise changed."""
    cols: list[Column] = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(
                f"NULL in required field {field.name}"))).otherwise(c)
        cols.append(c.alias(field.name, metadata=field.metadata))
    return df.select(*cols)
