"""Column expressions: lenient casts, street keys, labels and formatting."""

from alertlake.functions.columns import (
    CORRECTED_HOUR_BUCKETS,
    DEFAULT_HOUR_LABEL,
    HOUR_BUCKETS,
    NULL_PARTITION_MARKER,
    WEEKDAY_CODES,
    after_midnight,
    day_from_prefix,
    day_text,
    day_type,
    fetch_bound,
    first_coordinate,
    flag_positive,
    geo_point,
    hour_category,
    lenient_double,
    lenient_int,
    parse_partition_id,
    partition_id,
    prefer,
    status_message,
    street_key,
    wallclock_micros,
    wallclock_timestamp,
)

__all__ = [
    "CORRECTED_HOUR_BUCKETS", "DEFAULT_HOUR_LABEL", "HOUR_BUCKETS", "NULL_PARTITION_MARKER",
    "WEEKDAY_CODES", "after_midnight", "day_from_prefix", "day_text", "day_type",
    "fetch_bound", "first_coordinate", "flag_positive", "geo_point", "hour_category",
    "lenient_double", "lenient_int", "parse_partition_id", "partition_id", "prefer",
    "status_message", "street_key", "wallclock_micros", "wallclock_timestamp",
]
