"""Row-preserving steps: reorder, drop, rename, mask and pack columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.functions import street_key

# Raw column -> curated column, for the columns the clean table renames.
CLEAN_RENAMES = {
    "unique_id": "event_id",
    "timestamp": "event_time",
    "month": "event_month",
    "day_of_week": "event_day_of_week",
    "hour": "hour_of_day",
    "incident_type_description": "event_type",
    "rounds": "rounds_fired",
    "community_area": "neighbourhood",
}


def add_day_text(df: DataFrame, source: str = "date", name: str = "event_date",
                 position: int = 1) -> DataFrame:
    """Add the first 10 characters of ``source`` as text and place it at ``position``."""
    cols = [c for c in df.columns if c != name]
    cols.insert(position, name)
    return df.withColumn(name, F.substring(F.col(source), 1, 10)).select(*cols)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.drop(*names)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``subset`` (all columns by default).
    Empty strings and placeholder texts are values and survive."""
    cols = list(subset) if subset is not None else df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def missing_fields(cols: Sequence[str]) -> Column:
    """Names of the given columns that are NULL in a row, in order."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                    lambda x: x.isNotNull())


def rename_to_clean(df: DataFrame, renames: dict[str, str] = CLEAN_RENAMES,
                    leave_out: Sequence[str] = ("area", "server_timestamp"),
                    order: Sequence[str] | None = None) -> DataFrame:
    """Select raw alert columns under their curated names, in ``order`` (by
    default the clean table's column order)."""
    from alertlake.schemas import CLEAN_COLUMNS
    order = list(order) if order is not None else CLEAN_COLUMNS
    cols = {renames.get(c, c): F.col(c).alias(renames.get(c, c)) for c in df.columns if c not in leave_out}
    return df.select(*[cols[n] for n in order if n in cols])


def select_except(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[c for c in df.columns if c != name])


def expand_struct(df: DataFrame, name: str = "_row") -> DataFrame:
    """Pack each row into one struct value and expand it back into columns."""
    return df.select(F.struct(*df.columns).alias(name)).select(f"{name}.*")


def mask_unless(df: DataFrame, predicate: Column, columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` to NULL on rows where ``predicate`` is not true."""
    return df.withColumns({c: F.when(predicate, F.col(c)) for c in columns})


def masked_crimes(crimes: DataFrame, crime_type: str = "HOMICIDE") -> DataFrame:
    """Crimes keyed for counting: day, hour, street, district and ward, with the
    keys blanked on every crime that is not exactly ``crime_type``."""
    hit = F.coalesce(F.col("primary_type") == F.lit(crime_type), F.lit(False))
    keyed = crimes.select(
        "id",
        F.col("date").cast("date").alias("date"),
        F.hour("date").cast("long").alias("event_hour"),
        street_key("block", trim=True).alias("block"),
        "district", "ward",
        hit.alias("homicide"),
    )
    return mask_unless(keyed, F.col("homicide"), ["event_hour", "block", "district", "ward"])


def filter_after_watermark(df: DataFrame, day: dt.date, column: str = "date") -> DataFrame:
    """Feed rows whose event time is strictly later than midnight of ``day``."""
    from alertlake.functions import after_midnight
    return df.where(after_midnight(column, day))


def filter_date_from(df: DataFrame, start: dt.date, column: str = "date") -> DataFrame:
    """Rows whose timestamp falls on or after ``start`` (no upper bound).

    Written as a timestamp bound so the predicate reaches the Parquet scan."""
    return df.where(F.col(column) >= F.lit(start).cast("timestamp_ntz"))


def filter_date_between(df: DataFrame, start: dt.date, end: dt.date,
                        column: str = "event_date") -> DataFrame:
    """Rows whose day lies in [start, end]; prunes day partitions."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))
