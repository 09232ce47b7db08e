"""Aggregations: conditional counts, fan-out collapse, keyed dedup, bounded lists.

All of them aggregate partially before the shuffle (hash aggregation, or a
partial ``WindowGroupLimit`` for top-1 per key), so a key holding a large share
of the rows is reduced map-side before it reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordering(df: DataFrame, first: Sequence[Column] = (), rest_of: Sequence[str] | None = None,
             exclude: Sequence[str] = ()) -> list[Column]:
    """A total order: ``first``, then the remaining columns ascending, NULLs last."""
    cols = rest_of if rest_of is not None else df.columns
    return list(first) + [F.col(c).asc_nulls_last() for c in cols if c not in exclude]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first in ``order``. NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))


def latest_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """One row per ``key``: the latest ``time_col``, ties broken by the other
    columns in table order, ascending, NULLs last."""
    order = ordering(df, [F.col(time_col).desc_nulls_last()], exclude=[key, time_col])
    return keep_first(df, [key], order)


def conditional_counts(df: DataFrame, keys: Sequence[str], predicate: Column,
                       name: str = "n") -> DataFrame:
    """Rows per group of ``keys`` (NULLs grouping together) that satisfy ``predicate``."""
    return df.groupBy(*keys).agg(F.count_if(predicate).cast("long").alias(name))


def collapse_max(df: DataFrame, keys: Sequence[str], value: str, default: int = 0,
                 combine: str = "max") -> DataFrame:
    """One row per distinct ``keys``; ``value`` becomes the largest (or the sum,
    with ``combine='sum'``) of its non-NULL values, or ``default`` if none."""
    agg = F.max if combine == "max" else F.sum
    return df.groupBy(*keys).agg(F.coalesce(agg(value), F.lit(default)).cast("long").alias(value))


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def collect_limited(df: DataFrame, key: str, value: str, n: int = 1, name: str = "values") -> DataFrame:
    """At most ``n`` values of ``value`` per ``key``, each from a different row.

    The per-key limit runs before the list is built (and map-side, as a partial
    window group limit), so a hot key never builds a list longer than ``n``."""
    w = Window.partitionBy(key).orderBy(F.col(value).asc_nulls_last())
    limited = df.select(key, value).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return limited.groupBy(key).agg(F.collect_list(value).alias(name))


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias(name))


def max_of_each(*parts: tuple[DataFrame, Column, str]) -> DataFrame:
    """One row holding the largest value of each (frame, column, name) part; NULL
    for a part with no non-NULL value. The parts are unioned, each filling only
    its own column, and reduced by one global aggregate."""
    names = [name for _, _, name in parts]
    types = {name: df.select(column.alias(name)).schema[0].dataType for df, column, name in parts}
    sides = [df.select(*[column.alias(n) if n == name else F.lit(None).cast(types[n]).alias(n)
                         for n in names])
             for df, column, name in parts]
    return _union_all(sides).agg(*[F.max(n).alias(n) for n in names])


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
