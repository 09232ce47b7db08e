"""Columns of vectors: which of them can be computed with, and their numbers as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_sound(column: str) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    entries = F.col(column).cast("array<double>")
    return F.coalesce((F.size(entries) > 0) & F.forall(
        entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def sound_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows with sound vectors of one length: the one that most of them have, the longest of several such."""
    sound = vectors.where(is_sound(column))
    length = sound.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return sound.where(F.size(column) == (length["length"] if length else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of an array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
