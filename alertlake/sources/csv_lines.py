"""Strict loading of comma-separated export files held as numbered lines.

Each file is its lines in ``line_no`` order. A first line equal to the header
of the raw columns is skipped. Every other line is one record of exactly as
many fields as the raw schema has, where a double-quoted field may hold commas.
A file is refused whole if any record has the wrong number of fields, an
unclosed quote (a quoted newline splits a record over two lines, which is not
allowed), or a value that does not read as its column type. Unquoted ``NA`` is
NULL.

The per-line checks run in one narrow pass; the per-file verdict is a small
aggregate (one row per file), so a very large file never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertlake.functions.columns import DECIMAL_PATTERN

NULL_TOKEN = "NA"


def _typed(c: Column, dtype: T.DataType) -> Column:
    """The field read as ``dtype``; NULL when it does not read."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), c.try_cast("timestamp_ntz"))
    if isinstance(dtype, T.TimestampType):
        body = F.regexp_extract(c, r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) UTC$", 1)
        return F.when(body != "", F.try_to_timestamp(F.concat(body, F.lit("+00:00")),
                                                     F.lit("yyyy-MM-dd HH:mm:ssXXX")))
    if isinstance(dtype, T.DateType):
        return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c.try_cast("date"))
    if isinstance(dtype, T.LongType):
        return F.when(c.rlike(r"^-?\d+$"), c.try_cast("long"))
    if isinstance(dtype, T.DoubleType):
        d = c.try_cast("double")
        return F.when(c.rlike(DECIMAL_PATTERN) & ~F.isnan(d), d)
    if isinstance(dtype, T.BooleanType):
        return c.try_cast("boolean")
    raise TypeError(f"unsupported column type {dtype}")


def parse_lines(lines: DataFrame, schema: T.StructType, line: str = "line") -> DataFrame:
    """Parse each line into the schema's typed columns and flag lines that would
    refuse their file (``_bad``); header lines are flagged ``_header``."""
    names = schema.fieldNames()
    header = ",".join(names)
    text = F.col(line)
    quotes = F.length(text) - F.length(F.regexp_replace(text, '"', ""))
    unquoted = F.regexp_replace(text, r'"[^"]*"', "")
    n_fields = F.size(F.split(unquoted, ",", -1))
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    fields = F.from_csv(text, text_schema.simpleString(),
                        {"nullValue": NULL_TOKEN, "mode": "PERMISSIVE", "escape": '"',
                         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    parsed = lines.withColumn("_f", fields)
    typed = {}
    bad = (quotes % 2 != 0) | (n_fields != len(names))
    for field in schema.fields:
        raw = F.col(f"_f.{field.name}")
        value = _typed(raw, field.dataType)
        present = raw.isNotNull() & (raw != "")
        typed[field.name] = F.when(present, value)
        if not isinstance(field.dataType, T.StringType):
            bad = bad | (present & value.isNull())
    is_header = (F.col("line_no") == 1) & (text == F.lit(header))
    return parsed.select(
        "file_id", "line_no",
        *[typed[n].alias(n) for n in names],
        is_header.alias("_header"),
        (~is_header & bad).alias("_bad"),
    )


def refused_files(parsed: DataFrame) -> DataFrame:
    """Files with at least one bad record: one row per file, with the count."""
    return (parsed.groupBy("file_id")
            .agg(F.count_if("_bad").cast("long").alias("bad_lines"),
                 F.min(F.when(F.col("_bad"), F.col("line_no"))).alias("first_bad_line"))
            .where(F.col("bad_lines") > 0))


def accepted_records(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """Records of files with no bad record, typed, with ``file_id``."""
    refused = refused_files(parsed).select("file_id")
    ok = parsed.where(~F.col("_header")).join(refused, "file_id", "left_anti")
    return ok.select(*schema.fieldNames(), "file_id")


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as comma-separated files with a header and ``NA`` for NULL,
    keeping surrounding spaces."""
    (df.write.mode("errorifexists").option("header", True).option("nullValue", NULL_TOKEN)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampFormat", "yyyy-MM-dd HH:mm:ss 'UTC'")
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
