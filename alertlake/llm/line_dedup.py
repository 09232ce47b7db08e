"""Remove runs of lines that stand earlier already, in another document or the same one.

Each line opens the shortest chunk that has two lines and enough bytes, and each line closes one.
Where a chunk starts and ends depends on its own lines only, so a copied passage gets the same
chunks wherever it stands, and together they cover it from its first line to its last. Chunks of
equal hash are compared byte by byte; the first one, by doc_id and place, stays, and the lines of
later copies go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm.texts import Rolling, pieces, schema_with
from alertlake.session import ensure_checkpoint_dir

LEAST = 100  # bytes of a chunk that is worth removing

CHUNK = "doc_id, start, length, print"


def line_chunks(data: np.ndarray, offsets: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, ...]:
    """The shortest chunks of two or more lines and ``least`` bytes from each line on and up to each
    line: their text's number, start and end in ``data``, and hash."""
    breaks = np.flatnonzero(data == ord("\n"))
    owner = np.searchsorted(offsets, breaks, side="right") - 1
    texts = np.flatnonzero(np.diff(offsets))
    owner = np.concatenate([texts, owner])
    starts, ends = np.concatenate([offsets[texts], breaks + 1]), np.concatenate([offsets[texts + 1], breaks])
    starts, ends = starts[np.lexsort((starts, owner))], ends[np.lexsort((ends, owner))]
    owner.sort()
    line = np.arange(len(owner))
    to = np.maximum(np.searchsorted(ends, starts + least), line + 1)
    since = np.minimum(np.searchsorted(starts, ends - least, side="right") - 1, line - 1)
    opened, closed = to < len(line), (since >= 0) & (since < line)
    since, to = np.concatenate([line[opened], since[closed]]), np.concatenate([to[opened], line[closed]])
    whole = owner[since] == owner[to]
    since, to = np.divmod(np.unique(since[whole] * (len(line) + 1) + to[whole]), len(line) + 1)
    return owner[since], starts[since], ends[to], Rolling(data).ranges(starts[since], ends[to])


def _find_chunks(least: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                owner, starts, ends, prints = line_chunks(data, offsets, least)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(owner)), pa.array(starts - offsets[owner]),
                     pa.array(ends - starts), pa.array(prints.view(np.int64))], CHUNK.split(", "))
    return read


def _cut(text: bytes, spans: list) -> tuple[bytes, int]:
    """The text without some of its chunks, and how many runs of lines they make. Spans are
    (start, length), by start, and may overlap."""
    parts, at, runs = [], 0, 0
    for start, length in spans:
        if start > at or not runs:
            parts.append(text[at:start])
            runs += 1
        at = max(at, start + length + 1)  # with the line break behind it
    parts.append(text[at:])
    joined = b"".join(parts)
    return joined[:-1] if at > len(text) and joined.endswith(b"\n") else joined, runs


def dedup_lines(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Remove every line of ``docs`` (``doc_id``, ``text`` and any other columns) that belongs to a run of
    two or more lines and ``least`` bytes which stands earlier too.

    Every row comes back, with ``text`` reduced and ``removed_chunks``, the number of runs removed, added.
    A text whose lines are all repeated becomes empty. Null and empty texts, and single lines, stay as they
    are. Rows without a doc_id are left alone; rows that share one count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    found = texts.where("doc_id IS NOT NULL").mapInArrow(
        _find_chunks(least), schema_with(docs.select("doc_id"), start="long", length="long", print="long"))
    first = found.groupBy("print").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first")).where("n > 1")
    again = found.join(first.drop("n"), "print").checkpoint()

    # Compare the bytes: a hash that stands for one text only is safe to remove by.
    spans = again.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "length", "print"))).alias("spans"))
    raw = F.col("text").cast("binary")
    compared = (texts.join(spans, "doc_id").select(raw.alias("raw"), F.explode("spans").alias("s"))
                .select("s.print", F.substring("raw", F.col("s.start").cast("int") + 1, F.col("s.length").cast("int")).alias("bytes"))
                .distinct().groupBy("print").agg(F.count("*").alias("texts")).where("texts = 1"))
    later = again.where(F.struct("doc_id", "start") != F.col("first")).join(compared, "print", "left_semi")
    gone = later.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("gone"))

    @F.pandas_udf("text string, runs int")
    def cut(text: pd.Series, gone: pd.Series) -> pd.DataFrame:
        found = [(None, 0) if t is None else _cut(t.encode(), [(s["start"], s["length"]) for s in g]) for t, g in zip(text, gone)]
        return pd.DataFrame([(t if t is None else t.decode(), n) for t, n in found], columns=["text", "runs"])

    touched = F.col("gone").isNotNull()
    # The other columns travel as one, so that none can clash with those added here.
    others = F.struct(F.lit(0), *[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")])
    joined = (docs.select("doc_id", "text", others.alias("others")).join(gone, "doc_id", "left")
              .withColumn("cut", cut(F.when(touched, F.col("text")), F.col("gone"))))
    text = F.when(touched, F.col("cut.text")).otherwise(F.col("text")).alias("text")
    return joined.select(*[text if c == "text" else "doc_id" if c == "doc_id" else F.col(f"others.`{c}`") for c in docs.columns if c != "removed_chunks"],
                         F.when(touched, F.col("cut.runs")).otherwise(0).alias("removed_chunks"))
