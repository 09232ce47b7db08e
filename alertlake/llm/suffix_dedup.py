"""Remove every byte of a text that belongs to a long string which occurs earlier.

Only whether an earlier match reaches the given width decides what goes, not how long it is. So suffixes are
ordered up to the width only: those that agree so far form a class, and all of a class but the
first in the texts have an earlier match. Bytes covered by one go; the first copy stays.

All texts are compared with each other, in parts that share no long string. Every window of
the width is assigned to one short sequence of bytes in it, the one of lowest hash, so equal windows
always meet. Windows whose sequence occurs once have no earlier match and are left out before any
text is moved. So are later copies of whole texts, which go as a whole.

A sequence that very many runs of windows hold would make a part too large for one task. Its equal runs are
reduced to the first, and the windows of those that differ are compared one by one over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.operators.saved import saved
from alertlake.llm.texts import Rolling, mix, pieces

WIDTH = 100  # bytes of the shortest string that is removed
ANCHOR = 24  # bytes of the sequence that windows are assigned by
HELD = 1 << 23  # bytes of text whose suffixes are ordered at once
MANY = 1 << 15  # runs of one part that a task orders


def anchored_runs(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: their text's number, first start in ``data``, number, and the anchor's hash."""
    sizes = np.diff(offsets)
    n = len(data) - width + 1
    if n <= 0 or sizes.max(initial=0) < width:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    prints = Rolling(data).windows(anchor)
    low = np.uint64((1 << max(24, len(data).bit_length())) - 1)  # equal hashes: the first place wins
    least, span = (prints & ~low) | np.arange(len(prints), dtype=np.uint64), 1
    while span < width - anchor + 1:
        step = min(span, width - anchor + 1 - span)
        least, span = np.minimum(least[:len(least) - step], least[step:]), span + step
    at = (least & low).astype(np.int64)
    edge = np.zeros(n + 1, np.int32)
    whole = np.flatnonzero(sizes >= width)
    edge[offsets[whole]] += 1
    np.add.at(edge, offsets[whole + 1] - width + 1, -1)
    valid = np.cumsum(edge[:n]) > 0
    change = np.append(True, (at[1:] != at[:-1]) | (valid[1:] != valid[:-1]))
    starts = np.flatnonzero(change)
    count = np.diff(np.append(starts, n))
    starts, count = starts[valid[starts]], count[valid[starts]]
    return np.searchsorted(offsets, starts, side="right") - 1, starts, count, prints[at[starts]]


def has_previous_factor(data: np.ndarray, starts: np.ndarray, part: np.ndarray, order: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Whether the ``width`` bytes from each start on are also those of a start of lower order in the same part.

    Suffixes are ordered eight bytes at a time; one that differs from all others has no match
    long enough and needs no further ordering. In suffix order, with ties by place, the nearest suffix with a
    smaller place is then the one just before."""
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    found, left = np.zeros(len(starts), bool), np.arange(len(starts))
    rank = part
    for step in [*range(0, width - 8, 8), width - 8]:
        word = words[starts[left] + step].astype(np.uint64)
        by = np.lexsort((word, rank))
        left, rank, word = left[by], rank[by], word[by]
        new = np.append(True, (rank[1:] != rank[:-1]) | (word[1:] != word[:-1]))
        several = ~(new & np.append(new[1:], True))
        left, rank = left[several], np.cumsum(new)[several]
        if not len(left):
            return found
    by = np.lexsort((order[left], rank))
    left, rank = left[by], rank[by]
    first = np.append(True, rank[1:] != rank[:-1])
    lowest = order[left][np.maximum.accumulate(np.where(first, np.arange(len(left)), 0))]
    found[left] = order[left] != lowest
    return found


def _covered(docs: list, starts: list, counts: list, texts: list, keys: list, width: int) -> pa.RecordBatch:
    """Byte ranges that previous factors cover, of the runs of whole parts (keys)."""
    first: dict = {}
    same, of = [], []  # runs with the text of an earlier one: wholly covered
    for k, name in enumerate(zip(keys, texts)):
        (same if first.setdefault(name, k) != k and (docs[k], starts[k]) != (docs[first[name]], starts[first[name]]) else of).append(k)
    doc, start, stop = [docs[k] for k in same], [starts[k] for k in same], [starts[k] + counts[k] + width - 1 for k in same]
    count = np.array([counts[k] for k in of], np.int64)
    if len(of) > 1:
        data = np.frombuffer(b"".join(texts[k] for k in of), np.uint8)
        base = np.cumsum([0, *(len(texts[k]) for k in of[:-1])])
        run = np.repeat(np.arange(len(of)), count)
        place = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        part = np.unique(np.array([keys[k] for k in of], np.int64), return_inverse=True)[1]
        # Runs come in order of doc_id and start, so number and place order the windows of a part.
        hit = has_previous_factor(data, base[run] + place, part[run], run * np.int64(1 << 32) + place, width)
        edge = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8)))
        cuts = np.flatnonzero(np.diff(run)) + 1
        for a, b in edge.reshape(-1, 2):
            inner = cuts[np.searchsorted(cuts, a, side="right"):np.searchsorted(cuts, b)]
            for x, y in zip([a, *inner], [*inner, b]):
                k = of[run[x]]
                doc.append(docs[k])
                start.append(starts[k] + int(place[x]))
                stop.append(starts[k] + int(place[y - 1]) + width)
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (doc, start, stop)], ["doc_id", "start", "stop"])


def _covered_of_many(runs: DataFrame, width: int) -> DataFrame:
    """Byte ranges that previous factors cover, of the runs of parts of any size. Each step aggregates before it
    moves rows, and joins to one row a key, so no task holds a part."""
    place = F.struct("doc_id", "start")
    distinct = runs.groupBy("key", "bytes").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    same = (runs.join(distinct.where("n > 1"), ["key", "bytes"]).where(place != F.col("first"))
            .select("doc_id", "start", (F.col("start") + F.octet_length("bytes")).alias("stop")))
    windows = (distinct.select("first", "bytes", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - width)).alias("k"))
               .select(F.unhex(F.md5(F.substring("bytes", F.col("k") + 1, F.lit(width)))).alias("print"),
                       F.col("first.doc_id").alias("doc_id"), (F.col("first.start") + F.col("k")).alias("start")))
    earliest = windows.groupBy("print").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(earliest, "print").where(place != F.col("first"))
    return same.unionAll(later.select("doc_id", "start", F.col("start") + width))


def remove_repeats(docs: DataFrame, width: int = WIDTH, many: int = MANY) -> DataFrame:
    """Remove from the texts of ``docs`` (``doc_id``, ``text``) every byte covered by a string of ``width`` bytes that also
    starts earlier: in a document of lower doc_id, or before in the same one. Texts count as UTF-8 bytes.

    Returns one row per row of ``docs``: ``doc_id``, ``kept`` (the remaining bytes, joined), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (removed runs). A null text is empty. Rows without a doc_id stay whole; rows that share one
    hold no earlier copy of each other's bytes at the same place. A task orders at most ``many`` runs of one part; the
    result does not depend on it.
    """
    every = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = every.where("doc_id IS NOT NULL")
    length = F.octet_length("text").cast("long")
    prints = texts.where(length >= width).select("doc_id", F.md5(F.col("text").cast("binary")).alias("print"), length.alias("stop"))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    copies = prints.join(first, "print").where("doc_id != first").groupBy("doc_id").agg(F.max("stop").alias("stop"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                owner, starts, count, prints = anchored_runs(data, offsets, width)
                whole = Rolling(data).ranges(offsets[:-1], offsets[1:])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(owner)), pa.array(starts - offsets[owner]), pa.array(count.astype(np.int32)),
                     pa.array(prints.view(np.int64)), pa.array(mix(whole[owner] + (starts - offsets[owner]).astype(np.uint64)).view(np.int64))],
                    ["doc_id", "start", "count", "key", "place"])

    runs = texts.mapInArrow(find, "doc_id long, start long, count int, key long, place long")
    # A sequence counts as repeated if it stands in different texts or at different places of one.
    same = Window.partitionBy("key")
    shared = (runs.withColumns({"low": F.min("place").over(same), "high": F.max("place").over(same), "large": F.count("*").over(same) > many}).where("low != high")
              .join(copies.select("doc_id"), "doc_id", "left_anti").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "count", "key", "large"))).alias("runs")))
    shared = saved(shared, "repeats")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):  # one text at a time
                doc, text = batch.column(0)[k].as_py(), batch.column(1)[k].as_py().encode()
                start, count, key = (batch.column(2)[k].values.field(i) for i in range(3))
                found = [text[s:s + c + width - 1] for s, c in zip(start.to_pylist(), count.to_pylist())]
                yield pa.RecordBatch.from_arrays([key, pa.array([doc] * len(found), pa.int64()), start, count, pa.array(found, pa.binary())],
                                                 ["key", "doc_id", "start", "count", "bytes"])

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = [[], [], [], [], []]
        for batch in batches:
            for column, more in zip(held, batch.columns):
                column.extend(more.to_pylist())
            if sum(map(len, held[4])) < HELD or held[0][0] == held[0][-1]:
                continue
            whole = int(np.searchsorted(np.array(held[0]), held[0][-1]))  # the last part may go on
            yield _covered(*(c[:whole] for c in held[1:]), held[0][:whole], width)
            held = [c[whole:] for c in held]
        if held[0]:
            yield _covered(*held[1:], held[0], width)

    def moved(large: bool) -> DataFrame:
        some = shared.select("doc_id", F.filter("runs", lambda run: run["large"] == large).alias("runs")).where(F.size("runs") > 0)
        return texts.join(some, "doc_id").mapInArrow(fetch, "key long, doc_id long, start long, count int, bytes binary")

    ranges = copies.select("doc_id", F.lit(0).cast("long").alias("start"), "stop")
    if not shared.where(F.exists("runs", lambda run: run["large"])).isEmpty():
        ranges = ranges.unionAll(_covered_of_many(moved(True), width))
    parts = moved(False).repartition("key").sortWithinPartitions("key", "doc_id", "start").mapInArrow(cover, "doc_id long, start long, stop long")
    cuts = ranges.unionAll(parts).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("cuts"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(text: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        found = []
        for t, spans in zip(text, cuts):
            if t is None:
                found.append((None, 0, 0))
                continue
            raw, parts, end, number, gone = t.encode(), [], -1, 0, 0
            for s in spans:
                if s["start"] > end:
                    parts.append(raw[max(end, 0):s["start"]])
                    number, gone, end = number + 1, gone + s["stop"] - s["start"], s["stop"]
                elif s["stop"] > end:
                    gone, end = gone + s["stop"] - end, s["stop"]
            found.append((b"".join([*parts, raw[max(end, 0):]]), gone, number))
        return pd.DataFrame(found, columns=["kept", "n_removed", "n_spans"])

    touched = F.col("cuts").isNotNull()
    none = every.where("doc_id IS NULL").withColumn("cuts", F.lit(None).cast(cuts.schema["cuts"].dataType))
    return (texts.join(cuts, "doc_id", "left").unionAll(none.select("doc_id", "text", "cuts")).withColumn("done", cut(F.when(touched, F.col("text")), F.col("cuts")))
            .select("doc_id", F.when(touched, F.col("done.kept")).otherwise(F.col("text").cast("binary")).alias("kept"),
                    length.alias("n_bytes"),
                    F.coalesce("done.n_removed", F.lit(0)).alias("n_removed"), F.coalesce("done.n_spans", F.lit(0)).alias("n_spans")))
