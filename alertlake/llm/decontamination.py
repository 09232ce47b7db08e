"""Find documents that hold benchmark texts, also with their passages reordered.

Documents and benchmark texts that share runs of a few words are joined on those. Greedy
string tiling then covers each benchmark text with the longest runs it shares with the
document, none overlapping, wherever they stand in the document. Long runs are found by
Karp-Rabin hashes of word sequences. A document is contaminated by a text that is covered
to a large part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm import slots
from alertlake.operators.saved import saved
from alertlake.llm.texts import Rolling, grams, mix, pieces, powers, word_spans

RUN = 4  # words of the shortest run that counts
COVERED = 0.5  # of a benchmark text's words

WORDS = "words binary, runs array<long>"  # hashes of words, and of all runs of RUN words


def _run_hashes(words: np.ndarray, run: int) -> np.ndarray:
    """The hash of every ``run`` words in a row, by its start."""
    up, down = powers(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1])])
    n = max(0, len(sums) - run)
    return mix((sums[run:] - sums[:n]) * down[:n])


def _free(marked: np.ndarray, run: int) -> np.ndarray:
    """Whether the ``run`` words from each place on are all unmarked."""
    sums = np.concatenate([[0], np.cumsum(marked)])
    return sums[run:] == sums[:len(sums) - run]


def _shared(a: np.ndarray, b: np.ndarray, taken: tuple[np.ndarray, np.ndarray], run: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in a, with the first place each in b, where the same unmarked run starts."""
    if run > min(len(a), len(b)):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = [np.flatnonzero(_free(m, run)) for m in taken]
    prints = [_run_hashes(x, run)[p] for x, p in zip((a, b), places)]
    known, first = np.unique(prints[1], return_index=True)
    if not len(known):
        return places[0][:0], places[1][:0]
    at = np.minimum(np.searchsorted(known, prints[0]), len(known) - 1)
    same = known[at] == prints[0]
    return places[0][same], places[1][first[at[same]]]


def tile(test: np.ndarray, text: np.ndarray, least: int = RUN) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word-hash sequences: (place in test, place in text, length) of
    runs of at least ``least`` words, longest first; no word belongs to two of them.

    A run of n words shared by both holds shared runs of every shorter length, so the
    longest length still shared is found by halving the range of lengths.
    """
    taken = np.zeros(len(test), bool), np.zeros(len(text), bool)
    tiles, most = [], min(len(test), len(text))
    while True:
        low, high = least - 1, most
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(_shared(test, text, taken, middle)[0]) else (low, middle - 1)
        if low < least:
            return tiles
        for i, j in zip(*_shared(test, text, taken, low)):
            if not taken[0][i:i + low].any() and not taken[1][j:j + low].any():
                taken[0][i:i + low] = taken[1][j:j + low] = True
                tiles.append((int(i), int(j), low))
        most = low


def _sequences(rows: Iterator[pa.RecordBatch], key: str, run: int, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The words of each text as hashes, and its distinct runs. With ``wanted``, a filter of runs, only
    texts with a wanted run come back, and only words in such runs; a 0 stands for each gap."""
    for batch in rows:
        for some, data, offsets in pieces(batch):
            starts, ends, owner = word_spans(data, offsets)
            words = np.maximum(Rolling(data).ranges(starts, ends), np.uint64(1)) if len(starts) else np.zeros(0, np.uint64)
            size = max(0, len(words) - run + 1)
            whole = owner[:size] == owner[len(owner) - size:]
            prints = np.zeros(size, np.uint64)
            prints[whole] = grams(words, owner, run)[0]
            keep, hit = np.ones(len(words), bool), whole
            if wanted is not None:
                hit = whole & slots.passes(wanted, prints)
                edge = np.zeros(len(words) + 1, np.int32)
                np.add.at(edge, np.flatnonzero(hit), 1)
                np.add.at(edge, np.flatnonzero(hit) + run, -1)
                keep = np.cumsum(edge)[:-1] > 0
            texts = np.unique(owner[:size][hit])
            ends_of = np.searchsorted(owner, np.append(texts, 0), side="right")[:-1]
            starts_of = np.searchsorted(owner, texts)
            found = []
            for a, b in zip(starts_of, ends_of):
                held = keep[a:b]
                gap = ~held & np.append(held[1:], False)  # one 0 before each kept run but at the start
                found.append((np.where(held, words[a:b], np.uint64(0))[held | gap].tobytes(),
                              np.unique(prints[a:b][hit[a:b]]).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [some.column(key).take(pa.array(texts)), pa.array([w for w, _ in found], pa.binary()),
                 pa.array([r for _, r in found], pa.list_(pa.int64()))], [key, "words", "runs"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, run: int = RUN, covered: float = COVERED) -> DataFrame:
    """Pairs of a document and a benchmark text that it holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``,
    ``coverage`` (the covered part of the text's words, at least ``covered``), ``tiles`` and ``longest`` (words).
    Letter case does not count. Texts of fewer than ``run`` words, null ones and rows without an id
    match nothing; rows that repeat an id and text count once.
    """
    items = (benchmark.select("item_id", F.lower("text").alias("text")).where("item_id IS NOT NULL").distinct()
             .mapInArrow(lambda rows: _sequences(rows, "item_id", run, None), f"item_id long, {WORDS}"))
    seeds = items.select("item_id", F.explode("runs").alias("run"))
    shared = docs.sparkSession.sparkContext.broadcast(slots.build(seeds.select("run")))

    texts = (docs.select("doc_id", F.lower("text").alias("text")).where("doc_id IS NOT NULL")
             .mapInArrow(lambda rows: _sequences(rows, "doc_id", run, shared.value), f"doc_id long, {WORDS}"))
    size = F.length("words") / 8
    # Tiles that cover enough words hold at least so many of the shared runs.
    pairs = (texts.select("doc_id", F.explode("runs").alias("run")).distinct().join(seeds.distinct(), "run")
             .groupBy("doc_id", "item_id").agg(F.count("*").alias("runs")))
    near = (pairs.join(items.select("item_id", F.col("words").alias("test"), (F.array_size("runs") / size).alias("variety")), "item_id")
            .where(F.col("runs") * run >= F.length("test") / 8 * covered * F.least(F.col("variety"), F.lit(1.0)) * 0.5)
            .select("doc_id", "item_id", "test"))

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [batch.column(0).to_pylist(), batch.column(1).to_pylist()]
            tests, words = ([np.frombuffer(w, np.uint64) for w in batch.column(k).to_pylist()] for k in (2, 3))
            found = []
            for test, text in zip(tests, words):
                tiles = tile(test, text, run)
                found.append((sum(t[2] for t in tiles) / len(test), len(tiles), max((t[2] for t in tiles), default=0)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[0], pa.int64()), pa.array(ids[1], pa.int64()), pa.array([f[0] for f in found], pa.float64()),
                 pa.array([f[1] for f in found], pa.int32()), pa.array([f[2] for f in found], pa.int32())],
                ["doc_id", "item_id", "coverage", "tiles", "longest"])

    joined = near.join(texts.select("doc_id", "words"), "doc_id").select("doc_id", "item_id", "test", "words")
    return (joined.mapInArrow(cover, "doc_id long, item_id long, coverage double, tiles int, longest int")
            .where(F.col("coverage") >= covered).groupBy("doc_id", "item_id")
            .agg(F.max("coverage").alias("coverage"), F.max("tiles").alias("tiles"), F.max("longest").alias("longest")))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, run: int = RUN, covered: float = COVERED) -> DataFrame:
    """``docs`` without the documents that hold a benchmark text."""
    # Once written, the few leaks have a known size: Spark broadcasts them while they are small, and moves no text.
    leaks = saved(find_leaks(docs, benchmark, run, covered).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
