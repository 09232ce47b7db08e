"""Join near-duplicate texts by the Jaccard similarity of their word shingles.

A text is the set of its distinct shingles; texts with one set are handled as one. Shingles
are ordered by length, the longest first, as long ones are rarely shared by chance. Two sets that are similar enough share shingles among their first
ones, their prefixes; each one by which the prefixes are extended is one more that they share.

* Rare shingles are indexed singly: two sets that share enough of them are compared.
* Sets that share enough of their prefix with others, a frequent shingle among it, are indexed by combinations: all their shingles
  are dealt by hash into more groups than two similar sets can differ in, so at least one group is
  the same in both. A shared combination of several shingles is rare but between near copies,
  however common each shingle is. Similar sets of many shingles share many combinations. So a set that shares fewer with all others
  together has no partner, and of the rest only the rarest are looked up: all but as many as must be shared, less one.

In a combination's list every set is first compared with one central set only. Two sets of which one
is not similar to the central set can only be similar if they share most of their differences from
it. So those differences are indexed, prefixes of them again, those that fewest sets of the list have first, and only sets
that share one and are still apart can be compared. Differences that only one set has rule out most pairs of a large list.

Each set also has a sketch: how many of its shingles fall on each of 1024 places, odd or even. Two sketches differ in no more places than
the sets do in shingles, so most pairs are ruled out without looking at the sets. Thousands of near copies thus cost
little more than one comparison each, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.llm import slots
from alertlake.operators.saved import SavedTables
from alertlake.llm.texts import Rolling, grams, mix, pieces, schema_with, word_spans
from alertlake.operators.components import connected_components
from alertlake.session import ensure_checkpoint_dir

RARE = 8  # sets that a shingle indexed singly may stand for
SHARED = 16  # shingles that the prefixes of similar sets share, if they have so many
PLACES = 1024  # of a sketch; enough to tell apart sets of about 2000 shingles


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 52-bit hashes, the longest shingles first, and the first place of
    each text. A text of fewer words is one shingle; one without words has none."""
    starts, ends, owner = word_spans(data, offsets)
    hashes = Rolling(data, lower=True).ranges(starts, ends)
    sizes = np.concatenate([[0], np.cumsum(ends - starts)])
    count = np.bincount(owner, minlength=len(offsets) - 1)
    found, of = [], []
    for n in range(words, 0, -1):  # fewer words only where a text has no more
        prints, text = grams(hashes, owner, n)
        size = len(hashes) - n + 1
        bytes_ = (sizes[n:] - sizes[:max(0, size)])[owner[:max(0, size)] == owner[n - 1:]] if size > 0 else sizes[:0]
        some = slice(None) if n == words else count[text] == n
        short = np.uint64(63) - np.minimum(bytes_ * 2 // n, 63).astype(np.uint64)
        found.append(((short << np.uint64(46)) | (mix(prints + np.uint64(n)) >> np.uint64(18)))[some])
        of.append(text[some])
    # One sort by text and shingle; a piece of a batch has fewer than 2**12 texts.
    keys = (np.concatenate(of).astype(np.uint64) << np.uint64(52)) | np.concatenate(found)
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys & np.uint64((1 << 52) - 1), np.searchsorted(keys >> np.uint64(52), np.arange(len(offsets)))


def levels(percent: int, largest: int) -> np.ndarray:
    """Least set sizes of the levels; two similar sets are on one level or on neighbouring ones."""
    found = [1]
    while found[-1] <= largest:
        found.append(found[-1] * 100 // percent + 1)
    return np.array(found)


def combinations(shingles: np.ndarray, first: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each set's own level and for the next one: hashes of the shingle combinations that index the sets, the first place
    of each set, and how many of them a similar set on that level shares at least.

    A set of n shingles differs from a similar one in at most n * (100 - percent) / percent, and each difference
    changes one group. Empty groups are left out if enough others remain."""
    sizes = np.diff(first)
    steps = levels(percent, int(sizes.max(initial=1)))
    of = np.repeat(np.arange(len(sizes)), sizes)
    for up in (0, 1):
        level = np.searchsorted(steps, sizes, side="right") - 1 + up
        differ = np.append(steps, steps[-1] * 100 // percent + 1)[level + 1] * (100 - percent) // percent
        groups = differ + 2 + differ // 8
        base = np.cumsum(groups) - groups
        spread = mix(shingles + np.uint64(7))
        at = base[of] + (spread % groups[of].astype(np.uint64)).astype(np.int64)
        total, held = np.zeros(int(groups.sum()), np.uint64), np.zeros(int(groups.sum()), bool)
        np.add.at(total, at, mix(spread))
        held[at] = True
        owner = np.repeat(np.arange(len(sizes)), groups)
        place = np.arange(len(owner)) - base[owner]
        filled = np.bincount(owner[held], minlength=len(sizes))
        used = (held | ~(filled > differ)[owner]) & (sizes[owner] > 0)
        keys = mix(total + mix((level[owner] * 1_000_003 + place).astype(np.uint64)))[used]
        yield keys, np.searchsorted(owner[used], np.arange(len(first))), np.maximum(filled - sizes * (100 - percent) // percent, 1)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def _set_prints(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def _sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set the parity of its shingles' number on each of the places, as 64-bit numbers."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = (mix(shingles + np.uint64(3)) % np.uint64(PLACES)).astype(np.int64)
    odd = np.bincount(owner * PLACES + place, minlength=PLACES * (len(first) - 1)) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _can_be_similar(sketch: str, size: str, other_sketch: str, other_size: str, percent: int) -> Column:
    """False for sets that differ in too many shingles for their sizes, as their sketches show."""
    apart = reduce(lambda a, b: a + b, [F.bit_count(F.get(sketch, F.lit(k)).bitwiseXOR(F.get(other_sketch, F.lit(k)))) for k in range(PLACES // 64)])
    return apart * (100 + percent) <= (F.col(size) + F.col(other_size)) * (100 - percent)


def join_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` and ``text``. Words are split at white space, and A-Z count as a-z. Returns one row per
    row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links. Null and
    empty texts, and those without words, have no shingles and are linked with nothing.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    tables = SavedTables(spark)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch):
                shingles, first = shingle_sets(data, offsets, words)
                sizes = np.diff(first)
                ahead = np.minimum(sizes, sizes - -(-sizes * percent // 100) + SHARED)
                ahead = np.where(sizes > 0, ahead, 0)
                place = np.arange(len(shingles)) - np.repeat(first[:-1], sizes)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(_set_prints(shingles, first).view(np.int64)),
                     _lists(shingles[place < np.repeat(ahead, sizes)], np.append(0, np.cumsum(ahead))),
                     _lists(_sketches(shingles, first), PLACES // 64 * np.arange(len(first)))], ["doc_id", "n_shingles", "set", "prefix", "sketch"])

    sets = tables.save(docs.select("doc_id", "text").mapInArrow(index, schema_with(
        docs.select("doc_id"), n_shingles="long", set="long", prefix="array<long>", sketch="array<long>")), "shingle-sets")

    def shared(postings: DataFrame) -> DataFrame:
        """Postings (key, set) of the keys that stand for several sets, with their number."""
        return (postings.repartition("key").distinct()
                .withColumn("sets", F.count("*").over(Window.partitionBy("key"))).where("sets > 1"))

    # How many shingles the prefixes of a set and a similar one share, also if that is the smaller set.
    least = F.least(F.greatest(F.floor(F.col("size") * percent * percent / 10000), F.lit(1)), F.lit(SHARED))
    singles = tables.save(shared(sets.select(F.explode("prefix").alias("key"), "set", F.col("n_shingles").alias("size"))), "shingles")
    # Once written, these sets have a known size: Spark broadcasts them while they are few, and moves no shingles to find theirs.
    able = tables.save(singles.groupBy("set", "size").agg(F.count("*").alias("n"), F.max("sets").alias("most"))
                       .where(F.col("n") >= least).select("set", "most"), "sets-with-partners")
    rare = (singles.where(F.col("sets") <= RARE).join(able.select("set"), "set", "left_semi")
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("size", "set"))).alias("s")))
    # In order of size, so a pair's first set is the smaller one.
    pair = F.explode(F.flatten(F.transform("s", lambda a, i: F.transform(
        F.filter(F.slice("s", i + 2, F.size("s")), lambda b: b["size"] * percent <= a["size"] * 100),
        lambda b: F.struct(a["set"].alias("a"), b["set"].alias("b"), a["size"].alias("size"))))))
    near = rare.select(pair.alias("p")).groupBy("p.a", "p.b", "p.size").agg(F.count("*").alias("n")).where(F.col("n") >= least)

    common = able.where(F.col("most") > RARE).select("set")
    wanted = spark.sparkContext.broadcast(slots.build(common))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingles, first, prints in _wanted_sets(batches, words, wanted.value):
            for up, (keys, of, least) in enumerate(combinations(shingles, first, percent)):
                yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array([up] * len(prints), pa.int32()),
                                                  pa.array(least, pa.int32()), _lists(keys, of)], ["set", "up", "least", "keys"])

    # Combinations travel as one list a set until the filter's few false passes are out.
    combined = docs.select("text").mapInArrow(combine, "set long, up int, least int, keys array<long>").join(common, "set", "left_semi")
    most_common_first = Window.partitionBy("set", "up").orderBy(F.desc("sets"), "key")
    lists = tables.save(shared(combined.select(F.explode("keys").alias("key"), "set", "up", "least"))
                        .withColumn("place", F.row_number().over(most_common_first)).where("place >= least").select("key", "set", "sets"), "combinations")
    # The central set of a list is the one that shares most with others, over all its lists.
    ties = lists.groupBy("set").agg(F.sum("sets").alias("ties"))
    hubs = lists.join(ties, "set").groupBy("key").agg(F.max(F.struct("ties", "set"))["set"].alias("hub"))
    stars = lists.join(hubs, "key").where("set != hub").select(F.col("hub").alias("a"), F.col("set").alias("b"))
    pairs = tables.save(near.select("a", "b", F.lit(False).alias("star")).unionAll(stars.select("*", F.lit(True)))
                  .groupBy("a", "b").agg(F.max("star").alias("star")), "pairs")
    tables.drop("shingles", "combinations")
    sketches = sets.select("set", "n_shingles", "sketch").dropDuplicates(["set"])

    def likely(pairs: DataFrame) -> DataFrame:
        """The pairs that their sketches do not rule out."""
        return (pairs.join(sketches.toDF("a", "a_size", "a_sketch"), "a").join(sketches.toDF("b", "b_size", "b_sketch"), "b")
                .where(_can_be_similar("a_sketch", "a_size", "b_sketch", "b_size", percent)).select("a", "b", F.lit(False).alias("star")))

    links = tables.save(_compare(docs, tables.save(likely(pairs), "likely-pairs"), words, percent).where("similar").select("a", "b"), "links")
    tables.drop("likely-pairs")
    groups = connected_components(links)

    spokes = (pairs.where("star").join(links.withColumn("similar", F.lit(True)), ["a", "b"], "left")
              .join(groups, F.col("b") == F.col("node"), "left")
              .select(F.col("a").alias("hub"), F.col("b").alias("set"), F.coalesce("similar", F.lit(False)).alias("similar"), F.coalesce("component", "b").alias("component")))
    # Only a central set with members in several groups, one of them not similar to it, can hide a link.
    unsettled = (spokes.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("similar").alias("all_similar"))
                 .where("low != high AND NOT all_similar").select("hub"))
    open_stars = tables.save(spokes.join(unsettled, "hub", "left_semi"), "open-stars")
    differing = _compare(docs, open_stars.select(F.col("hub").alias("a"), F.col("set").alias("b"), F.lit(True).alias("star")), words, percent)
    members = (differing.select(F.col("a").alias("hub"), F.col("b").alias("set"), "similar", "size", "far", "differ")
               .join(open_stars.select("hub", "set", "component"), ["hub", "set"]))
    left = likely(_sharing_differences(*_lookups(tables.save(_rarest_differences(members, percent), "differences")), percent))
    late = _compare(docs, left.checkpoint(), words, percent).where("similar").select("a", "b").checkpoint()
    if not late.isEmpty():
        groups = connected_components(links.unionAll(late))

    placed = (sets.select("doc_id", "n_shingles", "set").join(groups, F.col("set") == F.col("node"), "left")
              .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set")).alias("group")))
    least = placed.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least")).withColumnRenamed("group", "of")
    found = tables.save(placed.join(least, F.col("group") == F.col("of"), "left")
                        .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")), "text-groups")
    tables.drop(*(name for name in [*tables.paths] if name != "text-groups"))
    return found


def _wanted_sets(batches: Iterator[pa.RecordBatch], words: int, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The distinct sets of some texts that pass a filter: their shingles, the first place of each, and their hashes."""
    for batch in batches:
        for _, data, offsets in pieces(batch):
            shingles, first = shingle_sets(data, offsets, words)
            prints = _set_prints(shingles, first)
            _, once = np.unique(prints, return_index=True)
            once = once[slots.passes(wanted, prints[once]) & (np.diff(first)[once] > 0)]
            held = [shingles[first[i]:first[i + 1]] for i in once]
            yield np.concatenate([shingles[:0], *held]), np.cumsum([0, *map(len, held)]), prints[once]


def _rarest_differences(members: DataFrame, percent: int) -> DataFrame:
    """Index the members of stars by their differences from the central set.

    ``members`` has ``hub``, ``set``, ``similar`` (to the hub), ``size``, ``far`` (the number of differences), ``differ`` and ``component``.
    A set's differences are ordered by how many sets of the star have them, the rarest first, and ``place`` counts from 0. Up to the first one that
    two sets share, each differs from the other in all; similar sets differ in ``reach`` shingles at most. So those
    further back are left out, and those of one set only just count."""
    of_set = Window.partitionBy("hub", "set")
    return (members.select("hub", F.explode("differ").alias("key"), "set", "similar", "size", "far", "component")
            .withColumn("sets", F.count("*").over(Window.partitionBy("hub", "key"))).where("sets > 1")
            .withColumn("place", F.col("far") - F.count("*").over(of_set) + F.row_number().over(of_set.orderBy("sets", "key")) - 1)
            .withColumn("reach", F.expr(f"size * {100 - percent} div {percent}")).where("place <= reach").drop("sets"))


def _lookups(differences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sets that look for others, and those that are found, by ``hub``, ``key`` and ``band``.

    The set with fewer differences looks for the other one. It lacks at most half of ``reach`` in the other, less by half of what
    the other has more, which bounds how many that has. A band ends at twice the differences it starts from, so large sets are looked up
    in as few bands as small ones. Sets that are both similar to the central set are linked already."""
    apart = (~F.col("similar")).cast("long")
    first, last = F.floor(F.log2("far")), F.floor(F.log2(F.expr("far + reach - 2 * place")))
    bands = F.sequence(2 * first, 2 * last + apart, 2 - apart)
    columns = ["set", "size", "far", "component", "place"]
    return (differences.where("2 * place <= reach").select("hub", "key", F.explode(bands).alias("band"), *[F.col(c).alias(f"x_{c}") for c in columns]),
            differences.select("hub", "key", (2 * first + 1 - apart).alias("band"), *columns))


def _sharing_differences(seekers: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets (``a``, ``b``) in different components that share a difference early enough to be similar."""
    most = (F.col("size") + F.col("x_size")) * (100 - percent)
    more = F.col("far") - F.col("x_far")
    return (seekers.join(found, ["hub", "key", "band"])
            .where((F.col("component") != F.col("x_component")) & (F.abs(F.col("size") - F.col("x_size")) * (100 + percent) <= most)
                   & ((2 * F.col("x_place") + more) * (100 + percent) <= most) & ((2 * F.col("place") - more) * (100 + percent) <= most))
            .select(F.least("x_set", "set").alias("a"), F.greatest("x_set", "set").alias("b")).distinct())


def _compare(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Add ``similar`` to pairs of sets (``a``, ``b``, ``star``), the ``size`` of b, in how many shingles they differ
    (``far``) and, where a is the central set of a star, those shingles (``differ``)."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set"))
    shared = docs.sparkSession.sparkContext.broadcast(slots.build(ends))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingles, first, prints in _wanted_sets(batches, words, shared.value):
            packed = [_packed(shingles[a:b]) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(packed, pa.binary())], ["set", "shingles"])

    found = (docs.select("text").mapInArrow(read, "set long, shingles binary")
             .join(ends.distinct(), "set", "left_semi").dropDuplicates(["set"]))

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar, size, far, differ = [], [], [], []
            for star, x, y in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4))):
                x, y = _unpacked(x), _unpacked(y)
                every = np.concatenate([x, y])
                every.sort()
                both = int(np.count_nonzero(every[1:] == every[:-1]))
                similar.append(both * 100 >= (len(x) + len(y) - both) * percent)
                size.append(len(y))
                far.append(len(x) + len(y) - 2 * both)
                differ.append(np.setxor1d(x, y, assume_unique=True).view(np.int64) if star else [])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(similar, pa.bool_()),
                                              pa.array(size, pa.int64()), pa.array(far, pa.int64()), pa.array(differ, pa.list_(pa.int64()))],
                                             ["a", "b", "star", "similar", "size", "far", "differ"])

    return (pairs.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b").select("a", "b", "star", "x", "y")
            .mapInArrow(overlap, "a long, b long, star boolean, similar boolean, size long, far long, differ array<long>"))


def _packed(shingles: np.ndarray) -> bytes:
    """52-bit hashes in seven bytes each."""
    return np.ascontiguousarray(shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    found = np.zeros((len(packed) // 7, 8), np.uint8)
    found[:, :7] = np.frombuffer(packed, np.uint8).reshape(-1, 7)
    return found.view("<u8").ravel()
