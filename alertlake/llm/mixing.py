"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source has the same expected number of copies, the source's
target size over its own. The whole part is taken outright. The fractions are
rounded in pairs: one of two documents receives as much of the other's fraction
as makes one of them 0 or 1, at random but so that each keeps its expectation.
A block of documents thus ends with at most one fraction left over; the leftovers
of many blocks are rounded the same way, level by level, down to one per source.
Pairs are neighbours in size, so the words taken stay close to the target.

Everything runs in SQL expressions. Random draws are hashes of the ids and the
seed, so a rerun takes the same copies.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]++"
BLOCK = 256  # documents, or leftovers, that one group rounds


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Share the total size among the sources by weight.

    ``sizes`` has ``source`` and ``size``. Weights go to the sources in code-point
    order, null last, and repeat. No target exceeds ``most`` times its source's
    size; the excess is shared again by weight. Returns one row per source:
    ``source``, ``source_size``, ``target``.

    Where each source's limit is reached at a share of limit / weight per unit of
    weight, the sources that stop at their limit are those with the lowest such
    shares, so running sums in that order give the final share in one pass.
    """
    each = F.array(*[F.lit(float(w)) for w in weights])
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                 .withColumn("weight", F.get(each, number % len(weights)))
                 .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shares = by_source.withColumn("share", left / F.sum("weight").over(onward))
    free = F.col("limit") >= F.col("share") * F.col("weight")
    final = F.min_by(F.when(free, F.col("share")), F.when(free, F.col("limit") / F.col("weight"))).over(whole)
    target = F.least("limit", F.coalesce(final * F.col("weight"), F.col("limit")))
    return shares.select("source", "source_size", target.alias("target"))


def _draw(seed: int, *ids: Column) -> Column:
    """A number in [0, 1) that depends on nothing but the ids and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *ids), 11) / F.lit(float(2**53))


def _round_block(units: Column, seed: int) -> Column:
    """Round an array of units (size, doc_id, part, copies, source) in order. Returns the
    unit left with a fraction, and the others with their part as 0 or 1."""

    def settled(unit: Column, part: float) -> Column:
        return F.array(unit.withField("part", F.lit(part)))

    def step(held: Column, unit: Column) -> Column:
        a, b = held["open"]["part"], unit["part"]
        both = a + b
        draw = _draw(seed, held["open"]["doc_id"], unit["doc_id"])
        small = both < 1
        first = F.when(small, draw * both < a).otherwise(draw * (2 - both) >= 1 - b)  # the held unit stays open
        kept = F.when(first, held["open"]).otherwise(unit)
        done = F.when(first, unit).otherwise(held["open"])
        return F.struct(
            kept.withField("part", F.when(small, both).otherwise(both - 1)).alias("open"),
            F.concat(held["done"], F.when(small, settled(done, 0.0)).otherwise(settled(done, 1.0))).alias("done"))

    rest = F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0)))
    start = F.struct(units[0].alias("open"), F.slice(units, 1, 0).alias("done"))
    return F.aggregate(rest, start, step)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0,
                seed: int = 11) -> DataFrame:
    """Choose how many copies of each document a mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words; 0 for
    a null or empty text), ``source_size``, ``target`` (words of its source that the mix
    should hold), ``copies`` (0 to ``most``) and ``taken`` (``copies`` times ``size``).
    Rows that repeat a doc_id are documents of their own. Null sources form one source.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sizes = docs.select("doc_id", "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, most).checkpoint()
    # Size classes a fifth apart, each dealt into blocks of about BLOCK documents.
    band = F.floor(F.log2(F.col("size") + 1) * 4).cast("int")
    bands = sizes.groupBy("source", band.alias("band")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    most_blocks = bands.groupBy("source").agg(F.sum("blocks").alias("n")).agg(F.max("n")).first()[0] or 1

    dealt = sizes.withColumn("band", band).join(
        bands.toDF("band_source", "of_band", "blocks"),
        F.col("source").eqNullSafe(F.col("band_source")) & (F.col("band") == F.col("of_band")))
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("blocks")).alias("block")
    copies = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    units = (dealt.select("doc_id", "source", "size", "band", block)
             .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .select("source", "band", "block", F.struct(
                 "size", "doc_id", (copies - F.floor(copies)).alias("part"), F.floor(copies).alias("copies"),
                 "source_size", "target").alias("unit")))

    done = None
    keys = ["source", "band", "block"]
    for level in range(1 + max(1, ceil(log(most_blocks, BLOCK) - 1e-9))):
        rounded = (units.groupBy(*keys).agg(F.sort_array(F.collect_list("unit")).alias("units"))
                   .select(*keys, _round_block(F.col("units"), seed + level).alias("r")))
        settled = rounded.select("source", F.explode("r.done").alias("unit"))
        done = settled if done is None else done.unionAll(settled)
        # Leftovers of up to BLOCK blocks meet in one group of the next level.
        groups = max(1, ceil(most_blocks / BLOCK ** (level + 1)))
        units = rounded.select("source", F.pmod(F.xxhash64(F.lit(level), *keys[1:]), F.lit(groups)).alias("block"),
                               F.col("r.open").alias("unit"))
        keys = ["source", "block"]
    last = units.withColumn("unit", F.col("unit").withField("part", F.when(
        _draw(seed, F.col("unit.doc_id")) < F.col("unit.part"), 1.0).otherwise(0.0)))
    took = F.col("unit.copies") + F.col("unit.part").cast("long")
    return done.unionAll(last.select("source", "unit")).select(
        "unit.doc_id", "source", "unit.size", "unit.source_size", "unit.target",
        took.alias("copies"), (took * F.col("unit.size")).alias("taken"))
