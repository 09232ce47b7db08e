"""Joins and groups by nearness in place and time.

Places are points on a sphere, given by latitude and longitude in degrees. For finding candidates they become points in
space, where two places are never farther apart than along the surface, and where neither the poles nor the 180th meridian
need any care. Space and time are cut into cells, so that only rows of neighbouring cells meet; great-circle distance and
exact times then decide.
"""

from __future__ import annotations

from functools import reduce
from math import degrees

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.functions import wallclock_micros
from alertlake.operators.components import connected_components
from alertlake.operators.saved import SavedTables

EARTH_RADIUS = 6_371_000.0  # metres
SLACK = 0.01  # metres by which cells reach farther than asked, so that rounding loses no pair
AXES = ("_x", "_y", "_z")
WIDE = {"_x": 2, "_y": 2, "_z": 2, "_t": 4}  # width of a cell in stretches that a row reaches over; wider ones need fewer copies of rows
PARTS = 8  # small cells along each side of the reach, for grouping


def is_place(latitude: str | Column, longitude: str | Column) -> Column:
    """Whether both coordinates are given, numbers, and in range."""
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (latitude, longitude))
    return F.coalesce(~F.isnan(lat) & ~F.isnan(lon) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.lit(False))


def metres_between(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places."""
    lift = F.pow(F.sin(F.radians(lat2 - lat1) / 2), F.lit(2))
    turn = F.pow(F.sin(F.radians(lon2 - lon1) / 2), F.lit(2))
    part = lift + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * turn
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _in_space(df: DataFrame, time: str, latitude: str, longitude: str) -> DataFrame:
    """The rows with a time and a place, with the point in space and the time in microseconds."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return df.where(is_place(latitude, longitude) & F.col(time).isNotNull()).withColumns({
        "_x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS, "_y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS,
        "_z": F.sin(lat) * EARTH_RADIUS, "_t": wallclock_micros(time)})


def _cell(value: Column, size: float) -> Column:
    return F.floor(value / size)


def _reaching(df: DataFrame, lowest: dict[str, Column], highest: dict[str, Column], sizes: dict[str, float]) -> DataFrame:
    """One row for each cell between the lowest and the highest corner; there are few if cells are as wide as the reach."""
    for name, size in sizes.items():
        df = df.withColumn(f"_in{name}", F.explode(F.sequence(_cell(lowest[name], size), _cell(highest[name], size))))
    return df


def join_nearby(left: DataFrame, right: DataFrame, metres: float, before: int, after: int, *, time: str = "timestamp",
                latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """Pairs of rows at most ``metres`` apart whose right time lies from ``before`` seconds before the left one to ``after``
    seconds after it, all ends included.

    Both frames name their time (wall-clock) and coordinates alike. Returns the columns of the left row as ``one``, those of the
    right one as ``two``, and ``distance`` in metres. Rows without a time or a place match nothing. Each left row is
    copied to the cells that it may reach, about four, each right row stays in one, so no pair is found twice. A busy cell is
    split by adaptive execution like any other large join key.
    """
    reach = {a: 2 * metres + 2 * SLACK for a in AXES} | {"_t": max(before + after, 1) * 1e6}
    sizes = {name: r * WIDE[name] for name, r in reach.items()}
    cells = [f"_in{name}" for name in sizes]

    def flat(df: DataFrame, side: str) -> tuple[DataFrame, list[str], list[str]]:
        """The rows in space with plain columns of new names, all those names, and those of time and place."""
        names = [f"_{side}{k}" for k in range(len(df.columns))]
        used = [names[df.columns.index(c)] for c in (time, latitude, longitude)]
        return _in_space(df.toDF(*names), *used), names, used

    (one, ones, (_, lat1, lon1)), (two, twos, (_, lat2, lon2)) = flat(left, "one"), flat(right, "two")
    one = _reaching(one, {a: F.col(a) - metres - SLACK for a in AXES} | {"_t": F.col("_t") - before * 1_000_000},
                    {a: F.col(a) + metres + SLACK for a in AXES} | {"_t": F.col("_t") + after * 1_000_000}, sizes).select(*ones, F.col("_t").alias("_from"), *cells)
    two = two.select(*twos, "_t", *[_cell(F.col(name), size).alias(f"_in{name}") for name, size in sizes.items()])
    apart = metres_between(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2))
    later = F.col("_t") - F.col("_from")
    level = F.abs(F.col(lat1) - F.col(lat2)) <= degrees((metres + SLACK) / EARTH_RADIUS)  # rules out most at little cost
    return (one.join(two, cells).where(later.between(-before * 1_000_000, after * 1_000_000) & level & (apart <= metres))
            .select(F.struct(*[F.col(n).alias(c) for n, c in zip(ones, left.columns)]).alias("one"),
                    F.struct(*[F.col(n).alias(c) for n, c in zip(twos, right.columns)]).alias("two"), apart.alias("distance")))


def _box(sizes: dict[str, float], prefix: str = "") -> list[str]:
    return [f"{prefix}{end}{name}" for name in sizes for end in ("_low", "_high")]


def _gap(name: str) -> Column:
    """How far the boxes of two cells are apart along an axis; below 0 where they overlap."""
    return F.greatest(F.col(f"other_low{name}") - F.col(f"_high{name}"), F.col(f"_low{name}") - F.col(f"other_high{name}"))


def _span(name: str) -> Column:
    """The most that a row of one cell is apart from a row of the other along an axis."""
    return F.greatest(F.col(f"other_high{name}") - F.col(f"_low{name}"), F.col(f"_high{name}") - F.col(f"other_low{name}"))


def _length(*sides: Column) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [side * side for side in sides]))


def group_nearby(df: DataFrame, key: str, metres: float, seconds: int, *, time: str = "timestamp", latitude: str = "latitude",
                 longitude: str = "longitude") -> DataFrame:
    """Group rows that are linked, directly or through others, by being at most ``metres`` and ``seconds`` apart.

    ``key`` is unique and not null. Returns ``key`` and ``group``, the smallest key of its group; a row without a time or a
    place is its own group. The pairs of a busy place are never listed: rows of one small cell all link with each
    other, so a cell is one node, and two cells link outright where even their farthest corners are near enough. Rows
    are compared only for cells that are about the limit apart and that nothing else has joined.
    """
    micros = seconds * 1_000_000
    small = {a: metres / PARTS for a in AXES} | {"_t": max(micros / PARTS, 1.0)}
    reach = {a: metres + SLACK for a in AXES} | {"_t": micros}
    wide = {name: 2.0 * max(r, 1) * WIDE[name] for name, r in reach.items()}
    tables = SavedTables(df.sparkSession)
    df = tables.save(df.select(key, time, latitude, longitude), "places")  # read several times below
    rows = _in_space(df.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.col(latitude).alias("_lat"), F.col(longitude).alias("_lon")),
                     "_time", "_lat", "_lon").withColumns({f"_in{n}": _cell(F.col(n), size) for n, size in small.items()})
    own = [f"_in{n}" for n in small]
    cells = rows.groupBy(*own).agg(F.min("_key").alias("cell"), *[f(n).alias(f"{end}{n}") for n in small for f, end in ((F.min, "_low"), (F.max, "_high"))])
    members = rows.select("_key", "_t", "_lat", "_lon", *own).join(cells.select("cell", *own), own).drop(*own)

    # A cell looks for others whose low corners are within its reach, or less than one small cell before that.
    one = _reaching(cells.drop(*own), {n: F.col(f"_low{n}") - reach[n] - small[n] for n in wide},
                    {n: F.col(f"_high{n}") + reach[n] for n in wide}, wide)
    two = cells.select(F.col("cell").alias("other"), *[F.col(c).alias(f"other{c}") for c in _box(small)],
                       *[_cell(F.col(f"_low{n}"), size).alias(f"_in{n}") for n, size in wide.items()])
    chord = metres - metres ** 3 / (24 * EARTH_RADIUS ** 2) - SLACK  # below the straight way between places so far apart
    sure = (_length(*[_span(a) for a in AXES]) <= chord) & (_span("_t") <= micros)
    maybe = (_length(*[F.greatest(_gap(a), F.lit(0.0)) for a in AXES]) <= metres + SLACK) & (_gap("_t") <= micros)
    pairs = tables.save(one.join(two, own).where((F.col("cell") < F.col("other")) & maybe).select("cell", "other", sure.alias("sure")), "near-cells")

    first = connected_components(pairs.where("sure").select("cell", "other"))

    def label(frame: DataFrame, of: str, name: str, groups: DataFrame) -> DataFrame:
        named = groups.select(F.col("node").alias(of), F.col("component").alias("_component"))
        return frame.join(named, of, "left").withColumn(name, F.coalesce("_component", of)).drop("_component")

    open_pairs = label(label(pairs.where("not sure"), "cell", "_one", first), "other", "_two", first).where(F.col("_one") != F.col("_two"))
    places = members.select("cell", "_t", "_lat", "_lon").distinct()
    near = (open_pairs.join(places, "cell").join(places.select(F.col("cell").alias("other"), *[F.col(c).alias(f"other{c}") for c in ("_t", "_lat", "_lon")]), "other")
            .where((F.abs(F.col("_t") - F.col("other_t")) <= micros)
                   & (metres_between(F.col("_lat"), F.col("_lon"), F.col("other_lat"), F.col("other_lon")) <= metres)))
    second = connected_components(near.select("_one", "_two").distinct())
    tables.drop("near-cells")
    found = label(label(members, "cell", "_group", first), "_group", "_all", second).select(F.col("_key").alias(key), F.col("_all").alias("group"))
    return df.select(key).join(found, key, "left").select(key, F.coalesce("group", key).alias("group"))
