"""Joins and groups by nearness against plain double loops over made-up places and times."""

import datetime as dt
import math
import random

import pytest

from alertlake import entrypoints as ep
from alertlake.operators import nearby
from alertlake.operators.nearby import group_nearby, join_nearby
from alertlake.plans import incidents
from tests.conftest import data_dir

SCHEMA = "id long, timestamp timestamp_ntz, latitude double, longitude double"
MIDNIGHT = dt.datetime(2024, 3, 10)


def metres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (a[2], a[3], b[2], b[3]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def usable(r):
    return r[1] is not None and all(v is not None and abs(v) <= most for v, most in ((r[2], 90), (r[3], 180)))


def around(lat, lon, count, spread, seed):
    """Rows around a place and midnight, some of them exactly on round numbers."""
    rng = random.Random(seed)
    rows = []
    for k in range(count):
        y, x = lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread) / max(0.001, math.cos(math.radians(lat)))
        y, x = (max(-90.0, min(90.0, y)), (x + 180) % 360 - 180)
        rows.append((seed * 1000 + k, MIDNIGHT + dt.timedelta(minutes=rng.randrange(-40, 40), microseconds=rng.choice([0, 0, 1])), y, x))
    return rows


ODD = [(-1, None, 41.8, -87.6), (-2, MIDNIGHT, None, -87.6), (-3, MIDNIGHT, 41.8, float("nan")), (-4, MIDNIGHT, 91.0, 0.0), (-5, MIDNIGHT, 0.0, -180.5)]
PLACES = {"city": (41.8, -87.6), "meridian": (-16.5, 180.0), "north pole": (90.0, 0.0), "near the south pole": (-89.99, 10.0), "equator": (0.0, 0.0)}


@pytest.mark.parametrize("place", PLACES)
def test_join_finds_what_a_double_loop_finds(spark, place):
    one, two = around(*PLACES[place], 60, 0.01, 1) + ODD, around(*PLACES[place], 80, 0.01, 2) + ODD
    one.append((5, MIDNIGHT, *PLACES[place]))
    two += [(6, MIDNIGHT + dt.timedelta(minutes=30), *PLACES[place]), (7, MIDNIGHT - dt.timedelta(minutes=5), *PLACES[place]),
            (8, MIDNIGHT + dt.timedelta(minutes=30, microseconds=1), *PLACES[place])]
    found = join_nearby(spark.createDataFrame(one, SCHEMA), spark.createDataFrame(two, SCHEMA), 700, before=300, after=1800)
    got = {(r["one"]["id"], r["two"]["id"]): r["distance"] for r in found.collect()}
    want = {(a[0], b[0]): metres(a, b) for a in one for b in two if usable(a) and usable(b)
            and -300 <= (b[1] - a[1]).total_seconds() <= 1800 and metres(a, b) <= 700}
    assert got.keys() == want.keys() and {(5, 6), (5, 7)} <= got.keys() and (5, 8) not in got
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_join_copies_rows_to_few_cells_and_can_be_counted(spark, monkeypatch):
    copies, reaching = [], nearby._reaching
    monkeypatch.setattr(nearby, "_reaching", lambda *a: copies.append(reaching(*a)) or copies[-1])
    rows = spark.createDataFrame(around(41.8, -87.6, 2000, 0.15, 4), SCHEMA)
    found = join_nearby(rows, rows, 500, before=0, after=3600)
    assert found.count() == len(found.collect()) >= 2000
    assert 2000 <= copies[0].count() < 6 * 2000


def groups_by_double_loop(rows, limit, seconds):
    group = {r[0]: r[0] for r in rows}
    links = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and usable(a) and usable(b)
             and abs((a[1] - b[1]).total_seconds()) <= seconds and metres(a, b) <= limit]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


@pytest.mark.parametrize("place, count, spread, seconds", [("city", 150, 0.04, 600), ("city", 200, 0.015, 300), ("meridian", 120, 0.03, 600),
                                                           ("north pole", 120, 0.03, 600), ("equator", 150, 0.05, 0)])
def test_groups_equal_a_double_loop(spark, place, count, spread, seconds):
    rows = around(*PLACES[place], count, spread, 3) + ODD
    got = {r["id"]: r["group"] for r in group_nearby(spark.createDataFrame(rows, SCHEMA), "id", 500, seconds).collect()}
    want = groups_by_double_loop(rows, 500, seconds)
    assert got == want and len(set(want.values())) > 5


def test_limits_are_included_and_reach_through_others(spark):
    step = math.degrees(500 / 6_371_000)
    chain = [(k, MIDNIGHT + dt.timedelta(minutes=10 * k), step * k * 0.999999, 0.0) for k in range(6)]
    far = [(10, MIDNIGHT + dt.timedelta(minutes=61), step * 5, 0.0), (11, MIDNIGHT, -step * 1.0001, 0.0)]
    got = {r["id"]: r["group"] for r in group_nearby(spark.createDataFrame(chain + far, SCHEMA), "id", 500, 600).collect()}
    assert got == {k: 0 for k in range(6)} | {10: 10, 11: 11}


def test_a_busy_place_lists_no_pairs(spark):
    """20,000 alerts at two places about the limit apart would make 200 million pairs."""
    rows = spark.range(20_000).selectExpr("id", "timestamp_ntz'2024-03-10 00:00:00' + make_dt_interval(0, 0, 0, id % 500) AS timestamp",
                                          "41.8 + (id % 2) * 0.0045 + (id % 7) * 1e-9 AS latitude", "-87.6D AS longitude")
    found = group_nearby(rows.selectExpr("id", "timestamp", "CAST(latitude AS DOUBLE) AS latitude", "longitude"), "id", 500, 600)
    assert [(r["group"], r["count"]) for r in found.groupBy("group").count().collect()] in ([(0, 20_000)], [(0, 10_000), (1, 10_000)])


def test_shootings_of_the_raw_table(spark):
    raw = ep.raw_alerts(spark, data_dir("sf0.001"))
    alerts = [tuple(r) for r in incidents.dedup_alerts(raw).select("unique_id", "timestamp", "latitude", "longitude").collect()]
    want = groups_by_double_loop(alerts, 500, 600)
    times = {}
    for a in alerts:
        times.setdefault(want[a[0]], []).append(a[1])
    got = {r["unique_id"]: tuple(r)[1:] for r in ep.alerts_to_shootings(spark, data_dir("sf0.001")).collect()}
    assert got == {a[0]: (want[a[0]], len(t := times[want[a[0]]]), min((x for x in t if x), default=None), max((x for x in t if x), default=None)) for a in alerts}


def test_shootings_read_the_raw_table_no_more_than_twice(spark, capsys):
    """A plan that takes the latest loads anew for each of its steps outgrows the driver."""
    ep.alerts_to_shootings(spark, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert 1 <= plan.count("raw_alerts.parquet") <= 2
