"""How alerts, reported crimes and homicides bear on each other in place and time.

Alerts are taken once each, as their latest load has them, and crimes in their current version. Times are wall-clock
values, compared as such, also across midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.functions import street_key, wallclock_micros
from alertlake.operators.nearby import group_nearby, join_nearby
from alertlake.plans.enrich import CRIME_TYPE, dedup_alerts
from alertlake.plans.reports import crime_latest_versions


def crimes_near_alerts(raw: DataFrame, crimes: DataFrame, metres: float = 500, minutes: int = 60) -> DataFrame:
    """The crimes of any type reported up to ``metres`` from an alert and up to ``minutes`` after it, with their distance.

    An alert with no such crime, or with no readable time or place, gives no row."""
    alerts = dedup_alerts(raw).select("unique_id", "timestamp", "latitude", "longitude")
    reported = crime_latest_versions(crimes).select("id", F.col("date").alias("timestamp"), "primary_type", "latitude", "longitude")
    near = join_nearby(alerts, reported, metres, before=0, after=minutes * 60)
    return near.select("one.unique_id", F.col("two.id").alias("crime_id"), F.col("one.timestamp").alias("alert_time"),
                       F.col("two.timestamp").alias("crime_time"), "two.primary_type", "distance")


def alerts_to_shootings(raw: DataFrame, metres: float = 500, minutes: int = 10) -> DataFrame:
    """The shooting that each alert belongs to, named by its smallest alert id, with its number of alerts and its first and last time.

    Alerts up to ``metres`` and ``minutes`` apart are of one shooting, and so are all that such links connect. An alert
    without a readable time or place is a shooting of its own."""
    alerts = dedup_alerts(raw).select("unique_id", "timestamp", "latitude", "longitude")
    grouped = alerts.select("unique_id", "timestamp").join(group_nearby(alerts, "unique_id", metres, minutes * 60), "unique_id")
    shootings = grouped.groupBy("group").agg(F.count("*").alias("alerts"), F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"))
    return grouped.select("unique_id", "group").join(shootings, "group").select(
        "unique_id", F.col("group").alias("shooting_id"), "alerts", "started", "ended")


def alerts_before_homicide(crimes: DataFrame, raw: DataFrame, hours: int = 24) -> DataFrame:
    """Each homicide with the alerts of its street, district and ward in the ``hours`` up to it, oldest first.

    Streets are keyed as the enrichment keys them. Time is cut into stretches of ``hours``, so a homicide looks into two of
    them and a street's whole past never meets in one task. Homicides without alerts stay, with an empty list."""
    micros = hours * 3_600_000_000
    homicides = crime_latest_versions(crimes).where(F.col("primary_type") == CRIME_TYPE).select(
        F.col("id").alias("crime_id"), F.col("date").alias("homicide_time"), street_key("block", trim=True).alias("street"), "district", "ward")
    end = wallclock_micros("homicide_time")
    windows = homicides.select("crime_id", end.alias("_end"), "street", "district", "ward",
                               F.explode(F.sequence(F.floor((end - micros) / micros), F.floor(end / micros))).alias("_stretch"))
    heard = wallclock_micros("timestamp")
    alerts = dedup_alerts(raw).select("unique_id", "timestamp", heard.alias("_heard"), street_key("block").alias("street"), "district", "ward",
                                      F.floor(heard / micros).alias("_stretch"))
    before = (windows.join(alerts, ["street", "district", "ward", "_stretch"])
              .where(F.col("_heard").between(F.col("_end") - micros, F.col("_end")))
              .groupBy("crime_id").agg(F.sort_array(F.collect_list(F.struct("timestamp", "unique_id"))).alias("_alerts")))
    return homicides.select("crime_id", "homicide_time").join(before, "crime_id", "left").select(
        "crime_id", "homicide_time", F.coalesce(F.size("_alerts"), F.lit(0)).cast("long").alias("alerts"),
        F.coalesce(F.col("_alerts.unique_id"), F.array().cast("array<string>")).alias("alert_ids"),
        F.element_at("_alerts", -1)["timestamp"].alias("last_alert"))
