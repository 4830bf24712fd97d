"""When an incident was on the map: its sightings, split where it vanished for a while."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import parse_scrape_time
from roadlens.operators.validation import valid_alerts
from roadlens.sources.tables import flatten_alerts

#: An incident not seen for longer has left the map.
GAP = timedelta(seconds=5000)


def sightings(landed_alerts: DataFrame) -> DataFrame:
    """(uuid, seen, zone) of valid alerts with a well-formed scrape time."""
    return valid_alerts(flatten_alerts(landed_alerts, "zone")).select("uuid", parse_scrape_time("scraped_at").alias("seen"), "zone").where("seen is not null")


def joined(spans: DataFrame, *keys: str, gap: timedelta = GAP) -> DataFrame:
    """Spans (first_seen, last_seen, sightings, zones) of a key, joined where at most ``gap`` lies between them."""
    order = Window.partitionBy(*keys).orderBy("first_seen")
    away = F.col("first_seen") - F.lag("last_seen").over(order)
    episode = F.sum(F.when(away <= F.lit(gap), 0).otherwise(1)).over(order).cast("int")
    return spans.withColumn("episode", episode).groupBy(*keys, "episode").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("sightings").alias("sightings"),
        F.array_distinct(F.flatten(F.collect_set("zones"))).alias("zones"))


def daily_spans(seen: DataFrame, *keys: str, gap: timedelta = GAP) -> DataFrame:
    """Spans of each uuid within a date, which keep an incident that is always on the map in bounded groups."""
    times = seen.groupBy("uuid", *keys, "seen").agg(F.collect_set("zone").alias("zones")).select(
        "uuid", *keys, F.to_date("seen").alias("date"), F.col("seen").alias("first_seen"), F.col("seen").alias("last_seen"),
        F.lit(1).cast("long").alias("sightings"), "zones")
    return joined(times, "uuid", *keys, "date", gap=gap).drop("episode")


def episodes(spans: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """(uuid, episode, first_seen, last_seen, sightings, zones) from the spans of all days, zones being their number."""
    return joined(spans.drop("date"), "uuid", gap=gap).select(
        "uuid", "episode", "first_seen", "last_seen", "sightings", F.size("zones").cast("long").alias("zones"))
