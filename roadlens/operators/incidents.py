"""Incidents seen together: reports across cell edges, jams around accidents, congestion over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import grid_cell, hour_block, parse_scrape_time
from roadlens.operators.cleaning import JAMS
from roadlens.operators.components import connected_components
from roadlens.operators.dedup import latest_per_key, newest_first
from roadlens.operators.reports import only_type
from roadlens.operators.validation import valid_jams

#: Half of the eight cells around a cell; the others find the cell as theirs.
_NEXT_CELLS = ((0, 1), (1, -1), (1, 0), (1, 1))


def incident_clusters(clean_alerts: DataFrame) -> DataFrame:
    """One row for each incident of the alerts cleaned per day, with the number of its ``reports``.

    Cleaning leaves one report per cell, so an incident on the edge of cells has
    several.  Reports of one type, block and date in touching cells belong together,
    and so do those that a chain of such reports connects.  The newest stands for all.
    """
    place = ["type", "hour_block", "scrape_date", "lat_grid", "lon_grid"]
    cells = clean_alerts.select("uuid", *place)
    steps = F.array(*(F.struct(F.lit(lat).alias("lat"), F.lit(lon).alias("lon")) for lat, lon in _NEXT_CELLS))
    around = cells.withColumn("step", F.explode(steps)).withColumns(
        {"lat_grid": F.col("lat_grid") + F.col("step.lat"), "lon_grid": F.col("lon_grid") + F.col("step.lon")})
    pairs = around.withColumnRenamed("uuid", "a").join(cells.withColumnRenamed("uuid", "b"), place).select("a", "b")
    found = clean_alerts.join(connected_components(pairs).withColumnRenamed("node", "uuid"), "uuid", "left").withColumn(
        "component", F.coalesce("component", "uuid"))
    reports = found.groupBy("component").agg(F.count("*").alias("reports"))
    return latest_per_key(found, ["component"], newest_first("uuid")).join(reports, "component").select(
        "uuid", "city", "street", "type", "subtype", "longitude", "latitude", "pub_millis", "hour_block", "scrape_date", "reports")


def jams_at_accidents(clean_alerts: DataFrame, clean_jams: DataFrame) -> DataFrame:
    """For each accident the jams of the same date, six-hour block and 0.01-degree cell.

    Both tables are cleaned per day.  Jams are summed up per cell before the join, so
    a full cell sends one row to its accidents.
    """
    place = ["scrape_date", "hour_block", "lat_grid", "lon_grid"]
    jams = clean_jams.groupBy(*place).agg(
        F.count("*").alias("jams"), F.sum(F.col("length").cast("long")).alias("total_length"), F.min("speed").alias("slowest_speed"))
    accidents = only_type(clean_alerts, "accident").select(
        "uuid", "city", "street", "scrape_date", hour_block("scraped_ts", JAMS.hours_per_block).alias("hour_block"),
        grid_cell("latitude", JAMS.grid_scale).alias("lat_grid"), grid_cell("longitude", JAMS.grid_scale).alias("lon_grid"))
    return accidents.join(jams, place, "left").select(
        "uuid", "city", "street", "scrape_date", F.coalesce("jams", F.lit(0)).alias("jams"),
        F.coalesce("total_length", F.lit(0)).alias("total_length"), "slowest_speed")


def hourly_congestion(flat_jams: DataFrame) -> DataFrame:
    """Jams on the map, their total length and mean speed, per city and clock hour.

    A jam counts once in each hour that it was seen in, as it was last seen there.
    """
    seen = valid_jams(flat_jams).withColumn("scraped_ts", parse_scrape_time("scraped_at")).where("scraped_ts is not null")
    # the text has a fixed shape, and cutting it involves no time zone
    hour = F.concat(F.substring("scraped_at", 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    last = latest_per_key(seen.withColumn("hour", hour), ["uuid", "hour"], [F.desc("scraped_ts"), *newest_first(*JAMS.version_ties)])
    return last.groupBy(F.lower("city").alias("city"), "hour").agg(
        F.count("*").alias("jams"), F.sum(F.col("length").cast("long")).alias("total_length"), F.avg("speed").alias("mean_speed"))
