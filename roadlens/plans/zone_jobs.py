"""Jobs placing events in collection boxes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.columns import first_vertex, hour_block, parse_scrape_time
from roadlens.operators import cleaning, reports, zones
from roadlens.operators.road_length import shares_inside
from roadlens.operators.validation import valid_jams
from roadlens.sources.tables import flatten_jams, read_flat_alerts, read_flat_jams, read_table

_ASSIGNED = ["uuid", "pub_millis", "scraped_at", "zone", "longitude", "latitude", "box"]


def assign_alert_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed alert in every box containing its position."""
    alerts = read_table(spark, tables_dir, "alerts_landed").select(
        "uuid", "pub_millis", "scraped_at", "zone",
        F.col("location.x").alias("longitude"), F.col("location.y").alias("latitude"),
    )
    return zones.assign_boxes(alerts, read_table(spark, tables_dir, "zones")).select(*_ASSIGNED)


def assign_jam_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed jam, by its first vertex, in every box containing it."""
    v = first_vertex("line")
    jams = read_table(spark, tables_dir, "jams_landed").select(
        "uuid", "pub_millis", "scraped_at", "zone",
        v["x"].alias("longitude"), v["y"].alias("latitude"),
    )
    return zones.assign_boxes(jams, read_table(spark, tables_dir, "zones")).select(*_ASSIGNED)


def zone_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of boxes that overlap or touch, with the overlap area."""
    return zones.overlapping_pairs(read_table(spark, tables_dir, "zones"))


def accidents_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean accident incidents per box containing them; boxes with none are absent."""
    accidents = reports.only_type(cleaning.clean_alerts(read_flat_alerts(spark, tables_dir)), "accident")
    placed = zones.assign_boxes(accidents.select("uuid", "latitude", "longitude"),
                                read_table(spark, tables_dir, "zones"), box_name="zone")
    return placed.groupBy("zone").agg(F.count(F.lit(1)).alias("n"))


def jams_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total length and number of clean jams per box containing the jam's
    first vertex, to compare boxes rather than the feed's city labels."""
    clean = cleaning.clean_jams(read_flat_jams(spark, tables_dir))
    placed = zones.assign_boxes(clean.select("uuid", "length", "latitude", "longitude"),
                                read_table(spark, tables_dir, "zones"), box_name="zone")
    return placed.groupBy("zone").agg(
        F.sum(F.col("length").cast("bigint")).alias("total_length"),
        F.count(F.lit(1)).alias("n"),
    )


# Hours per block of the jam delay report, as in the jam cleaning.
JAM_HOURS_PER_BLOCK = 6


def jam_delay_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much delay jams cause per collection box and six-hour block: among
    validated jam sightings with a known delay (-1 means unknown) and a
    well-formed scrape time, the sightings, total and mean delay in seconds."""
    flat = flatten_jams(read_table(spark, tables_dir, "jams_landed"), "delay_s", "zone")
    known = (
        valid_jams(flat).where(F.col("delay_s") >= 0)
        .withColumn("_ts", parse_scrape_time("scraped_at")).where(F.col("_ts").isNotNull())
        .withColumn("hour_block", hour_block("_ts", JAM_HOURS_PER_BLOCK))
    )
    return known.groupBy("zone", "hour_block").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.sum(F.col("delay_s").cast("bigint")).alias("total_delay_s"),
        F.avg("delay_s").alias("mean_delay_s"),
    )


def jam_length_inside_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jammed road inside each box, following the whole polyline of each clean jam."""
    # the line goes along through the cleaning, as the last tie-breaker between versions
    spec = replace(cleaning.JAMS, version_ties=(*cleaning.JAMS.version_ties, "line"), columns=(*cleaning.JAMS.columns, "line"))
    jams = cleaning.clean(flatten_jams(read_table(spark, tables_dir, "jams_landed"), "line"), spec)
    shares = shares_inside(jams.select("length", "latitude", "line"), read_table(spark, tables_dir, "zones"))
    return shares.groupBy("zone").agg(F.count("*").alias("jams"), F.sum(F.col("length") * F.col("share")).alias("length_inside"))
