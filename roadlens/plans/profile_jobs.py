"""Jobs profiling the landed tables: repeats, counts, key scans, cache entries, search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.columns import parse_scrape_time
from roadlens.operators import cleaning, profile, validation
from roadlens.sources.tables import flatten_alerts, read_flat_alerts, read_table

LOADED_TABLES = ["alerts_landed", "jams_landed", "feed_payloads", "export_lines",
                 "lookup_requests", "run_logs", "zones"]


def _landed(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {"alerts": read_table(spark, tables_dir, "alerts_landed"),
            "jams": read_table(spark, tables_dir, "jams_landed")}


def duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct uuids and surplus rows of each landed table."""
    return profile.duplicate_profile(_landed(spark, tables_dir))


def approx_duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct uuids and surplus of each landed table."""
    return profile.approx_duplicate_profile(_landed(spark, tables_dir))


def approx_distinct_incidents_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct incidents per lowercased city among validated sightings."""
    valid = validation.valid_alerts(read_flat_alerts(spark, tables_dir))
    return profile.approx_distinct_by(valid.withColumn("city_key", F.lower("city")), "city_key", "uuid")


def distinct_alerts_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed alert per uuid, without validation."""
    return profile.distinct_by_key(read_flat_alerts(spark, tables_dir))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each loaded table."""
    return profile.row_counts({t: read_table(spark, tables_dir, t) for t in LOADED_TABLES})


def key_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the uuid column of the landed alerts, every row kept."""
    return read_table(spark, tables_dir, "alerts_landed").select("uuid")


def cache_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-to-JSON entries for the current state of every alert."""
    return profile.cache_entries(cleaning.latest_alerts(read_flat_alerts(spark, tables_dir)))


# The street-word, type and publish-window search the document mapping supports.
SEARCH_TERM = "pasaje"
SEARCH_TYPES = ["hazard", "accident"]
SEARCH_FROM_MS = 1772928000000
SEARCH_UNTIL_MS = 1773532800000


def search_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts whose street has the word 'pasaje', of type hazard or accident,
    published in the week from 2026-03-08 00:00 UTC."""
    return profile.search_events(read_flat_alerts(spark, tables_dir), SEARCH_TERM, SEARCH_TYPES,
                                 SEARCH_FROM_MS, SEARCH_UNTIL_MS)


def incident_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each incident stays on the map: per alert uuid among validated
    sightings, the first and last scrape time, the seconds between them, the
    number of sightings, of boxes that returned it and of published versions."""
    flat = flatten_alerts(read_table(spark, tables_dir, "alerts_landed"), "zone")
    return profile.incident_lifetimes(validation.valid_alerts(flat), parse_scrape_time("scraped_at"))


def reliability_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How trustworthy each kind of report is: per lowercased alert type among
    validated sightings, the sightings, those carrying a reliability score,
    and the mean, lowest and highest score."""
    flat = flatten_alerts(read_table(spark, tables_dir, "alerts_landed"), "reliability")
    valid = validation.valid_alerts(flat).withColumn("type_key", F.lower("type"))
    return valid.groupBy("type_key").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count("reliability").alias("rated"),
        F.avg("reliability").alias("mean_reliability"),
        F.min("reliability").alias("min_reliability"),
        F.max("reliability").alias("max_reliability"),
    )
