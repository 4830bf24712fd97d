"""Jobs over incidents and jams together, and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import cleaning, incidents, summaries
from roadlens.session import checkpointed, fresh_path
from roadlens.sinks.files import write_new
from roadlens.sources.tables import read_flat_alerts, read_flat_jams


def incident_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of each day, those counted once that cleaning keeps apart only because they lie on a cell edge."""
    return incidents.incident_clusters(checkpointed(cleaning.clean_alerts(read_flat_alerts(spark, tables_dir), per_day=True)))


def jams_at_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each accident, how many jams stood around it at that time, how long they were and how slow."""
    return incidents.jams_at_accidents(cleaning.clean_alerts(read_flat_alerts(spark, tables_dir), per_day=True),
                                       cleaning.clean_jams(read_flat_jams(spark, tables_dir), per_day=True))


def hourly_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and clock hour, the jams on the map, their total length and mean speed."""
    return incidents.hourly_congestion(read_flat_jams(spark, tables_dir))


def weekly_traffic_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's jams over the seven days up to each date, from stored daily summaries."""
    path = fresh_path(spark, "daily_summaries")
    write_new(summaries.daily_summaries(read_flat_jams(spark, tables_dir)), path)
    return summaries.trailing(spark.read.parquet(path))
