"""Streaming jobs over the tables of a folder, each run until it has caught up.

The table file is read as a file stream (a folder of arriving Parquet files
in production); progress lives in a checkpoint under the shared work root,
so a stopped job resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadlens.session import fresh_path
from roadlens.sources import feed
from roadlens.sources.tables import read_table, table_path
from roadlens.streaming import episodes, jobs
from roadlens.streaming.common import file_stream, run_until_caught_up


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream of its files, whether it is one file or a folder of files."""
    path = table_path(tables_dir, name)
    table = spark.read.parquet(path)
    schema: T.StructType = table.schema
    if [f.rsplit("/", 1)[-1] for f in table.inputFiles()] == [f"{name}.parquet"]:
        return file_stream(spark, tables_dir, f"{name}.parquet", schema, max_files_per_trigger)
    return file_stream(spark, path, "*", schema, max_files_per_trigger)


def stream_land_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed replies landed continuously; returns the landed alert rows."""
    root = fresh_path(spark, "stream_landing")
    run_until_caught_up(*jobs.start_landing(
        table_stream(spark, tables_dir, "feed_payloads"),
        f"{root}/alerts", f"{root}/jams", f"{root}/_checkpoint",
    ))
    return jobs.read_landed_alerts(spark, f"{root}/alerts")


def stream_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-box alert and jam counts of streamed feed replies, with
    silent boxes at zero and an overall row."""
    root = fresh_path(spark, "stream_zone_counts")
    run_until_caught_up(jobs.start_zone_counts(
        table_stream(spark, tables_dir, "feed_payloads"), f"{root}/counts", f"{root}/_checkpoint",
    ))
    per_zone = jobs.read_zone_counts(spark, f"{root}/counts")
    if per_zone is None:
        per_zone = spark.createDataFrame([], "zone string, alerts bigint, jams bigint")
    return feed.zone_totals(per_zone, read_table(spark, tables_dir, "zones"))


def stream_latest_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state table of alerts kept up to date from streamed landed rows."""
    root = fresh_path(spark, "stream_current_state")
    run_until_caught_up(jobs.start_current_state(
        table_stream(spark, tables_dir, "alerts_landed"), f"{root}/changes", f"{root}/_checkpoint",
    ))
    return jobs.read_current_state(spark, f"{root}/changes")


def stream_latest_jams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state table of jams kept up to date from streamed landed rows."""
    root = fresh_path(spark, "stream_current_jams")
    run_until_caught_up(jobs.start_current_state(
        table_stream(spark, tables_dir, "jams_landed"), f"{root}/changes", f"{root}/_checkpoint", kind="jams",
    ))
    return jobs.read_current_state(spark, f"{root}/changes", kind="jams")


def stream_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests emitted by the first-seen filter with a 5,000 s suppression window."""
    root = fresh_path(spark, "stream_first_seen")
    stream = table_stream(spark, tables_dir, "lookup_requests")
    run_until_caught_up(jobs.start_first_seen(
        stream, f"{root}/seen", f"{root}/emitted", f"{root}/_checkpoint",
    ))
    schema = stream.select("request_id", "uuid", "sent_at").schema
    return jobs.read_emitted(spark, f"{root}/emitted", schema)


def stream_incident_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each incident was on the map, vanished and came back, from streamed sightings."""
    root = fresh_path(spark, "stream_episodes")
    run_until_caught_up(episodes.start_episodes(table_stream(spark, tables_dir, "alerts_landed"), root, f"{root}/_checkpoint", buckets=1))
    return episodes.read_episodes(spark, root)
