"""Jobs over the raw feed replies: landing, inventory, counts and incremental loads."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.batches import union_batches
from roadlens.operators.cleaning import ALERTS, latest_versions
from roadlens.operators.validation import valid_alerts
from roadlens.schemas import ALERT_RAW_SCHEMA
from roadlens.session import checkpointed, fresh_path, read_parquet_if_present
from roadlens.sinks.buckets import bucket, buckets_in, open_tables
from roadlens.sinks.files import append, write_new
from roadlens.sources import feed
from roadlens.sources.exports import raw_alerts_from_exports
from roadlens.sources.tables import flatten_alerts, read_flat_alerts, read_table, table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingReport:
    payloads: int
    skipped: int
    alerts_written: bool
    jams_written: bool


def land_payloads(payloads: DataFrame, alerts_table: str, jams_table: str) -> LandingReport:
    """Appends the alerts and jams of usable replies to the landed tables.

    Failed or unparsable replies are skipped and counted; an empty batch
    writes nothing.  The replies are counted while the alerts are written.
    """
    parsed = feed.parse_payloads(payloads).select("zone", "scraped_at", "usable", "doc")
    measures = [F.count(F.lit(1)).alias("n"), F.count_if(~F.col("usable")).alias("skipped")]
    alerts_written = not feed.alert_rows(parsed).isEmpty()
    if alerts_written:
        during_write = Observation()
        feed.alert_rows(parsed.observe(during_write, *measures)).write.mode("append").parquet(alerts_table)
        counts = during_write.get
    else:
        counts = parsed.agg(*measures).first()
    report = LandingReport(
        payloads=counts["n"], skipped=counts["skipped"], alerts_written=alerts_written,
        jams_written=append(feed.jam_rows(parsed), jams_table),
    )
    log.info("landed feed replies: %s", report)
    return report


def land_feed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands every feed reply of the table and returns the landed alert rows."""
    root = fresh_path(spark, "landed")
    alerts_table, jams_table = f"{root}/alerts", f"{root}/jams"
    report = land_payloads(read_table(spark, tables_dir, "feed_payloads"), alerts_table, jams_table)
    if not report.alerts_written:
        return feed.parse_feed(spark.createDataFrame([], "zone string, scraped_at string, status int, body string"))[0]
    return spark.read.parquet(alerts_table)


def parse_feed_jams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed jam row per element of each usable reply's jams array."""
    return feed.parse_feed(read_table(spark, tables_dir, "feed_payloads"))[1]


def feed_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which keys the feed sends in alert and jam objects, and how often."""
    return feed.field_inventory(read_table(spark, tables_dir, "feed_payloads"))


def ingest_counts_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and jams received per box and overall, before de-duplication."""
    return feed.ingest_counts(read_table(spark, tables_dir, "feed_payloads"),
                              read_table(spark, tables_dir, "zones"))


# Most versions (some 50 bytes each) that are sent whole to every task.
BROADCAST_VERSIONS = 1_000_000


def not_yet_landed(incoming: DataFrame, existing: DataFrame, broadcast_versions: int = BROADCAST_VERSIONS) -> DataFrame:
    """Incoming rows whose (uuid, pub_millis) version is not stored yet.

    Of the stored rows, only those with an incoming version go on, each
    version once.  Up to ``broadcast_versions`` incoming versions, that is
    settled where the stored rows are read, without shuffling them.  NULL
    keys never match, so such rows are kept.
    """
    version = ["uuid", "pub_millis"]
    wanted = checkpointed(incoming.select(*version).dropna().distinct())
    if wanted.count() <= broadcast_versions:
        wanted = F.broadcast(wanted)
    landed = existing.select(*version).join(wanted, version, "left_semi").distinct()
    return incoming.join(landed, version, "left_anti").select(*incoming.columns)


def append_new_versions(spark: SparkSession, incoming: DataFrame, landed_table: str,
                        target_table: str) -> DataFrame:
    """Appends to ``target_table`` the incoming rows not in ``landed_table`` nor
    already appended; a rerun on the same input appends no rows.  Every load
    has its own partition ``load`` of the target.  Returns the rows that were new."""
    existing = spark.read.parquet(landed_table).select("uuid", "pub_millis")
    appended = read_parquet_if_present(spark, target_table)
    if appended is not None:
        existing = existing.unionByName(appended.select("uuid", "pub_millis"))
    load = f"{target_table}/load=run-{uuid.uuid4().hex[:16]}"
    write_new(not_yet_landed(incoming, existing), load)
    return spark.read.schema(incoming.schema).parquet(load)


def new_alert_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed alerts whose version is not landed yet, appended to the landed alerts."""
    incoming = feed.parse_feed(read_table(spark, tables_dir, "feed_payloads"))[0]
    return append_new_versions(spark, incoming, table_path(tables_dir, "alerts_landed"),
                               fresh_path(spark, "alerts_appended"))


def new_jam_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed jams whose version is not landed yet, appended to the landed jams."""
    incoming = feed.parse_feed(read_table(spark, tables_dir, "feed_payloads"))[1]
    return append_new_versions(spark, incoming, table_path(tables_dir, "jams_landed"),
                               fresh_path(spark, "jams_appended"))


def merge_incident_state(state: DataFrame, incoming_flat: DataFrame) -> DataFrame:
    """New current state: the newest valid version per uuid over the stored
    state and the incoming rows.  Invalid incoming rows change nothing, and
    applying the same batch twice gives the same state."""
    return latest_versions(state.unionByName(valid_alerts(incoming_flat)), ALERTS)


def upsert_alerts(spark: SparkSession, root: str, flat_alerts: DataFrame, buckets: int = 4096) -> None:
    """Merges alerts into the current state stored in ``root``, by uuid.

    The state lies in buckets by uuid, and only those that the alerts fall into are
    read and written, so a batch costs what it touches.  Readers see a batch once it
    is complete.  ``buckets`` must stay the same for a ``root``.
    """
    tables, run = open_tables(spark, root), uuid.uuid4().hex[:16]
    newest = latest_versions(valid_alerts(flat_alerts), ALERTS).withColumn("bucket", bucket(["uuid"], buckets))
    write_new(newest, f"{root}/incoming/run={run}")
    newest = spark.read.parquet(f"{root}/incoming/run={run}")
    touched = buckets_in(newest)
    if touched:
        tables.write(merge_incident_state(tables.read("state", ALERT_RAW_SCHEMA, touched), newest), "state", run)
        tables.commit(run, {"state": (touched, touched)})


def read_alert_state(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each alert that was merged into ``root``."""
    return open_tables(spark, root).read("state", ALERT_RAW_SCHEMA).drop("bucket")


def upsert_incident_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of the landed alerts after the feed's alerts were merged into it by uuid."""
    root = fresh_path(spark, "incident_state")
    buckets = 16  # for a table folder that is read once, a few files are enough
    upsert_alerts(spark, root, read_flat_alerts(spark, tables_dir), buckets)
    upsert_alerts(spark, root, flatten_alerts(feed.parse_feed(read_table(spark, tables_dir, "feed_payloads"))[0]), buckets)
    return read_alert_state(spark, root)


def combine_alert_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed, newly received and exported alerts in one table, whatever fields each batch has."""
    replies = feed.parse_payloads(read_table(spark, tables_dir, "feed_payloads"))
    batches = {
        "landed": flatten_alerts(read_table(spark, tables_dir, "alerts_landed"), "reliability", "zone"),
        "feed": flatten_alerts(feed.alert_rows(replies, thumbs_up=True), "reliability", "thumbs_up", "zone"),
        "export": raw_alerts_from_exports(read_table(spark, tables_dir, "export_lines")),
    }
    combined = union_batches(*[batch.withColumn("source", F.lit(name)) for name, batch in batches.items()])
    return combined.select("source", "uuid", "country", "city", "street", "type", "subtype", "longitude", "latitude",
                           "pub_millis", "reliability", "thumbs_up", "zone", "scraped_at")
