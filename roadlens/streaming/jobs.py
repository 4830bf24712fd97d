"""Streaming forms of landing, per-box counting, current state and first-seen keys."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators.cleaning import ALERTS, JAMS, latest_versions
from roadlens.operators.dedup import newest_as_max
from roadlens.operators.requests import first_seen
from roadlens.operators.validation import valid_alerts, valid_jams
from roadlens.schemas import ALERT_LANDED_SCHEMA, ALERT_RAW_SCHEMA, JAM_LANDED_SCHEMA, JAM_RAW_SCHEMA
from roadlens.sinks.buckets import bucket, buckets_in, open_tables
from roadlens.sources import feed
from roadlens.sources.tables import flatten_alerts, flatten_jams
from roadlens.session import read_parquet_if_present
from roadlens.streaming.common import bucket_of, read_appended, read_latest_snapshot, write_batch_folder


def start_landing(payloads: DataFrame, alerts_table: str, jams_table: str, checkpoint: str,
                  available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Lands a stream of feed replies into the alert and jam tables.

    Two queries over the same source, one per table, each writing with
    Spark's file sink: its metadata log commits every micro-batch exactly
    once, so every reply contributes once across stops and restarts, and
    readers of the table folder see only committed files.
    """
    alerts, jams = feed.parse_feed(payloads)

    def start(rows: DataFrame, table: str, name: str) -> StreamingQuery:
        writer = (
            rows.writeStream.format("parquet").outputMode("append")
            .option("path", table).option("checkpointLocation", f"{checkpoint}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    return start(alerts, alerts_table, "alerts"), start(jams, jams_table, "jams")


def read_landed_alerts(spark: SparkSession, alerts_table: str) -> DataFrame:
    return read_appended(spark, alerts_table, ALERT_LANDED_SCHEMA)


def read_landed_jams(spark: SparkSession, jams_table: str) -> DataFrame:
    return read_appended(spark, jams_table, JAM_LANDED_SCHEMA)


def start_zone_counts(payloads: DataFrame, counts_table: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Running per-box sums of received alert and jam elements.

    The sums live in the query's state store; each micro-batch adds the
    complete per-box table as a new snapshot (``read_zone_counts`` takes the
    newest).
    """
    counts = feed.payload_counts(payloads).groupBy("zone").agg(
        F.sum("alerts").alias("alerts"), F.sum("jams").alias("jams"),
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch adds a complete snapshot; readers take the newest.
        write_batch_folder(batch, counts_table, batch_id)

    writer = (
        counts.writeStream.outputMode("complete").foreachBatch(store)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Per kind of landed event: flattening, validation, version order and the
# numeric and text tie-breakers of that order.
_STATE_KINDS = {
    "alerts": (flatten_alerts, valid_alerts, ALERTS, ALERT_RAW_SCHEMA,
               ("longitude", "latitude"), ("country", "city", "street", "type", "subtype")),
    "jams": (flatten_jams, valid_jams, JAMS, JAM_RAW_SCHEMA,
             ("severity", "length", "speed", "longitude", "latitude"), ("country", "city", "street", "type")),
}


#: Micro-batches whose changes are logged before they are merged into the snapshot of the current state.
BATCHES_PER_SNAPSHOT = 100
#: Parts of a snapshot, by uuid.
SNAPSHOT_PARTS = 64


def start_current_state(landed: DataFrame, state_table: str, checkpoint: str, available_now: bool = True, kind: str = "alerts",
                        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT) -> StreamingQuery:
    """Keeps the newest valid version of each uuid as landed rows stream in.

    The best version per uuid is a streaming maximum held in the query's
    state store (one row per uuid), so each micro-batch costs work in
    proportion to its own rows.  In update mode every micro-batch logs the
    uuids whose best version changed.  After ``batches_per_snapshot`` batches
    the log is merged by uuid into a snapshot and a new one begins, so reading
    the state costs what the state and a short log cost, however old the stream
    is.  Rows may arrive in any order: a late row replaces the stored version only
    if it comes first in the version order.  ``kind`` is 'alerts' or 'jams'.
    """
    flatten, validate, spec, schema, numeric, text = _STATE_KINDS[kind]
    valid = validate(flatten(landed))
    order = newest_as_max(numeric=numeric, text=text, tie_breakers=spec.version_ties)
    best = valid.groupBy("uuid").agg(
        F.max(F.struct(order.alias("key"), F.struct(*schema.fieldNames()).alias("row"))).alias("best")
    )

    def record(changes: DataFrame, batch_id: int) -> None:
        period = batch_id // batches_per_snapshot
        write_batch_folder(changes.select("best.row.*"), _log_of(state_table, period), batch_id)
        if period > open_tables(changes.sparkSession, f"{state_table}/snapshots").update:
            compact_state(changes.sparkSession, state_table, kind)

    writer = (
        best.writeStream.outputMode("update").foreachBatch(record)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _log_of(state_table: str, period: int) -> str:
    return f"{state_table}/changes/period={period}"


def compact_state(spark: SparkSession, state_table: str, kind: str = "alerts") -> None:
    """Merges the changes of the oldest period that no snapshot holds into a new snapshot.

    Readers use the old snapshot and its log until the new one is complete.
    """
    _, _, spec, schema, _, _ = _STATE_KINDS[kind]
    snapshots, run = open_tables(spark, f"{state_table}/snapshots"), uuid.uuid4().hex[:16]
    changes = read_appended(spark, _log_of(state_table, snapshots.update), schema)
    merged = latest_versions(snapshots.read("state", schema).drop("bucket").unionByName(changes), spec)
    path = snapshots.write(merged.withColumn("bucket", bucket(["uuid"], SNAPSHOT_PARTS)), "state", run)
    parts = buckets_in(spark.read.schema("bucket int").parquet(path))
    snapshots.commit(run, {"state": (list(range(SNAPSHOT_PARTS)), parts)})


def read_current_state(spark: SparkSession, state_table: str, kind: str = "alerts") -> DataFrame:
    """Current state: the newest version of each uuid in the last snapshot and the changes logged since."""
    _, _, spec, schema, _, _ = _STATE_KINDS[kind]
    snapshots = open_tables(spark, f"{state_table}/snapshots")
    state = snapshots.read("state", schema).drop("bucket")
    for period in (snapshots.update, snapshots.update + 1):  # a new period begins before the last one is merged
        state = state.unionByName(read_appended(spark, _log_of(state_table, period), schema))
    return latest_versions(state, spec)


_SEEN_COLUMNS = ["request_id", "uuid", "sent_at"]
_DAY_S = 86_400


def _day(seconds: Column) -> Column:
    """Number of the UTC day, whatever the session's time zone."""
    return F.floor(seconds / _DAY_S).cast("int")


def start_first_seen(requests: DataFrame, seen_table: str, emitted_table: str, checkpoint: str,
                     ttl_seconds: int = 5000, available_now: bool = True) -> StreamingQuery:
    """Emits a key when first seen and suppresses its repeats for ``ttl_seconds``.

    A request changes nothing before itself, so a batch recomputes each uuid
    it touches from the uuid's earliest new request on: the emission that may
    still suppress that request, then the stored requests since.  Both tables
    are partitioned by day, and days before that are not read, so requests in
    order cost the same however long the stream has run; late ones give the
    same final result and reread the days after them.

    Both tables are append-only; a replayed batch can only add identical
    rows, which readers take once.  Every emission carries the time ``since``
    which its batch recomputed the uuid; it stands until a later batch
    recomputes from that time or before.  A request logged twice counts once.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("uuid").isNotNull()).select(
            *_SEEN_COLUMNS, _day(F.unix_seconds("sent_at")).alias("day"), bucket_of("uuid").alias("bucket"),
            F.lit(batch_id).cast("long").alias("batch_id"))
        # What suppresses an emission lies less than the suppression time before it, hence twice that time.
        reach = rows.agg(F.min(_day(F.unix_seconds("sent_at") - 2 * ttl_seconds)).alias("day"),
                         F.collect_set("bucket").alias("buckets")).first()
        if not reach["buckets"]:
            return
        rows.write.mode("append").partitionBy("day", "bucket", "batch_id").parquet(seen_table)
        touched = rows.groupBy("uuid").agg(F.min("sent_at").alias("since"))
        history = (
            spark.read.schema(rows.schema).parquet(seen_table)
            .where((F.col("day") >= reach["day"]) & F.col("bucket").isin(reach["buckets"]))
            .join(touched, "uuid").where(F.col("sent_at") >= F.col("since"))
            .select(*_SEEN_COLUMNS).distinct()
        )
        log = read_parquet_if_present(spark, emitted_table)
        if log is not None:
            earlier = _standing(log.where((F.col("day") >= reach["day"]) & (F.col("batch_id") < batch_id)))
            age = F.unix_micros("since") - F.unix_micros("sent_at")
            history = history.unionByName(
                earlier.drop("since").join(touched, "uuid").where((age > 0) & (age < ttl_seconds * 1_000_000))
                .select(*_SEEN_COLUMNS).distinct())
        emitted = first_seen(history, ttl_seconds).join(touched, "uuid").where(F.col("sent_at") >= F.col("since"))
        (
            emitted.withColumn("day", _day(F.unix_seconds("sent_at"))).write.mode("append")
            .partitionBy("day").parquet(f"{emitted_table}/batch_id={batch_id}")
        )

    writer = requests.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _standing(log: DataFrame) -> DataFrame:
    """Emissions that no later batch recomputed."""
    later = (
        Window.partitionBy("uuid").orderBy(F.col("batch_id").cast("long").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    redone = log.withColumn("_redone_since", F.min("since").over(later))
    return redone.where(F.col("_redone_since").isNull() | (F.col("sent_at") < F.col("_redone_since"))).drop("_redone_since")


def read_emitted(spark: SparkSession, emitted_table: str, schema) -> DataFrame:
    """Current emitted requests, each once."""
    log = read_parquet_if_present(spark, emitted_table)
    if log is None:
        return spark.createDataFrame([], schema)
    return _standing(log).select(*schema.fieldNames()).distinct()


def read_zone_counts(spark: SparkSession, counts_table: str) -> DataFrame | None:
    """Per-box sums of the newest snapshot (None before the first batch)."""
    return read_latest_snapshot(spark, counts_table)
