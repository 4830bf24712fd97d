"""Jobs over what was known on each day: past reports and the log of changes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import history
from roadlens.operators.cleaning import ALERTS, latest_versions
from roadlens.operators.validation import valid_alerts
from roadlens.schemas import ALERT_RAW_COLUMNS
from roadlens.session import checkpointed, fresh_path, read_parquet_if_present
from roadlens.sinks.files import write_new
from roadlens.sources.tables import read_flat_alerts, read_flat_jams

_HISTORY = "as_of date, report string, city string, type string, street string, hour_block int, n bigint, total_length bigint"
_CHANGES = ("uuid string, change_date date, change string, country string, city string, street string, type string, subtype string,"
            " longitude double, latitude double, pub_millis bigint")


def report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the six reports showed at the end of each day, stored by date."""
    alerts, jams = read_flat_alerts(spark, tables_dir), read_flat_jams(spark, tables_dir)
    path = fresh_path(spark, "report_history")
    found = history.report_history(alerts, jams, checkpointed(history.scrape_days(alerts, jams)))
    found.hint("rebalance", "as_of").write.partitionBy("as_of").parquet(path)
    return spark.read.schema(_HISTORY).parquet(path).select("as_of", "report", "city", "type", "street", "hour_block", "n", "total_length")


def log_changes(spark: SparkSession, root: str, flat_alerts: DataFrame) -> None:
    """Adds the days after the last logged one to the change log of ``root``.

    A run reads the current state and the rows of the new days only.  A day is closed
    once logged, so pass whole days; rows of closed days change nothing.  The changes
    and the state of a run count from the moment that its line in ``root/runs`` is
    written, so a stop midway leaves both as they were.
    """
    last = _last_run(spark, root)
    seen = history.with_scrape_date(valid_alerts(flat_alerts))
    if last is not None:
        seen = seen.where(F.col("scrape_date") > F.lit(last["last_date"])).unionByName(
            history.with_scrape_date(read_state(spark, root)))
    newest = seen.agg(F.max("scrape_date")).first()[0]
    if newest is None or (last is not None and newest <= last["last_date"]):
        return
    run = uuid.uuid4().hex[:16]
    changes = history.incident_changes(seen)
    if last is not None:
        changes = changes.where(F.col("change_date") > F.lit(last["last_date"]))
    changes.hint("rebalance", "change_date").write.partitionBy("change_date").parquet(f"{root}/changes/run={run}")
    write_new(latest_versions(seen, ALERTS).select(*ALERT_RAW_COLUMNS), f"{root}/state/run={run}")
    spark.range(1).select(F.lit(run).alias("run"), F.lit(newest).alias("last_date")).write.mode("append").parquet(f"{root}/runs")


def _last_run(spark: SparkSession, root: str):
    runs = read_parquet_if_present(spark, f"{root}/runs", "run string, last_date date")
    return None if runs is None else runs.orderBy(F.desc("last_date")).first()


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each alert up to the last logged day."""
    return spark.read.parquet(f"{root}/state/run={_last_run(spark, root)['run']}")


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change log; a filter on ``change_date`` reads only the folders of those dates."""
    changes = read_parquet_if_present(spark, f"{root}/changes", f"{_CHANGES}, run string")
    if changes is None:
        return spark.createDataFrame([], _CHANGES)
    runs = spark.read.schema("run string, last_date date").parquet(f"{root}/runs")
    return changes.join(runs, "run", "left_semi").select(
        "uuid", "change_date", "change", *(c for c in ALERT_RAW_COLUMNS if c not in ("uuid", "scraped_at")))


def incident_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of how the current state of alerts changed from day to day."""
    root = fresh_path(spark, "incident_changes")
    log_changes(spark, root, read_flat_alerts(spark, tables_dir))
    return read_changes(spark, root)
